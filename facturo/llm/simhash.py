"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared exactly, in tiles. A tile holds the fingerprints
with the same number of one-bits in each third of their 64 bits. Fingerprints
that differ in r bits differ by at most r in those counts taken together, so
a tile meets only the tiles within r, and all other pairs of tiles are
skipped. Within a pair of tiles numpy compares every fingerprint with every
other by exclusive-or and bit counts.

Texts with one fingerprint are one row here, and each pair of tiles returns a
spanning forest of its links, so a large group of copies gives as many rows
as it has different fingerprints, not as it has pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.llm.components import Forest, connected_components
from facturo.sinks.writers import saved

# Bits of a fingerprint's thirds: first bit and mask.
THIRDS = [(0, 0x1FFFFF), (21, 0x1FFFFF), (42, 0x3FFFFF)]
COUNTS = 32  # more than the one-bits of a third
# Most fingerprints on either side of one comparison; larger tiles are split.
TILE_ROWS = 500_000
# Most pairs compared at once, which bounds a worker's memory.
BLOCK_PAIRS = 4_000_000
SHINGLE_SEED = 42


def text_fingerprint(text: str, words_each: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    each = min(words_each, len(words))
    spans = zip(starts[: len(words) - each + 1].tolist(), ends[each - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SHINGLE_SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_each: int = 3) -> Column:
    """64-bit SimHash (as a signed long) of ``text``; null counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_fingerprint(text, words_each)).astype("int64")

    return simhash(F.coalesce(text, F.lit("")))


def near_offsets(radius: int) -> list[int]:
    """Distances between tiles within ``radius``, one of each opposite pair."""
    steps = [d for d in product(range(-radius, radius + 1), repeat=3) if sum(map(abs, d)) <= radius]
    return sorted(x + COUNTS * (y + COUNTS * z) for x, y, z in steps if (z, y, x) >= (0, 0, 0))


def compare_tiles(tile: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links between a tile's own fingerprints and those that visit it, as a spanning forest."""
    prints, place = np.unique(tile["fingerprint"].to_numpy().view("u8"), return_inverse=True)
    visits = tile["visits"].to_numpy()
    own, visiting = np.unique(place[~visits]), np.unique(place[visits])
    forest = Forest(len(prints))
    rows = max(1, BLOCK_PAIRS // max(1, len(visiting)))
    for at in range(0, len(own), rows):
        some = own[at : at + rows]
        i, j = (np.bitwise_count(prints[some][:, None] ^ prints[visiting][None, :]) <= radius).nonzero()
        forest.link(some[i], visiting[j])
    linked = forest.linked()
    return pd.DataFrame({"a": prints[linked].view("i8"), "b": prints[forest.roots[linked]].view("i8")})


def links_within(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most ``radius`` bits apart."""
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", bit).bitwiseAND(F.lit(mask))) for bit, mask in THIRDS]
    tiled = prints.select("fingerprint", sum(c * COUNTS**k for k, c in enumerate(counts)).alias("tile"))
    offsets = F.explode(F.array(*map(F.lit, near_offsets(radius)))).alias("offset")
    sizes = tiled.groupBy("tile").count()
    # At most 22 * 22 * 23 tiles exist, whatever the input.
    visited = sizes.select(F.col("tile"), "count", offsets).select((F.col("tile") + F.col("offset")).alias("tile"), "count")
    splits = sizes.select("tile").join(visited, "tile").groupBy("tile").agg(
        F.ceil(F.sum("count") / TILE_ROWS).cast("int").alias("split")
    )
    splits = F.broadcast(saved(splits))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("split")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("split") - 1))
    own = tiled.join(splits, "tile").select("fingerprint", "tile", part.alias("part"), every.alias("other"), F.lit(False).alias("visits"))
    moved = tiled.select("fingerprint", "tile", offsets).select("fingerprint", (F.col("tile") + F.col("offset")).alias("tile"))
    guests = moved.join(splits, "tile").select("fingerprint", "tile", every.alias("part"), part.alias("other"), F.lit(True).alias("visits"))
    return own.union(guests).groupBy("tile", "part", "other").applyInPandas(
        lambda tile: compare_tiles(tile, radius), "a long, b long"
    )


def near_duplicates(documents: DataFrame, words_each: int = 3, radius: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    Fingerprints link when they differ in at most ``radius`` bits, and groups
    are what links connect. ``component_id`` is the smallest ``doc_id`` of the
    group. One row per input row, repeated rows included. Null and empty texts
    have fingerprint 0 and link like any other. A null ``doc_id`` stays null
    and never names a group unless it has no other document. Other columns are
    ignored.
    """
    prints = saved(documents.select("doc_id", fingerprint(F.col("text"), words_each).alias("fingerprint")))
    texts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    components = connected_components(links_within(texts, radius)).withColumnRenamed("node", "fingerprint")
    grouped = texts.join(components, "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

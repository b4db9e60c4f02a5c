"""Remove passages of 100 bytes or more that occur earlier in the corpus.

A suffix array finds them by prefix doubling: it ranks every position by the
text of some length that starts there, and from the ranks at a position and at
an offset it gets the rank for twice the length. A position is done when its
rank is unique or the length is past the threshold. Here this runs as follows.

* A rank is a digest of the text, so a task doubles the ranks of its own
  documents up to half the threshold without asking others.
* Spark sorts the ranks of anchors only. The anchor of a 100-byte string is the
  position of the lowest rank in it. Equal strings have equal anchors, so one
  position speaks for about 26 strings.
* Positions with a unique rank drop out. For the others, Spark compares the
  text of all strings of the anchor: where it occurred before, they all did.
* Where only part of it did, as at the ends of a passage, Spark sorts the
  strings one by one by their pairs of ranks at offset 50.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.operators.joins import broadcast_if_small
from facturo.sinks.writers import saved, scratch_root

THRESHOLD = 100
HALF = THRESHOLD // 2
# Strings handled at once; their places in a stretch fit the low 16 bits of a rank.
STRETCH = 60_000

ODD_1, ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
LOW_16 = np.uint64(0xFFFF)


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One rank for each pair of ranks."""
    mixed = left * ODD_1
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= ODD_2
    mixed ^= mixed >> np.uint64(32)
    return mixed


BYTE_RANKS = pair(np.arange(1, 257, dtype=np.uint64), np.arange(1, 257, dtype=np.uint64))


def half_ranks(text: np.ndarray) -> np.ndarray:
    """The rank of the 50 bytes from each position on, by doubling their length."""
    ranks, length = BYTE_RANKS[text], 1
    while length < HALF:
        offset = min(length, HALF - length)
        ranks = pair(ranks[:-offset], ranks[offset:])
        length += offset
    return ranks


def stretches(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of ``text`` that hold each of its 100-byte strings once, and where they start."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - THRESHOLD + 1, STRETCH):
        yield start, half_ranks(data[start : start + STRETCH + THRESHOLD - 1])


def anchors(text: bytes) -> Iterator[pd.DataFrame]:
    """The anchors of ``text``: their rank, the rank of all their strings' text, and the strings' starts.

    ``place`` has the first string's start and, in the low 6 bits, how many follow it.
    """
    for start, ranks in stretches(text):
        lowest, length = (ranks & ~LOW_16) | np.arange(len(ranks), dtype=np.uint64), 1
        while length < HALF + 1:
            offset = min(length, HALF + 1 - length)
            lowest, length = np.minimum(lowest[:-offset], lowest[offset:]), length + offset
        anchor = (lowest & LOW_16).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        at = anchor[first]
        ends = pair(pair(ranks[first], ranks[first + HALF]), pair(ranks[last], ranks[last + HALF]))
        whole = pair(ends, ((at - first) * 64 + last - first).astype(np.uint64))
        yield pd.DataFrame({"rank": ranks[at].view("i8"), "around": whole.view("i8"), "place": (start + first) * 64 + last - first})


def strings(text: bytes, places: np.ndarray) -> Iterator[pd.DataFrame]:
    """The pair of ranks of every string in ``places``, and its start."""
    begin, more = places >> 6, places & 63
    wanted = np.repeat(begin - np.cumsum(more + 1) + more + 1, more + 1) + np.arange((more + 1).sum())
    wanted = np.unique(wanted)
    for start, ranks in stretches(text):
        at = wanted[(wanted >= start) & (wanted < start + STRETCH)] - start
        yield pd.DataFrame({"rank": ranks[at].view("i8"), "around": ranks[at + HALF].view("i8"), "place": (start + at) * 64})


# Rows of a result handed over at once, which bounds a worker's memory.
HANDED_ROWS = 200_000
# ``row`` tells apart the rows that share a ``doc_id``.
KEY = ["doc_id", "row"]
RANKED = "doc_id long, row long, rank long, around long, place long"


def first_of_each(found: pd.DataFrame) -> pd.DataFrame:
    """Mark the rows whose text occurs earlier among those ``found``, and deal them out evenly.

    They are known to be repeats, so Spark need not compare them. Their
    ``place`` is inverted, which makes it negative, and their document's key
    stands in for the rank. So a passage that very many documents share does
    not send all its rows to one task.
    """
    found = found.take(np.lexsort((found["place"], found["row"], found["doc_id"]))).reset_index(drop=True)
    again = found.duplicated(["rank", "around"]).to_numpy()
    return found.assign(
        rank=found["rank"].where(~again, found["doc_id"] + found["row"]),
        around=found["around"].where(~again, 0),
        place=found["place"].where(~again, ~found["place"]),
    )


def ranked(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors of every text, or, with a column ``places``, the strings there."""
    waiting, rows = [], 0
    for part in parts:
        places = part["places"] if "places" in part else [None] * len(part)
        for doc_id, row, text, some in zip(part["doc_id"], part["row"], part["text"], places):
            for found in anchors(text) if some is None else strings(text, np.asarray(some)):
                waiting.append(found.assign(doc_id=doc_id, row=row))
                rows += len(found)
                if rows >= HANDED_ROWS:
                    yield first_of_each(pd.concat(waiting))
                    waiting, rows = [], 0
    if waiting:
        yield first_of_each(pd.concat(waiting))


def merged(places: np.ndarray) -> np.ndarray:
    """Start and end of each stretch that the strings in ``places`` cover, in order."""
    places = np.sort(places)
    begin, end = places >> 6, np.maximum.accumulate((places >> 6) + (places & 63) + THRESHOLD)
    apart = begin[1:] > end[:-1]
    return np.column_stack((begin[np.append(True, apart)], end[np.append(apart, True)])).ravel()


def keep_bytes(text: bytes, stretches: np.ndarray | None) -> tuple[bytes, int]:
    """``text`` without the given stretches, and how many there are in it."""
    if stretches is None:
        return text, 0
    inside = [(a, b) for a, b in stretches.reshape(-1, 2).tolist() if a < len(text)]
    edges = [0, *(edge for stretch in inside for edge in stretch), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(inside)


def kept(text: Column, stretches: Column) -> Column:
    """Struct of the bytes of ``text`` that stay and the number of removed stretches."""

    @F.pandas_udf("kept binary, n_spans long")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(keep_bytes, texts, removed)), columns=["kept", "n_spans"])

    return cut(text, stretches)


def by_document(places: DataFrame) -> DataFrame:
    """The places of each document in one list, which its own text bounds."""
    return places.groupBy(KEY).agg(F.collect_list("place").alias("places"))


def with_keys(texts: DataFrame) -> DataFrame:
    """``texts`` with a column ``row``, so that ``doc_id`` and ``row`` together name one row.

    Ids that are all different need no more than a constant. Otherwise the
    texts are stored with row numbers, since another read could number them
    differently.
    """
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts.withColumn("row", F.lit(0).cast("long"))
    path = scratch_root(texts.sparkSession, "passages")
    texts.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Drop each byte that an earlier-seen 100-byte string covers: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    A string counts as seen when it also starts in a document with a smaller
    ``doc_id``, or earlier in the same one. Strings may overlap, never cross
    documents, and are judged on the input. ``kept`` has the remaining UTF-8
    bytes, which can begin or end inside a character; ``n_spans`` counts the
    removed stretches. A null text counts as empty. One row per input row; rows that
    share a ``doc_id`` are documents of their own, in the order they are read, as
    are all without one, which come first. Other columns are ignored.
    """
    first = -(2**63)
    texts = with_keys(documents.select(
        F.coalesce("doc_id", F.lit(first)).cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ))
    long_texts = texts.where(F.octet_length("text") >= THRESHOLD)

    known = F.col("place") < 0
    place = F.when(known, F.bitwise_not("place")).otherwise(F.col("place")).alias("place")
    same_rank = Window.partitionBy("rank").orderBy("around", *KEY, "place")
    whole = same_rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sorted_anchors = long_texts.mapInPandas(ranked, RANKED).select(
        *KEY, place,
        (known | F.coalesce(F.lag("around").over(same_rank) == F.col("around"), F.lit(False))).alias("seen"),
        (F.first("around").over(whole) != F.last("around").over(whole)).alias("differs"),
    )
    repeated = saved(sorted_anchors.where("seen or differs"))

    # Lists of places are small beside the texts; while all fit, they go to the texts and not the reverse.
    unclear = broadcast_if_small(saved(by_document(repeated.where("not seen"))))
    same_string = Window.partitionBy("rank", "around").orderBy(*KEY, "place")
    sorted_strings = long_texts.join(unclear, KEY).mapInPandas(ranked, RANKED).select(
        *KEY, place, (known | F.lag("place").over(same_string).isNotNull()).alias("seen")
    )
    seen = repeated.where("seen").select(*KEY, "place").union(sorted_strings.where("seen").select(*KEY, "place"))

    merge = F.pandas_udf(lambda lists: lists.map(merged), "array<long>")
    removed = by_document(seen).select(*KEY, merge("places").alias("stretches"))
    cut = texts.join(broadcast_if_small(saved(removed)), KEY, "left").select(
        F.when(F.col("doc_id") != first, F.col("doc_id")).alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        kept(F.col("text"), F.col("stretches")).alias("cut"),
    )
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("cut.kept")).alias("n_removed"), "cut.n_spans", "cut.kept"
    )

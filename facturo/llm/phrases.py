"""Phrases whose words stand together more often than chance, per language.

All phrases of two to five words are counted from one kind of row: the window
of five words that starts at each word, padded where its piece of text ends.
``ROLLUP`` over the five columns then sums the windows by ever shorter prefixes,
which are the shorter phrases.

A phrase can only be frequent if the pairs and triples of neighbours in it are.
So these are counted first, by hashes alone, and a window ends where the next
one is too rare. Tasks learn what is frequent from two bit maps of fixed size.
Phrases that share a hash or a bit let some rare windows through; those are
counted like the others, so the results are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.operators.joins import broadcast_if_small
from facturo.sinks.writers import saved

LONGEST = 5
# Bits of the hash that stands for a phrase, and of a map of frequent phrases: 8 MB.
KEY_BITS = 40
MAP_BITS = 1 << 26
SEED = 42
# Bytes of text whose windows are counted at once, which bounds a worker's memory.
BLOCK_BYTES = 4_000_000
# Keys that a task collects before it sends them.
SENT_KEYS = 2_000_000
# Stands for the end of a piece; no UTF-8 text has this byte.
BREAK = b"\xff"
# A-Z in lower case, piece ends as breaks, tabs as spaces.
PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10 + b" "
)


def word_columns(longest: int) -> list[str]:
    return [f"word_{k}" for k in range(1, longest + 1)]


def pieces(texts: list[str]) -> Iterator[list[bytes]]:
    """Words of the texts, with a break after each piece, in lists of bounded length."""
    data, start = BREAK.join(text.encode() for text in texts).translate(PLAIN) + BREAK, 0
    while start < len(data):
        end = data.find(BREAK, min(start + BLOCK_BYTES, len(data) - 1)) + 1
        yield data[start:end].replace(BREAK, b" " + BREAK + b" ").split()
        start = end


def is_marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(len(bits) * 8 - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Block:
    """The words of one language in some texts, as numbers; 0 is a break."""

    def __init__(self, words: list[bytes], lang: str):
        numbers: dict[bytes, int] = defaultdict(count(1).__next__, {BREAK: 0})
        self.codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        self.words = list(numbers)[1:]
        prefix = lang.encode() + b"\n"
        hashes = np.array([0, *(xxhash.xxh64_intdigest(prefix + word, SEED) for word in self.words)], np.uint64)
        self.hashes = hashes[self.codes]

    def keys(self, length: int) -> np.ndarray:
        """One hash for the ``length`` words from each place on."""
        keys = self.hashes
        for k in range(1, length):
            keys = keys[:-1] << np.uint64(1) ^ self.hashes[k:]
        return keys & np.uint64((1 << KEY_BITS) - 1)

    def frequent(self, maps: list[np.ndarray]) -> list[np.ndarray]:
        """Where a word stands, where a frequent pair starts, and so on for each of the ``maps``."""
        found = [self.codes > 0]
        for length, bits in enumerate(maps, 2):
            here = found[-1][:-1] & found[-1][1:]
            here[here] = is_marked(bits, self.keys(length)[here])
            found.append(here)
        return found

    def next_keys(self, maps: list[np.ndarray]) -> np.ndarray:
        """Keys of the phrases one word longer than the last of the ``maps`` that can be frequent."""
        last = self.frequent(maps)[-1]
        return self.keys(len(maps) + 2)[last[:-1] & last[1:]]

    def windows(self, maps: list[np.ndarray], longest: int) -> pd.DataFrame:
        """How often each padded window of ``longest`` words occurs: one column per word, and ``n``."""
        found = [np.append(here, np.zeros(longest, bool)) for here in self.frequent(maps)]
        start = np.flatnonzero(found[0])
        codes, inside = np.append(self.codes, np.zeros(longest, np.int64)), np.ones(len(start), bool)
        columns = {"word_1": codes[start]}
        for k in range(1, longest):
            # The longest phrase known to be frequent that ends with the window's next word.
            known = min(k, len(maps))
            inside &= found[known][start + k - known]
            columns[f"word_{k + 1}"] = np.where(inside, codes[start + k], 0)
        single = columns["word_2"] == 0
        sizes = np.bincount(columns["word_1"][single], minlength=1)
        alone = pd.DataFrame({"word_1": np.flatnonzero(sizes), "n": sizes[sizes > 0]})
        longer = pd.DataFrame({name: column[~single] for name, column in columns.items()})
        longer = longer.groupby(list(columns), sort=False).size().reset_index(name="n")
        every = pd.concat([longer, alone]).fillna(0).astype("int64")
        texts = np.array([None, *(word.decode() for word in self.words)], object)
        return every.assign(**{name: texts[every[name]] for name in columns})


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Block]]:
    for batch in batches:
        for lang, some in batch.groupby("lang"):
            for words in pieces(some["text"].tolist()):
                yield lang, Block(words, lang)


def frequent_map(texts: DataFrame, maps: list[np.ndarray], least: int) -> np.ndarray:
    """A map of ``MAP_BITS`` bits that marks the phrases one word longer than the last of ``maps``.

    Each task sends its keys and their counts in ranges, as arrays. There are
    more ranges than shuffle partitions, so what is gathered of one range is no
    more than a partition holds.
    """
    spark = texts.sparkSession
    ranges = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())
    known, shift = spark.sparkContext.broadcast(maps), KEY_BITS - ranges
    size = np.min_scalar_type(least)

    def in_ranges(keys: list[np.ndarray]) -> pd.DataFrame:
        distinct, n = np.unique(np.concatenate(keys), return_counts=True)
        ends = np.searchsorted(distinct, np.arange(1, (1 << ranges) + 1, dtype=np.uint64) << np.uint64(shift))
        rest, n = (distinct & np.uint64((1 << shift) - 1)).astype("<u4"), np.minimum(n, least).astype(size)
        parts = [(k, rest[a:b].tobytes(), n[a:b].tobytes()) for k, (a, b) in enumerate(pairwise([0, *ends])) if a < b]
        return pd.DataFrame(parts, columns=["part", "keys", "n"])

    def count_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []
        for _, block in blocks(batches):
            waiting.append(block.next_keys(known.value))
            if sum(map(len, waiting)) >= SENT_KEYS:
                yield in_ranges(waiting)
                waiting = []
        if waiting:
            yield in_ranges(waiting)

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        keys, n = np.frombuffer(b"".join(part["keys"]), "<u4"), np.frombuffer(b"".join(part["n"]), size)
        distinct, place = np.unique(keys, return_inverse=True)
        often = distinct[np.bincount(place, weights=n) >= least].astype(np.int64)
        # Spark numbers the bits of its bit maps from 1.
        return pd.DataFrame({"bit": (int(part["part"].iloc[0]) << shift | often) % MAP_BITS + 1})

    counted = texts.mapInPandas(count_keys, "part int, keys binary, n binary")
    marked = counted.groupBy("part").applyInPandas(add_up, "bit long")
    parts = marked.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for part, some in parts.collect():
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    return bits


def count_windows(texts: DataFrame, longest: int, maps: list[np.ndarray]) -> DataFrame:
    """The padded windows of all texts: ``lang``, one column per word, and ``n``."""
    known, names = texts.sparkSession.sparkContext.broadcast(maps), word_columns(longest)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, block in blocks(batches):
            yield block.windows(known.value, longest).assign(lang=lang)[["lang", *names, "n"]]

    schema = ", ".join(["lang string", *(f"{name} string" for name in names), "n long"])
    return texts.mapInPandas(counted, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))


def joined(words: Column) -> Column:
    return F.array_join(words, " ")


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """Phrases of one to ``longest`` words that occur ``least`` times: ``lang, words, phrase, f``.

    A row without words per language counts all its word occurrences.
    """
    maps: list[np.ndarray] = []
    for _ in range(2):
        maps.append(frequent_map(texts, maps, least))
    windows = saved(count_windows(texts, longest, maps))
    total, names = F.sum("n").alias("f"), word_columns(longest)

    def prefixes(rows: DataFrame, columns: list[str]) -> DataFrame:
        """Sums by ever shorter prefixes, each of as many words as its level; padding makes no phrase."""
        summed = rows.rollup("lang", *columns).agg(total, F.grouping_id().alias("level")).where("lang is not null")
        words = F.filter(F.array(*columns), lambda word: word.isNotNull())
        length = F.lit(len(columns)) - F.bit_count("level")
        return summed.select("lang", words.alias("words"), "f", length.alias("length")).where(F.size("words") == F.col("length"))

    words = prefixes(windows, names[:1])
    phrases = prefixes(windows.where("word_2 is not null"), names).where("length >= 2")
    every = words.union(phrases).where((F.col("length") == 0) | (F.col("f") >= least))
    return saved(every.select("lang", "words", joined(F.col("words")).alias("phrase"), "f"))


def score() -> Column:
    """1000 a n / (l r), rounded down; the products can pass 64 bits."""
    return F.expr("cast(1000 as decimal(38,0)) * a * n div (cast(l as decimal(38,0)) * r)").alias("score")


def collocations(
    documents: DataFrame, least: int = 100, longest: int = LONGEST, absorbed_percent: int = 100, top: int = 2000
) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut at punctuation and line ends into pieces, and those at spaces
    and tabs into words; A-Z count as lower case. A phrase has two to
    ``longest`` words of one piece and occurs ``a`` times, at least ``least``.
    It is cut in two where that scores lowest: ``l`` and ``r`` count its parts,
    ``n`` all words of the language, and ``score`` is 1000 a n / (l r), rounded
    down; of equal cuts the first one counts. A phrase inside a longer one that
    occurs ``absorbed_percent`` as often is left out. ``top`` phrases per language
    are returned, by score, then ``a``, then the phrase itself.

    A null language is ``und``, a null text has no words, repeated rows count
    each. Without a frequent phrase there are no rows. Other columns are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = frequent_phrases(texts, least, longest)
    size = F.size("words")
    found = counted.where(size >= 2)

    # A phrase inside a longer one is also inside one that is a single word longer and occurs as often or more.
    inner = F.explode(F.array(joined(F.slice("words", F.lit(1), size - 1)), joined(F.slice("words", F.lit(2), size - 1))))
    longer = found.where(size >= 3).select("lang", inner.alias("phrase"), "f")
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = found.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("f") * absorbed_percent)
    )

    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(1), size - 1),
        lambda k: F.struct(
            k.alias("k"), joined(F.slice("words", F.lit(1), k)).alias("left"),
            joined(F.slice("words", k + 1, size - k)).alias("right"),
        ),
    )).alias("cut")).select("lang", "phrase", "a", "cut.*")
    part = counted.where(size >= 1)
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(part.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    totals = counted.where(size == 0).select("lang", F.col("f").alias("n"))
    scored = cuts.join(broadcast_if_small(totals), "lang").select(
        "lang", "phrase", "a", "n", F.struct(score(), "k", "l", "r").alias("cut")
    )
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

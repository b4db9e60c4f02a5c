"""Align the tokens that two tokenizers cut one text into.

Both tokenizers give the bytes of a text in order, so tokens are compared by
their byte ranges. For each token start of one side, an as-of merge finds the
token of the other side that covers it. Both directions together give every
overlap. Where two overlapping tokens end together the tokenizers agree on a
boundary: the two are linked, and the boundaries cut the text into groups of
tokens that spell the same bytes.

The left tokenizer is byte-level, the right one a sentencepiece model with
byte fallback. The latter puts a space before each text, so the former reads
the text with that space too. Both start a new token at a single space, so a
word that many documents share is aligned once and its result is put together
with those of the words around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from facturo.llm.byte_ids import blocks, byte_ids
from facturo.llm.vocabulary import CACHED_WORD_CHARS, LOOSE_SPACE, byte_alphabet, read_vocabulary
from facturo.operators.joins import broadcast_if_small
from facturo.sinks.writers import saved, scratch_root

# Most words that a worker remembers, twice; some 50 MB each.
KNOWN_WORDS = 120_000
# New words aligned at once.
RUN_WORDS = 20_000
# Characters of the documents that leave a worker at once.
HANDED_CHARS = 2_000_000
WORD_SPACE = "▁"


class Side:
    """What one tokenizer's ids spell, and how they are written in a list of groups."""

    def __init__(self, spelled: list[bytes], list_end: str):
        self.spelled = np.array([*spelled, None], object)[:-1]
        self.sizes = np.array(list(map(len, spelled)))
        self.starts_word = np.array([token.startswith(b" ") for token in spelled])
        self.inner = np.array([f"{i}," for i in range(len(spelled))], object)
        self.last = np.array([f"{i}{list_end}" for i in range(len(spelled))], object)

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(self.spelled[ids].tolist())


class ByteTokens:
    """Ids of a byte-level vocabulary file; special tokens' strings are plain text."""

    def __init__(self, path: str):
        byte_of = {symbol: b for b, symbol in enumerate(byte_alphabet())}
        vocabulary = read_vocabulary(path)
        spelled = [b""] * (max(vocabulary.ids.values()) + 1)
        for token, number in vocabulary.ids.items():
            if token not in vocabulary.specials:
                spelled[number] = bytes(map(byte_of.__getitem__, token))
        self.side = Side(spelled, "|")
        self.encode = byte_ids(path, special=False).encode_block


class PieceTokens:
    """Ids of a sentencepiece model whose pieces hold spaces at their start only."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(WORD_SPACE in piece.lstrip(WORD_SPACE) for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")
        self.side = Side([
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace(WORD_SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ], ";")

    def encode(self, block: str) -> np.ndarray:
        """Ids of ``block``, whose first space the model puts there itself."""
        return np.array(self.model.encode(block[1:]), "<u4")


def token_frame(sizes: np.ndarray, part: np.ndarray) -> pd.DataFrame:
    """Byte ranges of tokens that follow each other, given the part of the text that each is in.

    ``at`` orders them for a merge: the number of the part and then the token's start.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    return pd.DataFrame({"at": part << 40 | starts, "start": starts, "end": ends, "token": np.arange(len(ends))})


def overlaps(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Every pair of a left and a right token that share bytes, once.

    Each part has a token at its start on both sides, so no match comes from another part.
    """
    covering = pd.merge_asof(left, right, on="at", suffixes=("_left", "_right"))
    covered = pd.merge_asof(right, left, on="at", suffixes=("_right", "_left"))
    # Tokens that start together are found from both sides.
    return pd.concat([covering, covered[covered["start_left"] != covered["start_right"]]])


# The alignment of a text or a part of it: both sides' token counts, the groups, and the links as 64-bit integers.
Aligned = tuple[int, int, str, bytes]


class Aligner:
    """Aligns texts with one byte-level vocabulary file and one sentencepiece model."""

    def __init__(self, left: str, right: str):
        self.tokenizers = ByteTokens(left), PieceTokens(right)
        self.sides = [tokens.side for tokens in self.tokenizers]
        # What is known of words: those met lately, and those met before them. None: spelled differently.
        self.known: dict[str, Aligned | None] = {}
        self.older: dict[str, Aligned | None] = {}

    def align_run(self, parts: list[str]) -> Iterator[Aligned | None]:
        """Align ``parts``, each read with a space before it: many words, or one text of any form."""
        text = " " + " ".join(parts)
        ids = [tokens.encode(text) for tokens in self.tokenizers]
        if any(side.spell(own) != text.encode() for side, own in zip(self.sides, ids)):
            half = len(parts) // 2
            return chain(self.align_run(parts[:half]), self.align_run(parts[half:])) if half else iter([None])
        starts = [np.flatnonzero(side.starts_word[own]) if len(parts) > 1 else [0] for side, own in zip(self.sides, ids)]
        return self.align_ids(ids, [np.append(first, len(own)) for first, own in zip(starts, ids)])

    def align_ids(self, ids: list[np.ndarray], bounds: list[np.ndarray]) -> Iterator[Aligned]:
        """Align both sides' ``ids``; ``bounds`` says where the ids of each part start, and where the last ends."""
        counts = list(map(np.diff, bounds))
        frames = [
            token_frame(side.sizes[own], np.repeat(np.arange(len(count)), count))
            for side, own, count in zip(self.sides, ids, counts)
        ]
        pairs = overlaps(*frames)
        pairs = pairs[pairs["end_left"] == pairs["end_right"]]
        last = [np.sort(pairs[name].to_numpy()) for name in ("token_left", "token_right")]
        links = (ids[0][last[0]].astype("<i8") << 32 | ids[1][last[1]]).tobytes()

        # In the text of the groups, each group's left tokens stand before its right ones.
        is_last = [np.zeros(len(own), bool) for own in ids]
        for flags, ends in zip(is_last, last):
            flags[ends] = True
        group = [np.cumsum(flags) - flags for flags in is_last]
        place = [np.arange(len(ids[0])) + np.append(0, last[1] + 1)[group[0]], np.arange(len(ids[1])) + last[0][group[1]] + 1]
        written = np.empty(len(ids[0]) + len(ids[1]), object)
        for side, own, flags, at in zip(self.sides, ids, is_last, place):
            written[at] = np.where(flags, side.last[own], side.inner[own])
        written, written_bounds = written.tolist(), (bounds[0] + bounds[1]).tolist()
        link_bounds = (np.searchsorted(last[0], bounds[0]) * 8).tolist()
        for n_a, n_b, words, own in zip(*(count.tolist() for count in counts), pairwise(written_bounds), pairwise(link_bounds)):
            yield n_a, n_b, "".join(written[slice(*words)])[:-1], links[slice(*own)]

    def learn(self, parts: set[str]) -> dict[str, Aligned | None]:
        """Align the ``parts`` not met before; returns those too long to be remembered."""
        new = parts - self.known.keys()
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.older, self.known, new = self.known, {}, parts
        again = new & self.older.keys()
        self.known.update((part, self.older[part]) for part in again)
        new -= again
        words = [part for part in new if len(part) <= CACHED_WORD_CHARS and " " not in part]
        for at in range(0, len(words), RUN_WORDS):
            run = words[at : at + RUN_WORDS]
            self.known.update(zip(run, self.align_run(run), strict=True))
        return {part: next(self.align_run([part])) for part in new.difference(words)}

    def align(self, texts: list[str]) -> Iterator[Aligned]:
        """Align each text; one that is empty, or that either side spells differently, has no tokens."""
        parts = [parts_of(text) if text else [] for text in texts]
        long = self.learn(set().union(*parts))
        for own in parts:
            found = [self.known[part] if part in self.known else long[part] for part in own]
            if not found or None in found:
                yield 0, 0, "", b""
            else:
                n_a, n_b, groups, links = zip(*found)
                yield sum(n_a), sum(n_b), ";".join(groups), b"".join(links)


def parts_of(text: str) -> list[str]:
    """``text`` cut at single spaces: into words, or into long parts if other spaces stand in it."""
    if LOOSE_SPACE.search(" " + text):
        return [block[1:] for block in blocks(" " + text)]
    return text.split(" ")


@lru_cache(maxsize=2)
def aligner(left: str, right: str) -> Aligner:
    """One per Python worker and pair of files."""
    return Aligner(left, right)


def align_tokens(documents: DataFrame, left: str, right: str) -> DataFrame:
    """Align two tokenizations of each text: ``doc_id, n_a, n_b, groups, links``.

    ``left`` is a byte-level vocabulary file, ``right`` a sentencepiece model.
    ``n_a`` and ``n_b`` count their tokens. ``groups`` lists the ids between the
    boundaries that both share, as in ``a1,a2|b1;a3|b2,b3``. ``links`` has the
    pairs of tokens that end together, one per group, each as the left id times
    2^32 plus the right id. A text that is null or empty, or that either side
    spells differently, has no tokens. One row per input row, repeated rows
    included; other columns are ignored.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, n_a long, n_b long, groups string, links array<long>"

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, some in batch.groupby(batch["text"].str.len().cumsum() // HANDED_CHARS, sort=False):
                n_a, n_b, groups, links = zip(*aligner(left, right).align(some["text"].tolist()))
                links = [np.frombuffer(own, "<i8") for own in links]
                yield some[["doc_id"]].assign(n_a=n_a, n_b=n_b, groups=groups, links=links)

    return rows.mapInPandas(align, schema)


def score_links(aligned: DataFrame) -> DataFrame:
    """Rate each row's ``links`` by how often the corpus links the same two ids.

    Replaces ``links`` by ``n_links``, ``count_sum`` (the sum of their counts in
    the whole corpus) and ``n_best`` (links whose left id is the one that their
    right id is linked with most often, ties included). The rows are stored
    once, so that texts are aligned once.
    """
    spark = aligned.sparkSession
    path = scratch_root(spark, "alignment")
    numbered = aligned.withColumn("row", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    links = stored.select("row", F.explode("links").alias("link"))
    counts = links.groupBy("link").count()
    of_right_id = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    rated = counts.withColumn("is_best", F.col("count") == F.max("count").over(of_right_id))
    totals = links.join(broadcast_if_small(saved(rated)), "link").groupBy("row").agg(
        F.count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum")
    )
    scored = stored.withColumn("n_links", F.size("links").cast("long")).drop("links").join(totals, "row", "left")
    return scored.drop("row").fillna(0, ["n_best", "count_sum"])

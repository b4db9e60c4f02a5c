"""Pack documents into training sequences of power-of-two lengths.

A document of n tokens is cut by the binary digits of n: as many pieces of
the longest length as fit, then one piece for each binary digit of the rest,
longest first. Every piece is a sequence of its own, so no sequence crosses
documents and none needs padding. ``write_buckets`` stores pieces of equal
length together, so a trainer reads its batches from one length at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from facturo.llm.vocabulary import WordCache, byte_alphabet, read_vocabulary, split_before_words

# How a byte-level tokenizer cuts a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Longer runs without a space are left to the tokenizer of the file itself.
SHORT_CHARS = 1000
# Documents encoded before their ids leave a worker.
HANDED_ROWS = 500


class Encoder:
    """Token ids of texts as little-endian 32-bit integers, with one byte-level vocabulary file.

    Most words repeat, so the ids of each part of a text between spaces are
    remembered. New parts are encoded from the file's merge ranks.
    """

    def __init__(self, path: str):
        vocabulary = read_vocabulary(path)
        if vocabulary.word_end or vocabulary.lower_case:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        byte_of = {symbol: b for b, symbol in enumerate(byte_alphabet())}
        ranks = {
            bytes(map(byte_of.__getitem__, token)): number
            for token, number in vocabulary.ids.items()
            if token not in vocabulary.specials
        }
        self.short = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.path = path
        self.specials = vocabulary.specials
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.by_part = WordCache(lambda part: self.encode_part(" " + part))

    @cached_property
    def long(self) -> Tokenizer:
        """The file's own tokenizer, loaded only where a long part needs it."""
        rules = Tokenizer.from_file(self.path)
        rules.no_truncation()
        rules.no_padding()
        rules.encode_special_tokens = True
        return rules

    def encode_part(self, part: str) -> bytes:
        if len(part) <= SHORT_CHARS:
            ids = self.short.encode_ordinary(part)
        else:
            ids = self.long.encode(part, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text``; a special token's string becomes that token."""
        encoded = []
        for stretch in self.cut.split(text) if self.cut else [text]:
            if stretch in self.specials:
                encoded.append(np.array(self.specials[stretch], "<u4").tobytes())
            elif stretch:
                first, *others = split_before_words(stretch)
                encoded.append(self.encode_part(first))
                encoded.extend(map(self.by_part.__getitem__, others))
        return b"".join(encoded)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One per Python worker and file."""
    return Encoder(path)


def token_ids(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``doc_id`` and the ``ids`` of ``text`` and then ``end_id``, as little-endian 32-bit integers.

    A null text counts as empty. Ids take more room than the text, so a worker
    hands them over after every few documents.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array(end_id, "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, HANDED_ROWS):
                doc_id, texts = batch.slice(at, HANDED_ROWS).columns
                ids = [encoder(vocabulary).encode(text or "") + end for text in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(encode, StructType().add("doc_id", rows.schema["doc_id"].dataType).add("ids", "binary"))


def binary_pieces(ids: Column, longest: int) -> Column:
    """Cut packed 32-bit ``ids`` into ``longest`` pieces and the binary digits of what is left."""
    total = (F.octet_length(ids) / 4).cast("long")
    whole = F.when(total >= longest, F.transform(
        F.sequence(F.lit(1).cast("long"), F.floor(total / longest)),
        lambda i: F.struct(((i - 1) * longest).alias("start"), F.lit(longest).cast("long").alias("length")),
    )).otherwise(F.array())
    digits = [1 << k for k in reversed(range(longest.bit_length() - 1))]
    rest = F.filter(F.array(*[
        F.struct(
            (total - total % (2 * digit)).alias("start"),
            F.when(total % (2 * digit) >= digit, digit).otherwise(0).cast("long").alias("length"),
        )
        for digit in digits
    ]), lambda piece: piece["length"] > 0)
    return F.transform(F.concat(whole, rest), lambda piece: F.struct(
        piece["start"].alias("start"),
        piece["length"].alias("length"),
        F.substring(ids, (piece["start"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int")).alias("ids"),
    ))


def pack(documents: DataFrame, vocabulary: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut every document into sequences: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers,
    ``start`` the number of the document's ids before it, ``doc_tokens`` the
    document's ids with the closing ``end_id``. ``longest`` must be a power of
    two. Each piece is one sequence, so ``offset`` is 0. A null or empty text
    gives one piece that holds only ``end_id``; repeated rows are packed each
    on its own; other columns are ignored.
    """
    if longest < 2 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    pieces = token_ids(documents, vocabulary, end_id).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("doc_tokens"),
        F.explode(binary_pieces(F.col("ids"), longest)).alias("piece"),
    )
    return pieces.select(
        "doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(pieces: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet, one folder per length, and return them as stored there."""
    pieces.write.partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(pieces.columns)

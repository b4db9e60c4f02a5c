"""Token counts of whole texts, without producing token ids.

A byte-pair tokenizer merges the adjacent pair with the lowest rank until no
known pair is left, and every merge removes one symbol. So a word has as many
tokens as it has bytes, less its merges. The pairs of a word wait in a heap
and the symbols form a linked list, which keeps a word of n bytes at
O(n log n) steps, also when a text of megabytes has no space at all.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.llm.vocabulary import WordCache, byte_alphabet, read_vocabulary, split_before_words

# How a byte-level tokenizer cuts a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges a word takes, always merging the lowest-ranked pair, leftmost first."""
    end = len(symbols)
    following = list(range(1, end + 1))
    previous = list(range(-1, end - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    done = 0
    while heap:
        rank, left = heappop(heap)
        right = following[left]
        if right == end or ranks.get((symbols[left], symbols[right])) != rank:
            continue  # one of the two has been merged with another neighbour since
        symbols[left] += symbols[right]
        symbols[right] = ""
        after = following[left] = following[right]
        done += 1
        if after < end:
            previous[after] = left
            if (new := ranks.get((symbols[left], symbols[after]))) is not None:
                heappush(heap, (new, left))
        before = previous[left]
        if before >= 0 and (new := ranks.get((symbols[before], symbols[left]))) is not None:
            heappush(heap, (new, before))
    return done


class TokenCounter:
    """Counts the tokens of texts with one byte-level vocabulary file."""

    def __init__(self, path: str):
        vocabulary = read_vocabulary(path)
        if vocabulary.word_end or vocabulary.lower_case:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self.ranks = vocabulary.ranks
        self.specials = regex.compile("|".join(map(regex.escape, vocabulary.specials)) or r"(?!)")
        self.alphabet = byte_alphabet()
        self.by_word = WordCache(self.count_word)
        self.by_part = WordCache(lambda part: self.count_part(" " + part))

    def count_word(self, word: str) -> int:
        symbols = [self.alphabet[b] for b in word.encode()]
        return len(symbols) - merges(symbols, self.ranks)

    def count_part(self, part: str) -> int:
        return sum(map(self.by_word.__getitem__, WORDS.findall(part)))

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token's string counts as one token."""
        total = 0
        plain = self.specials.split(text)
        for stretch in plain:
            first, *others = split_before_words(stretch)
            total += self.count_part(first) + sum(map(self.by_part.__getitem__, others))
        return total + len(plain) - 1


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One per Python worker and file."""
    return TokenCounter(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of ``text`` (long) with the byte-level tokenizer file ``vocabulary``; null counts as empty."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter(vocabulary).count)

    return count(F.coalesce(text, F.lit("")))


def token_counts(documents: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Size of each document: ``doc_id, n_bytes, n_tokens, over_limit``.

    One row per input row, repeated rows included. A null text counts as
    empty and has no tokens; a null ``doc_id`` stays null. Other columns are
    ignored. ``over_limit`` tells whether the text has more than ``limit``
    tokens.
    """
    sized = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"),
    )
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)

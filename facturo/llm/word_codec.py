"""Encode texts with a word-ending byte-pair vocabulary, and decode the ids again.

In byte-pair encoding the tokens of a word's prefix, without its last one,
are themselves the tokens of a shorter prefix. So one token per prefix, its
last, holds the encoding of every prefix. New words are put in a trie and
walked depth first: the last tokens along the current branch stay on a stack,
and a prefix that many words share is encoded once.

The trie is kept as its words in sorted order, which is the order of a
depth-first walk: what a word shares with the word before it is the branch
they have in common.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from os.path import commonprefix
from struct import pack
from unicodedata import category

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from facturo.llm.vocabulary import CACHED_WORD_CHARS, byte_alphabet, read_vocabulary

# How the tokenizer cuts lower-case ASCII text without white space into words.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
# The same for the first two blocks of Latin letters, which have one normal form and whose lower case lies in them.
LATIN_END = "\u0180"
LETTERS, NUMBERS = ("".join(c for c in map(chr, range(ord(LATIN_END))) if category(c)[0] == kind) for kind in "LN")
LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{LETTERS}{NUMBERS}]+")
BYTES = dict(enumerate(byte_alphabet()))
# Tokens are looked up by their last characters, so many; shorter tokens are always tried.
ENDING = 3
SHORT = [3, 2, 1]
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
# Most parts of texts and pairs of tokens that a worker remembers, some 50 and 80 MB.
CACHED_PARTS = 200_000
CACHED_PAIRS = 300_000
# Control characters that Python counts as white space and Unicode does not.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


class WordCodec:
    """Encodes and decodes texts with one vocabulary file that marks word ends."""

    def __init__(self, path: str):
        vocabulary = read_vocabulary(path)
        if not vocabulary.word_end or not vocabulary.lower_case:
            raise ValueError(f"{path} is not a lower-case vocabulary with word ends")
        self.ids = vocabulary.ids
        self.ranks = vocabulary.ranks
        self.specials = vocabulary.specials
        self.word_end = vocabulary.word_end
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        self.rules = Tokenizer.from_file(path)
        self.packed = {token: pack("<I", number) for token, number in self.ids.items()}
        self.endings = self.lengths_by_ending()
        # The merge that makes each token: its rank and the two symbols it joins.
        self.made = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        self.tokens = {number: token for token, number in [*self.ids.items(), *self.specials.items()]}
        self.fits: dict[tuple[str, str], bool] = {}
        # What is known of parts: those met lately, and those met before them.
        self.parts: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def is_whole(self, token: str) -> bool:
        """Whether merging ``token``'s own symbols, lowest rank first, gives ``token`` back."""
        stem = token.removesuffix(self.word_end)
        symbols = [*stem[:-1], stem[-1] + token[len(stem) :]]
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                return False
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return True

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins two tokens that stand side by side.

        Goes back in time: the token that was merged later is taken apart
        first, and the symbols then side by side must not have had a merge
        that came earlier. Of two equal merges the left one comes first.
        """
        rank = self.ranks.get((left, right))
        while rank is None:
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left is None and made_right is None:
                return True
            if made_left is None or (made_right is not None and made_right[0] >= made_left[0]):
                limit, right = made_right[0] + 1, made_right[1]
            else:
                limit, left = made_left[0], made_left[2]
            rank = self.ranks.get((left, right))
            if rank is not None and rank >= limit:
                rank = None
        return False

    def follows(self, before: str, token: str) -> bool:
        """Whether ``token`` stays whole after the token ``before`` ("" at a word's start)."""
        known = self.fits.get((before, token))
        if known is None:
            if len(self.fits) >= CACHED_PAIRS:
                self.fits.clear()
            known = self.stay_apart(before, token) and self.follows("", token) if before else self.is_whole(token)
            self.fits[before, token] = known
        return known

    def lengths_by_ending(self) -> dict[str, list[int]]:
        """For each ending (with its word-end mark), the lengths that a token may have, longest first."""
        lengths: dict[str, set[int]] = {}
        for token in self.ids:
            stem = token.removesuffix(self.word_end)
            if len(stem) > ENDING:
                lengths.setdefault(stem[-ENDING:] + token[len(stem) :], set()).add(len(stem))
        return {ending: sorted(some, reverse=True) + SHORT for ending, some in lengths.items()}

    def last_token(self, word: str, end: int, last: list[str], mark: str = "") -> str:
        """The last token of ``word[:end]``; ``last`` holds those of shorter prefixes."""
        for length in self.endings.get(word[max(0, end - ENDING) : end] + mark, SHORT):
            if length <= end:
                token = word[end - length : end] + mark
                if token in self.ids:
                    before = last[end - length]
                    fits = self.fits.get((before, token))
                    if fits or (fits is None and self.follows(before, token)):
                        return token
        raise ValueError(f"the vocabulary lacks a symbol of {word[:end]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct ``words`` (in the byte alphabet), walking their trie depth first."""
        encoded = {}
        last, branch = [""], ""
        for word in sorted(words):
            del last[len(commonprefix((branch, word))) + 1 :]
            for end in range(len(last), len(word)):
                last.append(self.last_token(word, end, last))
            branch = word[: len(last) - 1]
            token = self.last_token(word, len(word), last, self.word_end)
            ids = [self.packed[token]]
            start = len(word) + len(self.word_end) - len(token)
            while start:
                ids.append(self.packed[last[start]])
                start -= len(last[start])
            encoded[word] = b"".join(reversed(ids))
        return encoded

    def words(self, part: str) -> list[str]:
        """The words of ``part`` in the byte alphabet."""
        if part.isascii() and part.isprintable():
            return WORDS.findall(part.lower())
        if part.isprintable() and max(part) < LATIN_END:
            return [w if w.isascii() else w.encode().decode("latin-1").translate(BYTES) for w in LATIN_WORDS.findall(part.lower())]
        plain = self.rules.normalizer.normalize_str(part)
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(plain)]

    def learn(self, parts: set[str]) -> None:
        """Encode the parts between white space that have not been seen yet."""
        new = parts - self.parts.keys()
        if len(self.parts) + len(new) > CACHED_PARTS:
            self.older, self.parts, new = self.parts, {}, parts
        for part in new & self.older.keys():
            self.parts[part] = self.older[part]
        words_of = {part: self.words(part) for part in new - self.older.keys()}
        words = {word for words in words_of.values() for word in words}
        # A plain word may have stood alone before, and then its ids are known.
        alone = {w: self.parts.get(w) or self.older.get(w) for w in words if w.isascii()}
        encoded = {word: ids for word, ids in alone.items() if ids}
        encoded |= self.encode_words(words - encoded.keys())
        for part, words in words_of.items():
            self.parts[part] = encoded[words[0]] if len(words) == 1 else b"".join([encoded[word] for word in words])

    def split(self, text: str) -> list[str]:
        """Special tokens, and the parts of what lies between them."""
        parts = []
        for stretch in self.cut.split(text):
            if stretch in self.specials:
                parts.append(stretch)
            elif SEPARATORS.search(stretch):
                parts.extend(filter(None, WHITE_SPACE.split(stretch)))
            else:
                parts.extend(stretch.split())
        return parts

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [self.split(text) for text in texts]
        special = {token: np.array(number, "<u4").tobytes() for token, number in self.specials.items()}
        self.learn(set().union(*split) - special.keys())
        self.parts.update(special)
        encoded = [b"".join(map(self.parts.__getitem__, parts)) for parts in split]
        for part in {part for parts in split for part in parts if len(part) > CACHED_WORD_CHARS}:
            self.parts.pop(part, None)
        return encoded

    def decode(self, ids: bytes) -> str:
        """Tokens of the ids, joined by spaces: the file names no decoder that would drop word ends."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> WordCodec:
    """One per Python worker and file."""
    return WordCodec(path)

# Texts are encoded in groups of about so many characters, which bounds a worker's memory.
GROUP_CHARS = 4_000_000


def round_trip(text: Column, vocabulary: str) -> Column:
    """Struct of ``text``'s ids (little-endian 32-bit) and the text they decode to; null counts as empty."""

    @F.pandas_udf("ids binary, decoded string")
    def encode_decode(texts: pd.Series) -> pd.DataFrame:
        words = codec(vocabulary)
        group = texts.str.len().cumsum() // GROUP_CHARS
        ids = [encoded for _, some in texts.groupby(group, sort=False) for encoded in words.encode(some)]
        return pd.DataFrame({"ids": ids, "decoded": map(words.decode, ids)}, dtype=object)

    return encode_decode(F.coalesce(text, F.lit("")))


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode whole texts: ``doc_id, n_tokens, ids, decoded``.

    One row per input row, repeated rows included. A null or empty text has no
    ids and decodes to the empty string. Special tokens' strings inside a text
    become those tokens. Other columns are ignored.
    """
    coded = documents.select("doc_id", round_trip(F.col("text"), vocabulary).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.ids", "coded.decoded"
    )

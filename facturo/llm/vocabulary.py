"""Byte-pair vocabularies read from tokenizer JSON files, and caches of what words encode to.

The file must be readable under the same path on every node. Each Python
worker reads it once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

# Cached words are at most this long and so many, which keeps a full cache below some 50 MB.
CACHED_WORD_CHARS = 48
CACHED_WORDS = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: token ids, merge ranks, special tokens and the word-end mark."""

    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    specials: dict[str, int]
    word_end: str
    lower_case: bool


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    return Vocabulary(
        ids=model["vocab"],
        ranks={tuple(pair): rank for rank, pair in enumerate(merges)},
        specials={t["content"]: t["id"] for t in content["added_tokens"]},
        word_end=model.get("end_of_word_suffix") or "",
        lower_case="Lowercase" in json.dumps(content["normalizer"]),
    )


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)]


class WordCache(dict):
    """Remembers ``compute(word)`` of short words.

    When full, it starts anew and keeps the old words aside until it is full
    again, so that frequent words stay.
    """

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self.compute = compute
        self.older: dict[str, object] = {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


def split_before_words(text: str) -> list[str]:
    """Cut ``text`` at each space that stands right before a non-space character.

    A byte-level tokenizer always starts a new piece there, so the parts can
    be encoded one by one, each but the first with its space put back.
    """
    if LOOSE_SPACE.search(text):
        return SPACE_BEFORE_WORD.split(text)
    return text.split(" ")

"""Token ids of whole texts with a byte-level vocabulary file.

Long texts are encoded block by block. A single space between two words starts
a new token, so the ids of the blocks are those of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from facturo.llm.packing import Encoder

# Characters encoded at once, which bounds a worker's memory.
BLOCK_CHARS = 500_000
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# The fast encoder has no room for longer runs of white space.
WHITE_RUN = re.compile(r"\s{50000}")


def blocks(text: str) -> Iterator[str]:
    """``text`` cut before single spaces, so that all blocks but the first start with one."""
    start = 0
    while len(text) - start > BLOCK_CHARS and (cut := SINGLE_SPACE.search(text, start + BLOCK_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class ByteIds:
    """Encodes texts with one vocabulary file.

    With ``special``, a special token's string becomes that token; otherwise it is plain text.
    """

    def __init__(self, path: str, special: bool):
        self.codes = Encoder(path)
        self.special = list(self.codes.specials) if special else []
        if not special:
            self.codes.specials, self.codes.cut = {}, None
        self.largest = max(self.codes.short.max_token_value, *self.codes.specials.values(), 0)

    def encode_block(self, block: str) -> np.ndarray:
        if any(token in block for token in self.special) or (len(block) > 50_000 and WHITE_RUN.search(block)):
            return np.frombuffer(self.codes.encode(block), "<u4")
        return np.array(self.codes.short.encode_ordinary(block), "<u4")

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(list(map(self.encode_block, blocks(text))))


@lru_cache(maxsize=4)
def byte_ids(path: str, special: bool = True) -> ByteIds:
    """One per Python worker, file and treatment of special tokens."""
    return ByteIds(path, special)

"""Alignment of two tokenizers against a plain version that walks both token lists."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from facturo.llm import byte_ids, token_alignment
from facturo.llm.vocabulary import byte_alphabet

PARTS = [" ", "  ", "\n", "\t", "the", " the", "ing", "1", "23", ".", "!!", "é", "中", "👍🏽", "\x00", "<s>", "<|endoftext|>", "\r"]
BYTES = {symbol: b for b, symbol in enumerate(byte_alphabet())}


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(200)]
    return [None, "", " ", "   ", "a ▁ b", "word " * 3000, "unbroken" * 300, *made]


def plain_alignment(text, left, right):
    """Groups and links by walking the ends of both token lists."""
    if not text:
        return [], []
    a, b = left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)
    spelled_a = [bytes(BYTES[c] for c in left.id_to_token(i)) for i in a]
    pieces = [right.id_to_piece(i) for i in b]
    spelled_b = [bytes([int(p[3:-1], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return [], []
    groups, links, i, j, size_a, size_b, own_a, own_b = [], [], 0, 0, 0, 0, [], []
    while i < len(a) or j < len(b):
        if size_a <= size_b:
            size_a, own_a, i = size_a + len(spelled_a[i]), [*own_a, a[i]], i + 1
        else:
            size_b, own_b, j = size_b + len(spelled_b[j]), [*own_b, b[j]], j + 1
        if size_a == size_b:
            groups.append((own_a, own_b))
            links.append((own_a[-1], own_b[-1]))
            own_a, own_b = [], []
    return groups, links


@pytest.fixture(scope="module")
def expected():
    left, right = files()
    left, right = Tokenizer.from_file(left), SentencePieceProcessor(model_file=right)
    left.encode_special_tokens = True
    return [plain_alignment(text, left, right) for text in texts()]


def documents(spark):
    return spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts())], "doc_id long, text string, links int")


@pytest.mark.parametrize("block", [50, byte_ids.BLOCK_CHARS])
def test_groups_and_links(monkeypatch, expected, block):
    monkeypatch.setattr(byte_ids, "BLOCK_CHARS", block)
    aligned = token_alignment.Aligner(*files()).align([text or "" for text in texts()])
    for (n_a, n_b, text, found), (groups, links) in zip(aligned, expected, strict=True):
        assert text == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert [(link >> 32, link & 0xFFFFFFFF) for link in np.frombuffer(found, "<i8").tolist()] == links
        assert (n_a, n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))


def test_links_are_rated_by_the_whole_corpus(spark, expected):
    counts = Counter(link for _, links in expected for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    aligned = token_alignment.align_tokens(documents(spark), *files())
    got = {r.doc_id: (r.n_links, r.count_sum, r.n_best) for r in token_alignment.score_links(aligned).collect()}
    assert got == {
        i: (len(links), sum(counts[link] for link in links), sum(counts[link] == best[link[1]] for link in links))
        for i, (_, links) in enumerate(expected)
    }


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    got = token_alignment.score_links(token_alignment.align_tokens(rows, *files())).collect()
    assert sorted((str(r.doc_id), r.n_links, r.count_sum, r.n_best) for r in got) == [("1", 0, 0, 0), ("None", 2, 4, 2), ("None", 2, 4, 2)]
    assert token_alignment.score_links(token_alignment.align_tokens(rows.limit(0), *files())).collect() == []

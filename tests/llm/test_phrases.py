"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from facturo.llm import phrases

WORDS = ["a", "b", "C", "c", "new", "York", "é", "x-y", "<0>", "\x1c", "\x00"]
LINKS = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "\x0c", "?!"]


def rows():
    rng = random.Random(5)
    made = ["".join(rng.choice(WORDS[: rng.randint(3, 11)]) + rng.choice(LINKS) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    known = ["in new york city we go"] * 9 + ["new york city " * 40, None, "", " \t ", "..."]
    return [(i, text, rng.choice(["en", "fr", None]), 1) for i, text in enumerate(made + known)] + [(None, "a b a b", "en", 1)] * 2


def plain_collocations(rows, least, longest, percent, top):
    counts, total = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(
                tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)
            )
    result = []
    for lang, every in counts.items():
        found = {phrase: a for phrase, a in every.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in found.items():
            longer = [f for other, f in found.items() if len(other) > len(phrase) and f * 100 >= a * percent and any(
                other[i : i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1)
            )]
            if not longer:
                cuts = ((every[phrase[:k]], every[phrase[k:]], k) for k in range(1, len(phrase)))
                score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for l, r, k in cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [
            (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
            for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)
        ]
    return sorted(result)


@pytest.mark.parametrize("percent, top, bits", [(100, 2000, 1 << 26), (70, 12, 1 << 15)])
def test_equals_a_plain_count(spark, monkeypatch, percent, top, bits):
    # The second case has bit maps so small that phrases share bits.
    monkeypatch.setattr(phrases, "MAP_BITS", bits)
    documents = spark.createDataFrame(rows(), "doc_id long, text string, lang string, n int").repartition(3)
    got = phrases.collocations(documents, least=5, absorbed_percent=percent, top=top)
    expected = plain_collocations(rows(), 5, 5, percent, top)
    assert sorted(map(tuple, got.collect())) == expected
    assert len(expected) > 20


def test_blocks_end_with_pieces(monkeypatch):
    texts = ["one two. three", "", "four five", "six;seven " * 9]
    whole = [word for words in phrases.pieces(texts) for word in words]
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 12)
    blocks = list(phrases.pieces(texts))
    assert len(blocks) > 3 and all(words[-1] == phrases.BREAK for words in blocks)
    assert [word for words in blocks for word in words] == whole


def test_counts_past_64_bits(spark):
    row = spark.createDataFrame([(10**9, 10**10, 10**9, 10**9)], "a long, n long, l long, r long")
    assert row.select(phrases.score()).first()[0] == 10**4


def test_no_phrases(spark):
    documents = spark.createDataFrame([(1, "one two", "en"), (2, None, None)], "doc_id long, text string, lang string")
    assert phrases.collocations(documents).collect() == []
    assert phrases.collocations(documents.limit(0)).collect() == []

"""Exact duplicates against a plain comparison of whole texts."""

import hashlib
import random

import pytest

from facturo.llm import chunk_dedup


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("common_share", [chunk_dedup.COMMON_SHARE, 8])
def test_groups_of_equal_texts(spark, monkeypatch, common_share):
    monkeypatch.setattr(chunk_dedup, "COMMON_SHARE", common_share)
    rng = random.Random(4)
    long = " ".join(rng.choices(["alpha", "Beta", "gamma", "ÉTÉ", "delta\n", "👍"], k=8000))
    texts = [None, "", "a", "A", "é", "É", "É", long, long, long + ".", "." + long, long.lower(), "x" * 40_000, "X" * 40_000,
             "y" * 8192, "y" * 8193, "\n", "İ", "i̇", long[:5000] + long]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "a", "x"), (None, "only here", "x")]
    got = chunk_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    expected = []
    for i, text, _ in rows:
        same = [j for j, other, _ in rows if lower_ascii(other) == lower_ascii(text)]
        keep = max((j for j in same if j is not None), default=None)
        expected.append((i, keep, len(same), i == keep, hashlib.sha256(lower_ascii(text).encode()).hexdigest()))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_chunks_follow_the_content(spark):
    rng = random.Random(2)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrst", k=5)) for _ in range(9000))
    rows = spark.createDataFrame([(0, text), (1, "inserted " + text)], "doc_id long, text string")
    cut = [r.chunks for r in rows.select("doc_id", chunk_dedup.chunks(rows.text).alias("chunks")).orderBy("doc_id").collect()]
    assert ["".join(c) for c in cut] == [text, "inserted " + text]
    assert len(set(cut[0]) & set(cut[1])) > 0.8 * len(cut[0]) > 10


def test_no_documents(spark):
    assert chunk_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []

"""Repeated passages against a set of all earlier 100-byte strings."""

import random

from facturo.llm import repeated_passages


def plain(texts):
    """Expected bytes removed, stretches and remaining bytes of each text, in order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                removed[start : start + 100] = b"\1" * 100
            seen.add(string)
        runs = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        results.append((len(data), sum(removed), runs, bytes(b for b, r in zip(data, removed) if not r)))
    return results


def documents():
    rng = random.Random(9)

    def prose(n):
        return " ".join(rng.choices(["thé", "of", "ing", "tion", "er", "👍", "and", "on\n"], k=n))

    passages = [prose(n) for n in (40, 60, 25, 30, 200)]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "ab" * 400, "b" * 3000, passages[4], passages[4], passages[4][:-3] + "x"]
    for _ in range(60):
        parts = [prose(rng.randint(0, 60)), *rng.sample(passages, rng.randint(0, 3)), prose(rng.randint(0, 40))]
        rng.shuffle(parts)
        texts.append("".join(parts))
    return [*texts, prose(12_000) + passages[3] + prose(26_000) + passages[3]]


def test_removed_bytes(spark):
    texts = documents()
    assert max(len(t or "") for t in texts) > 2 * repeated_passages.STRETCH
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, place string")
    got = repeated_passages.remove_repeats(rows.repartition(5)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == plain(texts)


def test_shuffle_join_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "broadcast_if_small", lambda table: table)
    texts = documents()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_passages.remove_repeats(rows).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == plain(texts)


def test_odd_rows(spark):
    text = "x1y2" * 10 + "unlike the rest of it, which goes on and on for more than a hundred bytes in all, as it must"
    rows = spark.createDataFrame([(None, text), (3, text), (3, None), (5, "z")], "doc_id long, text string")
    got = {(r.doc_id, r.n_bytes): r.n_removed for r in repeated_passages.remove_repeats(rows).collect()}
    assert got == {(None, len(text)): 0, (3, len(text)): len(text), (3, 0): 0, (5, 1): 0}
    assert repeated_passages.remove_repeats(rows.limit(0)).collect() == []


def test_rows_that_share_an_id_keep_one_copy(spark):
    rng = random.Random(4)
    one, two, three = ("".join(rng.choices("abcdefgh ", k=n)) for n in (150, 400, 300))
    texts = [(7, one), (7, one), (None, two), (None, two[:200] + three), (None, three), (None, three)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    got = repeated_passages.remove_repeats(rows).collect()
    expected = plain([text for _, text in sorted(texts, key=lambda r: r[0] or 0)])
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(expected)

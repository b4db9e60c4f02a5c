"""Token counts, packing and the word codec against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from facturo.llm import packing, token_counts, word_codec

PARTS = [
    " ", "  ", "\n", "\t", "a", "b", "the", " the", "'s", "'ll", "1", "23", ".", "!!", "é", "中", "\x1c", "\x85", "　",
    "<|endoftext|>", "<|endof", "ſ", "'S", "Σ", "ΑΣ ", "İ", "aaa", "hello", "́", "👍🏽", "\x00",
]


def texts():
    rng = random.Random(7)
    return [None, "", "a" * 30_000, " " * 3000, "ab" * 9000 + " x", *("".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(400))]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark):
    rows = [(i, text, "x") for i, text in enumerate(texts())] + [(None, "no id", "x"), (1, "", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.fixture(scope="module")
def byte_ids():
    rules = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    return [rules.encode(t or "", add_special_tokens=False).ids for t in texts()]


def test_counts_equal_the_tokenizer(spark, byte_ids):
    got = token_counts.token_counts(documents(spark), vocabulary("byte_bpe_50k.json"), limit=20).collect()
    assert len(got) == len(byte_ids) + 2
    expected = {(i, len((t or "").encode()), len(ids), len(ids) > 20) for i, (t, ids) in enumerate(zip(texts(), byte_ids))}
    assert {tuple(r) for r in got if r.doc_id is not None} == expected


def test_pieces_cover_each_document_once(spark, byte_ids):
    got = packing.pack(documents(spark), vocabulary("byte_bpe_50k.json"), longest=64).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    for r in got:
        assert r.offset == 0 and r.length <= 64 and r.length.bit_count() == 1 and len(r.ids) == 4 * r.length
    for i, ids in enumerate(byte_ids):
        pieces = sorted({(r.start, r.length, bytes(r.ids), r.doc_tokens) for r in got if r.doc_id == i})
        assert np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist() == ids + [0]
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces[:-1])]).tolist()
        assert {p[3] for p in pieces} == {len(ids) + 1}


def test_buckets_hold_one_length_each(spark, out_root):
    packed = packing.pack(documents(spark), vocabulary("byte_bpe_50k.json"), longest=8)
    stored = packing.write_buckets(packed, f"{out_root}/packed")
    assert stored.dtypes == packed.dtypes
    assert sorted(stored.collect(), key=repr) == sorted(packed.collect(), key=repr)
    assert {name for name in os.listdir(f"{out_root}/packed") if "=" in name} == {f"length={n}" for n in (1, 2, 4, 8)}
    assert packing.write_buckets(packed.limit(0), f"{out_root}/none").collect() == []


def test_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack(documents(spark), vocabulary("byte_bpe_50k.json"), longest=1000)


def test_codec_equals_the_tokenizer(spark):
    rules = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    got = word_codec.encode_documents(documents(spark), vocabulary("word_bpe_49k.json")).collect()
    assert len(got) == len(texts()) + 2
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts()):
        ids = rules.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(by_id[i].ids, "<u4").tolist() == ids and by_id[i].n_tokens == len(ids)
        assert by_id[i].decoded == rules.decode(ids, skip_special_tokens=False)


def test_latin_words_are_cut_as_by_the_tokenizer_and_without_it(monkeypatch):
    path = vocabulary("word_bpe_49k.json")
    rules, codec = Tokenizer.from_file(path), word_codec.WordCodec(path)

    def check(end):
        letters = [chr(c) for c in range(end) if chr(c).isprintable() and chr(c) != " "]
        parts = [*letters, *(f"É{c}t{c}{c}'s2" for c in letters)]
        for part, ids in zip(parts, codec.encode(parts)):
            assert np.frombuffer(ids, "<u4").tolist() == rules.encode(part, add_special_tokens=False).ids, part

    check(0x300)
    codec.parts.clear()
    monkeypatch.setattr(codec, "rules", None)
    check(0x180)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(none, vocabulary("byte_bpe_50k.json")).collect() == []
    assert packing.pack(none, vocabulary("byte_bpe_50k.json")).collect() == []
    assert word_codec.encode_documents(none, vocabulary("word_bpe_49k.json")).collect() == []

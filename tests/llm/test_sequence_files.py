"""Stored token ids against the tokenizers library, read back whole and at random."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from facturo.llm import sequence_files

# Made up: texts of no, few and very many ids, one that spells the end id, and very much white space.
TEXTS = [None, "", "one two", "#" * 7, "many words " * 5000, "<|endoftext|>", "é中👍🏽 \n\t x", " " * 600_000 + "x " * 300_000]


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected_ids():
    rules = Tokenizer.from_file(vocabulary())
    return [[*rules.encode(text or "", add_special_tokens=False).ids, 2] for text in TEXTS]


def written(spark, out_root, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, path string, part string")
    return sequence_files.write_sequences(documents.repartition(3), vocabulary(), f"{out_root}/ids", length=16)


def test_documents_come_back_in_order(spark, out_root):
    rows = [(10 * i, text, "x", "y") for i, text in enumerate(TEXTS)]
    got = sequence_files.read_documents(written(spark, out_root, rows)).orderBy("doc_id").collect()
    ids = expected_ids()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == ids
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids[:-1])]).tolist()
    assert [r.n_tokens for r in got] == list(map(len, ids))


def test_part_of_the_index(spark, out_root):
    index = written(spark, out_root, [(i, text, "x", "y") for i, text in enumerate(TEXTS)])
    got = sequence_files.read_documents(index.where("doc_id in (4, 6)").orderBy(-index["doc_id"])).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == [expected_ids()[i] for i in (6, 4)]


def test_files_hold_equal_sequences_and_masks(spark, out_root):
    index = written(spark, out_root, [(i, text, "x", "y") for i, text in enumerate(TEXTS)])
    files = [r.path for r in index.select("part", "path").distinct().orderBy("part").collect()]
    stored, followed = [], []
    for path in files:
        files, inside = sequence_files.file_system(path)
        reader = pa.ipc.open_file(files.open_input_file(inside))
        for number in range(reader.num_record_batches):
            ids, mask = sequence_files.sequence_batch(reader, number)
            assert ids.shape == (len(mask), 16) and ids.dtype == np.uint16
            assert not ids.flags.owndata and not mask.flags.owndata
            stored += ids.ravel().tolist()
            followed += np.unpackbits(mask, axis=1, bitorder="little").ravel().tolist()
    assert len(stored) % 16 == 0 and len(stored) == len(followed)
    # Between documents lies at most the padding of a file.
    at = 0
    for ids in expected_ids():
        while stored[at : at + len(ids)] != ids:
            assert stored[at] == followed[at] == 0
            at += 1
        assert followed[at : at + len(ids)] == [1] * (len(ids) - 1) + [0]
        at += len(ids)
    assert not any(stored[at:]) and len(stored) - at < 16


def test_length_must_fill_bytes(spark, out_root):
    with pytest.raises(ValueError):
        sequence_files.SequenceFile(f"{out_root}/x.arrow", 1001, "<u2")


def test_repeated_and_missing_ids(spark, out_root):
    rows = [(5, "b", "x", "y"), (5, "b", "x", "y"), (None, "a a", "x", "y"), (None, None, None, None)]
    got = sequence_files.read_documents(written(spark, out_root, rows)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 5, 5]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()


def test_no_documents(spark, out_root):
    assert sequence_files.read_documents(written(spark, out_root, [])).collect() == []

"""The stages of the corpus pipeline on a small corpus made up for the test."""

import random

import corpus_pipeline
from facturo.sinks.writers import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def stored(spark, texts, folder):
    """``documents`` with the given ids and texts, and ``labels`` that call none of them toxic."""
    rows = [(i, text, "en", None, len(text or "")) for i, text in texts]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def prose(seed, n=300):
    return " ".join(random.Random(seed).choices([f"word{k}" for k in range(500)], k=n))


def test_one_exact_copy_stays(spark, out_root):
    texts = [(1, "A text"), (2, "a text"), (2, "a text"), (2, "another"), (None, "another"), (None, "alone"), (None, "alone"), (4, None), (5, "")]
    docs = stored(spark, texts, out_root)
    kept = STAGES["exact duplicates"](spark, docs, out_root)
    assert kept.schema == docs.schema
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == [(2, "a text"), (2, "another"), (5, ""), (None, "alone")]


def test_one_near_copy_stays(spark, out_root):
    texts = [(1, prose(1)), (2, prose(1).upper()), (2, prose(2)), (2, prose(2)), (7, prose(3)), (8, None)]
    docs = stored(spark, texts, out_root)
    kept = STAGES["near duplicates"](spark, docs, out_root)
    assert kept.schema == docs.schema
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, prose(1)), (2, prose(2)), (7, prose(3)), (8, None)], key=lambda r: r[0])


def test_chosen_rows_stay_when_splits_change(spark, out_root):
    docs = stored(spark, [(i, "keep" if i % 3 else "drop") for i in range(30)], out_root)

    def chosen(rows):
        found = saved(rows.where("text = 'keep'").select("doc_id"))
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        return found

    try:
        kept = corpus_pipeline.one_of_each(docs, chosen).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(r.doc_id for r in kept) == [i for i in range(30) if i % 3]


def test_whole_run(spark, out_root):
    stored(spark, [(1, prose(1)), (2, prose(1)), (3, prose(3) + " write to ann@example.org"), (None, prose(4)), (5, None)], out_root)
    pieces = corpus_pipeline.run(spark, out_root).collect()
    assert {r.doc_id for r in pieces} == {2, 3, None, 5}
    assert all(r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length for r in pieces)
    assert len({r.sequence_id for r in pieces}) == len(pieces)


def test_long_texts_and_columns_named_like_ours(spark, out_root):
    long = prose(8, 150_000) + " mail ann@example.org"
    docs = stored(spark, [(1, long), (2, long), (3, "short"), (4, None)], out_root)
    for name in ("row", "document", "found", "spans", "kept", "component_id", "fingerprint", "ids", "length"):
        docs = docs.withColumn(name, docs["doc_id"] + 100)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, out_root).write.parquet(f"{out_root}/{number}")
        assert (after := spark.read.parquet(f"{out_root}/{number}")).schema == docs.schema
        docs = after
    assert {r.doc_id: r.text for r in docs.collect()} == {2: long.replace("ann@example.org", "<EMAIL>"), 3: "short", 4: None}
    assert all(r.row == r.length == r.doc_id + 100 for r in docs.collect())
    pieces = corpus_pipeline.pack_sequences(spark, docs, out_root)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {2, 3, 4}


def test_no_documents(spark, out_root):
    stored(spark, [], out_root)
    assert corpus_pipeline.run(spark, out_root).collect() == []

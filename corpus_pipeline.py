"""Prepare a text corpus for training, stage by stage.

``STAGES`` names each stage and its function of ``(spark, docs, sf_dir)``.
Every stage works on all documents that the one before it kept. All but the
last return the columns of ``documents``; the last returns packed sequences.
Rows that repeat an id or have none are documents of their own, extra columns
are kept until packing, and an empty table gives an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm import chunk_dedup, packing, personal_data, simhash, toxicity
from facturo.llm.queries import DOCUMENTS, LABELS, tokenizer_file
from facturo.sinks.writers import scratch_root
from facturo.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifiers reject; null and empty texts stay."""
    chain = toxicity.train_on_documents(docs, read_table(spark, sf_dir, LABELS))
    return toxicity.without_toxic(docs, chain)


def one_of_each(docs: DataFrame, kept_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``kept_rows`` chooses, with all their columns.

    It sees each row under an id of its own, so that rows which repeat a
    ``doc_id`` or have none are told apart. The rows are stored with their
    numbers: another read of ``docs`` can number them differently, as its
    splits depend on the cores at hand.
    """
    path = scratch_root(docs.sparkSession, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    kept = kept_rows(rows.select(F.struct("document.doc_id", "row").alias("doc_id"), "document.text"))
    return rows.join(kept.select("doc_id.row"), "row", "left_semi").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text; null and empty texts count as one."""
    return one_of_each(docs, lambda rows: chunk_dedup.exact_duplicates(rows).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group; texts without words form one."""
    return one_of_each(docs, lambda rows: simhash.near_duplicates(rows).where("doc_id = component_id"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask e-mail and IP addresses, card and phone numbers; all documents stay, null and empty ones as they are."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token sequences of power-of-two lengths, stored in one folder per length.

    A null or empty text gives a sequence that holds only the end id.
    """
    packed = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.write_buckets(packed, scratch_root(spark, "packed"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's rows are stored before the next reads them."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    root = scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

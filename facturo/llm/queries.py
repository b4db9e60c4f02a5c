"""The text operators over the tables of one folder, with production parameters.

Each function takes ``(spark, folder)`` and returns one row per document,
piece or vector. Tokenizer files come from the folder in the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm import (
    chunk_dedup,
    embedding_links,
    packing,
    personal_data,
    phrases,
    repeated_passages,
    secret_scan,
    sequence_files,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
    word_codec,
)
from facturo.sinks.writers import scratch_root
from facturo.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context of 1024 tokens."""
    return token_counts.token_counts(read_table(spark, folder, DOCUMENTS), tokenizer_file("byte_bpe_50k.json"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences, with a checksum of each piece."""
    packed = packing.pack(read_table(spark, folder, DOCUMENTS), tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.write_buckets(packed, scratch_root(spark, "packed"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, DOCUMENTS))


def coded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's word-piece ids and of the text they decode to."""
    coded = word_codec.encode_documents(read_table(spark, folder, DOCUMENTS), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category for every document, by models trained on the labelled ones."""
    documents = read_table(spark, folder, DOCUMENTS)
    chain = toxicity.train_on_documents(documents, read_table(spark, folder, LABELS))
    return toxicity.score_toxicity(documents, chain)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every text, and the size of its group of equal texts."""
    return chunk_dedup.exact_duplicates(read_table(spark, folder, DOCUMENTS))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document, with a digest of the well-formed spans."""
    found = personal_data.personal_data(read_table(spark, folder, DOCUMENTS))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding."""
    return embedding_links.linked_vectors(read_table(spark, folder, EMBEDDINGS))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages seen earlier takes from every document, with a digest of the rest."""
    cut = repeated_passages.remove_repeats(read_table(spark, folder, DOCUMENTS))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document, with a digest of those of known form."""
    found = secret_scan.find_secrets(read_table(spark, folder, DOCUMENTS))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most, with their counts."""
    return phrases.collocations(read_table(spark, folder, DOCUMENTS))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document, and how usual its linked ids are."""
    documents = read_table(spark, folder, DOCUMENTS)
    aligned = token_alignment.align_tokens(
        documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = token_alignment.score_links(aligned.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")))
    return scored.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's ids lie in Arrow sequence files, with a checksum of what the files hold."""
    index = sequence_files.write_sequences(
        read_table(spark, folder, DOCUMENTS), tokenizer_file("byte_bpe_50k.json"), scratch_root(spark, "sequences")
    )
    read = sequence_files.read_documents(index)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

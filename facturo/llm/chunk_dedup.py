"""Exact duplicates by chunk recipes.

Texts are cut where their content says so, and each chunk gets an identifier.
A text's recipe is the ordered list of its chunk identifiers, and two texts
are equal when their recipes are. Only recipes move to find equal texts. A
chunk itself moves once, however many documents hold it, to verify that no
two different chunks have one identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.sinks.writers import saved

# A chunk ends after 1,024 to 8,192 characters: at the first word end after
# one of these letters, or else at the upper bound or the end of the text.
CHUNK = r"(?s).{1023,8190}?[f-m]\x20|.{1,8192}"

# A text is common when more than one in so many rows hold it, so fewer texts than that are.
COMMON_SHARE = 1000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def comparable(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def chunks(text: Column) -> Column:
    """Cut ``text`` into content-defined chunks, in order."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def verify_identifiers(texts: DataFrame) -> None:
    """Raise if two different chunks of ``text`` have one identifier."""
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    clashes = distinct.groupBy(identifier(F.col("chunk")).alias("id")).count().where("count > 1")
    if not clashes.isEmpty():
        raise ValueError("two different chunks have the same SHA-256 digest")


def with_groups(recipes: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row of ``recipes`` with its group.

    The groups of common texts go to their rows, so that those rows never meet
    in one task. Fewer than ``COMMON_SHARE`` such groups exist, and as each has
    that many copies, their recipes together are no longer than those of
    ``COMMON_SHARE`` average texts.
    """
    is_common = F.col("group_size") * COMMON_SHARE > recipes.count()
    common = F.broadcast(groups.where(is_common))
    others = recipes.join(common, "recipe", "left_anti").join(groups.where(~is_common), "recipe")
    return recipes.join(common, "recipe").unionByName(others)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are the same after lower-casing A-Z only; null
    counts as empty. The row with the largest ``doc_id`` of a group stays.
    One row per input row; rows that repeat a ``doc_id`` with one text are
    kept or dropped together. A null ``doc_id`` never stays beside others: it
    is kept only where its whole group has none. Other columns are ignored.
    """
    texts = documents.select("doc_id", comparable(F.col("text")).alias("text"))
    verify_identifiers(texts)
    recipes = saved(texts.select(
        "doc_id",
        F.transform(chunks(F.col("text")), identifier).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256"),
    ))
    groups = saved(recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return with_groups(recipes, groups).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )

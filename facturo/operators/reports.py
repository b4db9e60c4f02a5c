"""Backlog reports: what is left to bill and who has the most of it.

Counts are partial-then-final aggregates. The per-type top five uses a
``row_number`` window that Spark turns into a group limit applied before the
shuffle, so each task forwards at most five names per type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facturo.operators.selection import strict_pending_condition
from facturo.schema import ASSOCIATION, CLIENT_TYPES, STUDENT, VALUE_COLUMNS

TOP_K = 5


def backlog_counts(ledger: DataFrame) -> DataFrame:
    """One row: strict pending orders in total, of associations and of students."""
    pending = ledger.where(strict_pending_condition())
    return pending.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("client_type") == F.lit(ASSOCIATION)).alias("asso"),
        F.count_if(F.col("client_type") == F.lit(STUDENT)).alias("inte"),
    )


def orders_per_recipient(ledger: DataFrame) -> DataFrame:
    """Strict pending orders per exact (client type, recipient), with the first line."""
    pending = ledger.where(strict_pending_condition())
    return pending.groupBy("client_type", "recipient").agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("line").alias("first_line")
    )


def top_recipients(ledger: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per client type, the ``k`` names with the most strict pending orders.

    Ties go to the name whose first order comes first. Names are exact and
    case-sensitive; only the three client types, written exactly, are ranked.
    """
    counts = orders_per_recipient(ledger).where(F.col("client_type").isin(*CLIENT_TYPES))
    w = Window.partitionBy("client_type").orderBy(F.desc("n_orders"), F.asc("first_line"))
    ranked = counts.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
    return ranked.select("client_type", F.col("place").cast("int").alias("place"), "recipient", "n_orders")


def backlog_report(ledger: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top names per type, each row repeating the three backlog counts.

    The counts are one-row scalar subqueries, computed once and inlined.
    """
    counts = backlog_counts(ledger)
    return top_recipients(ledger, k).select(
        "*",
        counts.select("total").scalar().alias("total"),
        counts.select("asso").scalar().alias("asso"),
        counts.select("inte").scalar().alias("inte"),
    )


def run_preview(classified: DataFrame) -> DataFrame:
    """Counts shown before billing: pending, billable, and billable per type rank."""
    rank = F.col("type_rank")
    return classified.agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(rank.isNotNull()).alias("billable"),
        F.count_if(rank == 0).alias("asso"),
        F.count_if(rank == 1).alias("inte"),
        F.count_if(rank == 2).alias("exte"),
    )


def double_entries(ledger: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in every column but ``line``.

    Returns ``line``, ``first_line`` (the earliest row of its group of
    copies) and ``n_copies`` (rows in the group), for every row but the
    first of each group; nulls compare equal to nulls. The groups are found
    with a partial-then-final aggregate, so a group holding a third of the
    ledger is counted inside every map task; the rows meet their group in a
    null-safe equi-join, whose skewed partitions adaptive execution splits.
    """
    groups = (
        ledger.groupBy(*VALUE_COLUMNS)
        .agg(F.min("line").alias("first_line"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in VALUE_COLUMNS], "first_line", "n_copies")
    condition = None
    for c in VALUE_COLUMNS:
        term = ledger[c].eqNullSafe(g[f"_g_{c}"])
        condition = term if condition is None else condition & term
    # Copies compress so well that Spark could take very many for a small table to broadcast.
    joined = ledger.select("line", *VALUE_COLUMNS).join(g.hint("merge"), condition, "inner")
    return joined.where(F.col("line") > F.col("first_line")).select("line", "first_line", "n_copies")


"""Invoice numbering: which numbers are taken, which are free, who gets which.

Numbers are ``<period>-NNNN`` and restart every month. Within the issue
month, a number is free when it is above the highest number among the
month's archived PDFs (holes below it are never refilled) and no ledger row
holds its text exactly. The i-th order in processing order gets the i-th
smallest free number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.functions.numbers import format_receipt_number
from facturo.functions.text import is_filled
from facturo.operators.joins import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, measure
from facturo.operators.ranking import global_rank, rank_in_partition_order
from facturo.sources.archive import archived_receipt_numbers, period_high_water


def used_receipt_numbers(ledger: DataFrame) -> DataFrame:
    """Distinct non-blank receipt numbers over every ledger row, exact text."""
    return ledger.where(is_filled("receipt_no")).select("receipt_no").distinct()


def duplicate_receipt_numbers(ledger: DataFrame) -> DataFrame:
    """Receipt numbers held by two or more lines, with the count and the first line."""
    held = ledger.where(is_filled("receipt_no"))
    counts = held.groupBy("receipt_no").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line").alias("first_line")
    )
    return counts.where(F.col("n_lines") > 1)


def archive_ledger_reconciliation(ledger: DataFrame, archive_files: DataFrame) -> DataFrame:
    """Numbers with an archived PDF but no ledger row (``archive_only``) and the reverse."""
    archived = archived_receipt_numbers(archive_files)
    held = used_receipt_numbers(ledger)
    archive_only = archived.join(held, "receipt_no", "left_anti").withColumn("side", F.lit("archive_only"))
    ledger_only = held.join(archived, "receipt_no", "left_anti").withColumn("side", F.lit("ledger_only"))
    return archive_only.unionByName(ledger_only)


def used_sequences(ledger: DataFrame, period: str, above: int = 0) -> DataFrame:
    """Sequence numbers of ``period`` that a ledger row holds, written exactly.

    A text such as ``2026-07-00012`` or ``2026-07-0012 `` is not how number 12
    is written, so it takes nothing. Only numbers above ``above`` are kept.
    """
    prefix = f"{period}-"
    candidates = ledger.where(F.col("receipt_no").startswith(prefix)).select(
        F.substr(F.col("receipt_no"), F.lit(len(prefix) + 1)).try_cast("long").alias("seq"),
        "receipt_no",
    )
    exact = candidates.where(
        F.col("seq").isNotNull()
        & (format_receipt_number(F.lit(period), F.col("seq")) == F.col("receipt_no"))
        & (F.col("seq") > F.lit(above))
    )
    return exact.select("seq").distinct()


def high_water(archive_files: DataFrame, period: str) -> int:
    """The period's highest archived PDF number (0 when none): one scalar."""
    return int(period_high_water(archive_files, period).first()["high_water"])


def free_receipt_numbers(
    spark: SparkSession,
    ledger: DataFrame,
    archive_files: DataFrame,
    period: str,
    count: int,
) -> DataFrame:
    """The ``count`` smallest free numbers of ``period``: ``rank``, ``seq``, ``receipt_no``.

    With H the archive's high-water mark and U the used numbers above it,
    the candidates H+1 .. H+count+|U| always hold ``count`` free ones. The
    candidates are generated in parallel by ``spark.range`` and the used ones
    removed with an anti join. ``spark.range`` yields ascending, consecutive
    ranges per partition; when the used numbers are few enough to broadcast,
    the anti join keeps that order and the free numbers are ranked without a
    sort. Otherwise they are ranked with :func:`global_rank`.
    """
    if count <= 0:
        return spark.createDataFrame([], "rank long, seq long, receipt_no string")
    h = high_water(archive_files, period)
    used = used_sequences(ledger, period, above=h)
    rows, size = measure(used)
    small = rows <= BROADCAST_MAX_ROWS and size <= BROADCAST_MAX_BYTES
    n_used = rows if small else used.count()
    candidates = spark.range(h + 1, h + count + n_used + 1).select(F.col("id").alias("seq"))
    if small:
        free = candidates.join(F.broadcast(used), "seq", "left_anti")
        ranked = rank_in_partition_order(free)
    else:
        ranked = global_rank(candidates.join(used, "seq", "left_anti"), ["seq"])
    ranked = ranked.where(F.col("rank") <= count)
    return ranked.select(
        "rank", "seq", format_receipt_number(F.lit(period), F.col("seq")).alias("receipt_no")
    )


def assign_receipt_numbers(
    ranked_orders: DataFrame,
    ledger: DataFrame,
    archive_files: DataFrame,
    period: str,
    max_seq: int | None = None,
) -> DataFrame:
    """Join ranked orders to the free numbers of the same rank.

    ``ranked_orders`` carries a consecutive ``rank`` from 1. Adds ``seq`` and
    ``receipt_no``. With ``max_seq`` set, a number above it fails the job
    instead of being issued.
    """
    spark = ranked_orders.sparkSession
    n = ranked_orders.agg(F.max("rank")).first()[0] or 0
    free = free_receipt_numbers(spark, ledger, archive_files, period, int(n))
    assigned = ranked_orders.join(free, "rank", "inner")
    if max_seq is not None:
        guard = F.when(
            F.col("seq") > F.lit(max_seq),
            F.raise_error(F.concat(F.lit(f"receipt number above {max_seq} in {period}: "), F.col("receipt_no"))),
        )
        assigned = assigned.withColumn("receipt_no", F.coalesce(guard.cast("string"), F.col("receipt_no")))
    return assigned

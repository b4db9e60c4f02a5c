"""Checks before billing and for an audit: missing numbers, odd totals, where files came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturo.functions.invoices import invoice_month, typed_amount
from facturo.functions.numbers import archive_file_name
from facturo.functions.text import is_filled, is_service, quantity_value
from facturo.operators.grouping import chunk_of
from facturo.operators.running import in_order, running
from facturo.operators.selection import quantities_valid
from facturo.sinks.writers import saved
from facturo.sources.catalog import Catalog

INVOICE_NUMBER = r"\A[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{4,9}\z"


def invoice_number_gaps(numbers: DataFrame) -> DataFrame:
    """Missing ranges of each month's numbers: ``period, first_missing, last_missing, n_missing``.

    ``numbers`` has a column ``receipt_no``; other texts than invoice numbers
    don't count. A month's numbers are compared in ranges of 50,000, and the
    last one used before each range is found from one row per range, so no task
    sorts a whole month.
    """
    number = F.trim("receipt_no")
    used = numbers.where(number.rlike(INVOICE_NUMBER)).select(
        F.substring(number, 1, 7).alias("period"), F.substr(number, F.lit(9)).cast("long").alias("n")
    ).where("n > 0").distinct().withColumn("chunk", chunk_of(F.col("n")))
    inside = used.select("period", "n", F.lag("n").over(Window.partitionBy("period", "chunk").orderBy("n")).alias("before"))
    ranges = used.groupBy("period", "chunk").agg(F.min("n").alias("n"), F.max("n").alias("last"))
    edges = ranges.select(
        "period", "n", F.lag("last", 1, 0).over(Window.partitionBy("period").orderBy("chunk")).alias("before")
    )
    return inside.union(edges).where(F.col("n") > F.col("before") + 1).select(
        "period", (F.col("before") + 1).alias("first_missing"), (F.col("n") - 1).alias("last_missing"),
        (F.col("n") - F.col("before") - 1).alias("n_missing"),
    )


def numbers_in_use(ledger: DataFrame, archive_files: DataFrame, run_assignments: DataFrame) -> DataFrame:
    """``receipt_no`` of the ledger, of earlier runs, and of the archived PDF files."""
    name = archive_file_name()
    archived = archive_files.where(name.endswith(".pdf")).select(F.regexp_replace(name, r"\.pdf\z", ""))
    return ledger.select("receipt_no").union(run_assignments.select("receipt_no")).union(archived)


def archive_file_runs(archive_files: DataFrame, run_assignments: DataFrame) -> DataFrame:
    """The last billing run before each file was changed: ``file_id, path, run_id, run_at``.

    The times of files and runs are merged in one order, and each file takes
    the latest run so far. Files changed at one moment are looked up once.
    """
    run = F.struct(F.col("assigned_at").alias("run_at"), "run_id")
    runs = run_assignments.where(F.col("assigned_at").isNotNull()).groupBy("assigned_at").agg(F.max("run_id").alias("run_id"))
    times = archive_files.select(F.col("modified_at").alias("at")).distinct()
    merged = runs.select(F.col("assigned_at").alias("at"), F.lit(0).alias("is_file"), run.alias("run")).unionByName(
        times.withColumn("is_file", F.lit(1)), allowMissingColumns=True
    )
    latest = running(in_order(merged, "at", "is_file"), "latest", F.col("run"), F.max, F.greatest)
    found = latest.where("is_file = 1").select(F.col("at").alias("modified_at"), "latest")
    return archive_files.join(found, "modified_at", "left").select("file_id", "path", "latest.run_id", "latest.run_at")


def unusual_totals(ledger: DataFrame, catalog: Catalog) -> DataFrame:
    """Services whose typed total is below half or above double what such orders cost in their month.

    Returns ``line, invoice_month, total_text, amount, computed, typical_ratio``.
    ``typical_ratio`` is the month's median of typed by computed total, within
    0.1% of its rank, from quantile summaries that every task adds to.
    """
    worth = [
        F.coalesce(quantity_value(item.item_code).cast("decimal(19,0)") * F.lit(item.unit_price), F.lit(0))
        for item in catalog.items if item
    ]
    computed = sum(worth[1:], worth[0]).cast("decimal(38,2)")
    # Stored, so that the cells of an order are read once and not for each use of its amounts.
    orders = saved(ledger.where(is_service() & quantities_valid() & is_filled("total_text")).select(
        "line", invoice_month().alias("invoice_month"), "total_text", typed_amount().alias("amount"), computed.alias("computed")
    )).where("computed > 0 and amount is not null")
    ratio = F.col("amount").cast("double") / F.col("computed").cast("double")
    typical = orders.groupBy("invoice_month").agg(F.percentile_approx(ratio, 0.5, 1000).alias("typical_ratio"))
    typical = typical.withColumnRenamed("invoice_month", "_month")
    joined = orders.join(typical, F.col("invoice_month").eqNullSafe(F.col("_month"))).drop("_month")
    return joined.where((ratio < F.col("typical_ratio") / 2) | (ratio > F.col("typical_ratio") * 2))

"""Jobs that correct the ledger: each writes what it changed, then a new snapshot.

Below the output root, ``corrections/<run_id>/`` holds what changed and
``ledger/run_id=<run_id>/`` the new ledger. The ledger being read stays as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.operators import corrections, reports, selection
from facturo.plans.billing import RunOutput, write_ledger_rows, write_ledger_snapshot, write_once
from facturo.plans.context import BillingContext
from facturo.plans.sql_parts import ISSUE_PERIOD
from facturo.schema import VALUE_COLUMNS
from facturo.settings import BillingRun
from facturo.sinks.writers import scratch_root, write_table


def clean_ledger_to(spark: SparkSession, folder: str, out_root: str, run_id: str) -> DataFrame:
    """Correct mistyped categories and drop double entries; returns the new ledger.

    Also writes ``corrected_cells`` (old and new value), ``removed_lines`` (with
    the line that stayed) and ``unclear_cells`` (left as typed). Only rows in
    doubt are compared in full; all others go straight to the new ledger.
    """
    ctx = BillingContext(spark, folder)
    log = os.path.join(out_root, "corrections", run_id)
    found, sound = corrections.in_doubt_and_sound(ctx.ledger)
    # In a new folder each time, since the ledger may have changed when a run is repeated.
    in_doubt = write_once(spark, lambda: found, scratch_root(spark, "rows_in_doubt"))
    write_table(corrections.corrected_cells(in_doubt), os.path.join(log, "corrected_cells"))
    write_table(
        selection.unrecognised_values(in_doubt).where("meant is null").drop("meant"), os.path.join(log, "unclear_cells")
    )
    mended = corrections.with_known_values(in_doubt)
    removed = reports.double_entries(mended).select("line", F.col("first_line").alias("kept_line"))
    write_table(removed, os.path.join(log, "removed_lines"))
    return write_ledger_rows(ctx, sound.unionByName(corrections.without_double_entries(mended)), RunOutput(out_root, run_id))


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with mistyped categories corrected and double entries removed."""
    return clean_ledger_to(spark, folder, scratch_root(spark, "clean_ledger"), "clean")


def renumber_repeated_invoices_to(
    spark: SparkSession, folder: str, out_root: str, run_id: str, run: BillingRun | None = None
) -> DataFrame:
    """Give each invoice that shares its number with an earlier one a free number; returns ``line, old_no, new_no``.

    The numbers are written first and used again when the run is repeated,
    then the new ledger, in which only those numbers differ.
    """
    ctx = BillingContext(spark, folder, run)

    def numbers() -> DataFrame:
        taken = ctx.ledger.select("receipt_no").union(ctx.run_assignments.select("receipt_no"))
        return corrections.renumbered(corrections.invoices_to_renumber(ctx.ledger), taken, ctx.archive_files, ctx.run.period)

    stored = write_once(spark, numbers, os.path.join(out_root, "corrections", run_id, "new_numbers"))
    write_ledger_snapshot(ctx, stored.select("line", F.col("new_no").alias("receipt_no")), RunOutput(out_root, run_id))
    return stored


def renumber_repeated_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new number of each ledger line whose invoice shared its number with an earlier one."""
    return renumber_repeated_invoices_to(spark, folder, scratch_root(spark, "renumber"), "renumber")


def mended_sql(column: str) -> str:
    known = ", ".join(f"'{value}'" for value in selection.KNOWN_VALUES[column])
    cases = " ".join(
        f"WHEN strip_accents(lower(trim({column}, ' ' || chr(9) || chr(10) || chr(13) || chr(160)))) = '{plain}' THEN '{value}'"
        for value in selection.KNOWN_VALUES[column]
        for plain in [value.lower().replace("é", "e").replace("è", "e")]
    )
    return f"CASE WHEN coalesce({column}, '') = '' OR {column} IN ({known}) THEN {column} {cases} ELSE {column} END AS {column}"


CLEAN_LEDGER_SQL = f"""WITH mended AS (
  SELECT * REPLACE ({", ".join(map(mended_sql, selection.KNOWN_VALUES))}) FROM order_ledger
)
SELECT min(line) AS line, * EXCLUDE (line) FROM mended GROUP BY ALL"""

RENUMBER_REPEATED_INVOICES_SQL = f"""WITH invoices AS (
  SELECT {", ".join(VALUE_COLUMNS)}, min(line) AS place, list(line) AS lines
  FROM order_ledger WHERE coalesce(receipt_no, '') <> '' GROUP BY ALL
), later AS (
  SELECT *, row_number() OVER (ORDER BY place) AS i
  FROM (SELECT *, min(place) OVER (PARTITION BY receipt_no) AS first_place FROM invoices) WHERE place > first_place
), high AS (
  SELECT coalesce(max(TRY_CAST(regexp_extract(path, '-([0-9]+)\\.pdf$', 1) AS BIGINT)), 0) AS h FROM archive_files
  WHERE regexp_matches(path, '^factures/{ISSUE_PERIOD}/[^/]*-[0-9]+\\.pdf$')
), free AS (
  SELECT no, row_number() OVER (ORDER BY n) AS i
  FROM (SELECT n, '{ISSUE_PERIOD}-' || lpad(CAST(n AS VARCHAR), CAST(greatest(4, length(CAST(n AS VARCHAR))) AS INTEGER), '0') AS no
        FROM (SELECT unnest(range(h + 1, h + 1 + 2 * (SELECT count(*) FROM order_ledger) + 1000)) AS n FROM high))
  WHERE no NOT IN (SELECT receipt_no FROM order_ledger WHERE receipt_no IS NOT NULL)
    AND no NOT IN (SELECT receipt_no FROM run_assignments)
)
SELECT unnest(lines) AS line, receipt_no AS old_no, free.no AS new_no FROM later JOIN free USING (i)"""

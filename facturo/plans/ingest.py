"""Jobs that load raw inputs: spreadsheet grids and the association directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from facturo.plans.context import BillingContext
from facturo.plans.sql_parts import (
    DIRECTORY,
    GRID_HEADERS,
    with_ctes,
)
from facturo.schema import LEDGER_COLUMNS
from facturo.sinks.writers import scratch_root, write_table
from facturo.sources import directory as directory_source
from facturo.sources import files as file_sources
from facturo.sources import grid as grid_source


def project_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each ledger header in every sheet, and whether the sheet has all of them."""
    return grid_source.header_positions(BillingContext(spark, folder).grid)


def pad_ragged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return grid_source.pad_ragged_rows(BillingContext(spark, folder).grid)


def trim_at_first_blank(spark: SparkSession, folder: str) -> DataFrame:
    return grid_source.trim_at_first_blank(BillingContext(spark, folder).grid)


def ledger_scan_to(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Write the grids' rows as the ledger table and the rejected sheets beside it.

    Returns the ledger rows as stored: ``sheet_id``, ``line`` and the fourteen
    ledger columns.
    """
    return write_ledger_from_grid(spark, BillingContext(spark, folder).grid, out_root)


def ledger_from_exports_to(spark: SparkSession, exports_path: str, out_root: str) -> DataFrame:
    """Load CSV sheet exports (one file per sheet) into the ledger table under ``out_root``."""
    return write_ledger_from_grid(spark, file_sources.read_sheet_exports(spark, exports_path), out_root)


def write_ledger_from_grid(spark: SparkSession, grid: DataFrame, out_root: str) -> DataFrame:
    """Write ``ledger`` and ``rejected_sheets`` under ``out_root``; return the ledger as stored."""
    ledger_path = os.path.join(out_root, "ledger")
    write_table(grid_source.ledger_rows(grid), ledger_path)
    write_table(grid_source.rejected_sheets(grid), os.path.join(out_root, "rejected_sheets"))
    stored = spark.read.parquet(ledger_path)
    return stored.select("sheet_id", *LEDGER_COLUMNS)


def ledger_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_scan_to(spark, folder, scratch_root(spark, "ledger_scan"))


def directory_scan_to(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Parse, validate and write the association directory; return it as stored.

    A key written twice fails the job: the directory would then bill one
    association's orders twice.
    """
    scanned = directory_source.directory_scan(BillingContext(spark, folder).directory_files)
    directory_source.check_unique_keys(scanned)
    path = os.path.join(out_root, "directory")
    write_table(scanned, path)
    return spark.read.parquet(path)


def directory_scan(spark: SparkSession, folder: str) -> DataFrame:
    return directory_scan_to(spark, folder, scratch_root(spark, "directory_scan"))


# What the jobs above return, stated in SQL over the same tables; the tests
# run each job and its statement on one folder and compare the rows.

PROJECT_BY_HEADER_SQL = with_ctes(GRID_HEADERS) + """SELECT sheet_id, header, position,
  bool_and(position IS NOT NULL) OVER (PARTITION BY sheet_id) AS ok
FROM headers"""

PAD_RAGGED_ROWS_SQL = """SELECT g.sheet_id, g.line,
  list_concat(g.cells, list_transform(range(greatest(coalesce(len(h.cells), 0) - len(g.cells), 0)), lambda x: ''))
  AS cells
FROM ledger_grid g LEFT JOIN (SELECT DISTINCT sheet_id, cells FROM ledger_grid WHERE line = 2) h ON h.sheet_id = g.sheet_id
WHERE g.line >= 3"""

TRIM_AT_FIRST_BLANK_SQL = """SELECT g.sheet_id, g.line FROM ledger_grid g
LEFT JOIN (SELECT sheet_id, min(line) AS cut FROM ledger_grid
           WHERE line >= 4 AND coalesce(cells[1], '') = '' GROUP BY sheet_id) c ON c.sheet_id = g.sheet_id
WHERE g.line >= 3 AND (c.cut IS NULL OR g.line < c.cut)"""

LEDGER_SCAN_SQL = with_ctes(GRID_HEADERS, """pos AS (
  SELECT sheet_id, map_from_entries(list({'k': header, 'v': position})) AS p
  FROM headers GROUP BY sheet_id HAVING bool_and(position IS NOT NULL)
)""") + "SELECT g.sheet_id, g.line,\n" + ",\n".join(
    f"  coalesce(g.cells[p.p['{h}'] + 1], '') AS {c}"
    for h, c in (
        ("Date", "order_date"), ("Type", "entry_type"), ("Inté / Exté", "client_type"),
        ("Bénéficiaire", "recipient"), ("Contact eventuel", "contact"), ("Description", "description"),
        ("A1", "qty_a1"), ("A2", "qty_a2"), ("A3", "qty_a3"), ("Sticker", "qty_sticker"),
        ("T-shirt", "qty_tshirt"), ("Prix total", "total_text"), ("№ facture", "receipt_no"),
        ("Encaissement", "payment"),
    )
) + "\nFROM ledger_grid g JOIN pos p ON g.sheet_id = p.sheet_id WHERE g.line >= 3"

DIRECTORY_SCAN_SQL = with_ctes(DIRECTORY) + """SELECT org_key, official_name, address, treasurer_first_name,
  treasurer_email, count(*) OVER (PARTITION BY lower(org_key)) > 1 AS key_clash
FROM directory"""

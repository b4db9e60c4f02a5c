"""Readers of the raw files the billing tables come from.

* Spreadsheet exports as CSV, one file per sheet, become grid rows
  ``(sheet_id, line, cells)`` like the ``ledger_grid`` table.
* Association directory files (one JSON object each) become rows
  ``(file_id, file_name, body)`` like the ``directory_files`` table.
* The invoice archive folder becomes a listing
  ``(file_id, path, length, modified_at)`` like the ``archive_files`` table,
  with paths relative to the archive's parent (``factures/<YYYY-MM>/<name>``).

Every file is read by the task that owns it; nothing passes through the
driver but file names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.sinks.writers import qualified_path


def file_id(path: Column) -> Column:
    """A stable numeric id of a file, from its path."""
    return F.xxhash64(path)


def trim_trailing_blanks(cells: Column) -> Column:
    """The cells up to the last non-empty one, as a ragged sheet row."""
    filled = F.transform(cells, lambda x: x != F.lit(""))
    from_end = F.array_position(F.reverse(filled), F.lit(True))
    keep = F.when(from_end > 0, F.size(cells) - from_end + 1).otherwise(F.lit(0))
    return F.slice(cells, 1, keep.cast("int"))


def sheet_width(spark: SparkSession, path: str) -> int:
    """Cells of the longest record in the CSV files at ``path``.

    Without its quoted cells, a file has one record per line and one more
    cell per record than it has commas.
    """
    files = spark.read.text(path, wholetext=True)
    records = F.split(F.regexp_replace("value", '"[^"]*+"', ""), "\r\n|\r|\n")
    cells = F.array_max(F.transform(records, lambda record: F.regexp_count(record, F.lit(",")) + 1))
    return files.agg(F.max(cells)).first()[0] or 1


def read_sheet_exports(spark: SparkSession, path: str) -> DataFrame:
    """Grid rows of CSV sheet exports: one file per sheet, one CSV record per sheet row.

    Quoted cells may hold commas, quotes and newlines (``multiLine``). A file
    is not split, so its records are read in order by one task; a record's
    ``line`` is its position in the file from 1, computed from the read
    order and a per-file offset (one row per file). The offsets come from the
    same read, so their join is sized by adaptive execution, which broadcasts
    a table of one row per file. The CSV reader skips wholly empty
    lines, so an export must write an empty sheet row as separators
    (``,,,``) to keep the numbering. Short rows are read in permissive mode:
    missing and empty cells read as ``''``, and trailing empty cells are cut,
    as in a ragged grid. The longest record sets how many cells are read.
    """
    width = sheet_width(spark, path)
    schema = ", ".join(f"c{i} string" for i in range(width))
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    cells = F.array(*[F.coalesce(F.col(f"c{i}"), F.lit("")) for i in range(width)])
    rows = raw.select(
        F.input_file_name().alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
        trim_trailing_blanks(cells).alias("cells"),
    )
    starts = rows.groupBy("_file").agg(F.min("_pos").alias("_start"))
    numbered = rows.join(starts, "_file")
    return numbered.select(
        file_id(F.col("_file")).alias("sheet_id"),
        (F.col("_pos") - F.col("_start") + 1).alias("line"),
        "cells",
    )


def read_directory_files(spark: SparkSession, path: str) -> DataFrame:
    """Directory files, each read whole: ``file_id, file_name, body``."""
    files = spark.read.text(path, wholetext=True)
    name = F.input_file_name()
    return files.select(
        file_id(name).alias("file_id"),
        F.regexp_extract(name, r"([^/]*)$", 1).alias("file_name"),
        F.col("value").alias("body"),
    )


def list_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Listing of the invoice archive under ``archive_root``: ``file_id, path, length, modified_at``.

    ``path`` is relative to the folder holding the archive root, so it starts
    with the root's own name (``factures/2024-03/2024-03-0012.pdf``). Only the
    file metadata is read, never the content. Spark's binary file source
    leaves out zero-byte files.
    """
    root = qualified_path(spark, archive_root.rstrip("/"))
    parent = root.rsplit("/", 1)[0] + "/"
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(archive_root)
        .select("path", "length", "modificationTime")
    )
    relative = F.when(F.col("path").startswith(parent), F.substr(F.col("path"), F.lit(len(parent) + 1)))
    return listing.select(
        file_id(F.col("path")).alias("file_id"),
        relative.alias("path"),
        F.col("length"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )

"""Turn raw spreadsheet grids into ledger rows.

A grid holds one row per sheet row: ``(sheet_id, line, cells)`` with ragged
cells from column A. Row 1 of a sheet is a title, row 2 the header and data
starts at row 3. Columns are found by header name, so sheets whose columns
were reordered or extended still load.

Each step joins the data rows with a one-row-per-sheet table (header
positions, widths or cut lines). That table is broadcast after a size check,
so a sheet that holds most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.functions.text import is_blank
from facturo.operators.joins import broadcast_if_small
from facturo.schema import LEDGER_HEADERS, VALUE_COLUMNS

HEADER_LINE = 2
FIRST_DATA_LINE = 3


def _position(header: Column, name: str) -> Column:
    """Zero-based index of the first cell equal to ``name``, else null."""
    found = F.array_position(header, F.lit(name))
    return F.when(F.coalesce(found, F.lit(0)) > 0, (found - 1).cast("int"))


def header_rows(grid: DataFrame) -> DataFrame:
    """One row-2 header per sheet. A grid row may be stored twice; its copies are equal."""
    return grid.where(F.col("line") == HEADER_LINE).dropDuplicates(["sheet_id"])


def sheet_columns(grid: DataFrame) -> DataFrame:
    """One row per sheet that has a header row: where each ledger column sits.

    ``pos_<column>`` is the zero-based position of the first header cell equal
    to that column's sheet header, exactly (no trimming), or null. ``ok`` is
    true when all fourteen were found.
    """
    header = F.col("cells")
    positions = [_position(header, h).alias(f"pos_{c}") for h, c in LEDGER_HEADERS]
    found = F.col("pos_" + VALUE_COLUMNS[0]).isNotNull()
    for c in VALUE_COLUMNS[1:]:
        found = found & F.col(f"pos_{c}").isNotNull()
    return (
        header_rows(grid)
        .select("sheet_id", *positions)
        .withColumn("ok", found)
    )


def header_positions(grid: DataFrame) -> DataFrame:
    """One row per (sheet, ledger header): its zero-based position or null.

    ``ok`` is false on every row of a sheet missing any header. A sheet with
    no header row misses all of them.
    """
    sheets = grid.select("sheet_id").distinct()
    columns = sheets.join(sheet_columns(grid), "sheet_id", "left")
    entries = F.array(
        *[
            F.struct(F.lit(h).alias("header"), F.col(f"pos_{c}").alias("position"))
            for h, c in LEDGER_HEADERS
        ]
    )
    return columns.select(
        "sheet_id", F.inline(entries), F.coalesce(F.col("ok"), F.lit(False)).alias("ok")
    )


def pad_ragged_rows(grid: DataFrame) -> DataFrame:
    """Data rows with their cells extended by ``''`` to the header's length.

    Rows longer than the header keep their extra cells; existing cells are
    unchanged. A sheet without a header row leaves its rows as they are.
    """
    widths = header_rows(grid).select("sheet_id", F.size("cells").alias("width"))
    data = grid.where(F.col("line") >= FIRST_DATA_LINE)
    joined = data.join(broadcast_if_small(widths), "sheet_id", "left")
    missing = F.greatest(F.coalesce(F.col("width"), F.lit(0)) - F.size("cells"), F.lit(0))
    return joined.select(
        "sheet_id",
        "line",
        F.concat(F.col("cells"), F.array_repeat(F.lit(""), missing)).alias("cells"),
    )


def trim_at_first_blank(grid: DataFrame) -> DataFrame:
    """Data rows before the first later row whose column A is blank.

    Row 3 is always kept; the cut is the smallest line from 4 on whose first
    cell is missing or empty. Without a cut every data row is kept. The cut
    per sheet is a partial-then-final ``min``, so no sheet is gathered whole;
    it is an aggregate over the whole grid, so its join is sized at run time
    by adaptive execution rather than counted beforehand.
    """
    first_cell = F.get(F.col("cells"), 0)
    cuts = (
        grid.where((F.col("line") >= FIRST_DATA_LINE + 1) & is_blank(first_cell))
        .groupBy("sheet_id")
        .agg(F.min("line").alias("cut"))
    )
    data = grid.where(F.col("line") >= FIRST_DATA_LINE)
    return (
        data.join(cuts, "sheet_id", "left")
        .where(F.col("cut").isNull() | (F.col("line") < F.col("cut")))
        .select("sheet_id", "line")
    )


def rejected_sheets(grid: DataFrame) -> DataFrame:
    """Sheets that miss a ledger header, one row per missing header."""
    return (
        header_positions(grid)
        .where(F.col("position").isNull())
        .select("sheet_id", F.col("header").alias("missing_header"))
    )


def ledger_rows(grid: DataFrame) -> DataFrame:
    """Every data row of the sheets that have all fourteen headers, as ledger columns.

    The result has ``sheet_id``, ``line`` and the fourteen value columns.
    Cells past a row's end read as ``''``; values are otherwise unchanged and
    all data rows are kept, empty ones too. Sheets missing a header are left
    out whole (see :func:`rejected_sheets`).
    """
    columns = sheet_columns(grid).where(F.col("ok")).drop("ok")
    data = grid.where(F.col("line") >= FIRST_DATA_LINE)
    joined = data.join(broadcast_if_small(columns), "sheet_id", "inner")
    values = [F.coalesce(F.get(F.col("cells"), F.col(f"pos_{c}")), F.lit("")).alias(c) for c in VALUE_COLUMNS]
    return joined.select("sheet_id", "line", *values)


"""Corrections of the ledger: mistyped categories, orders entered twice, invoice numbers used twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.functions.text import is_filled, plain_letters
from facturo.operators.joins import broadcast_if_small
from facturo.operators.numbering import free_receipt_numbers
from facturo.operators.ranking import global_rank
from facturo.operators.selection import KNOWN_VALUES
from facturo.schema import LEDGER_COLUMNS, VALUE_COLUMNS
from facturo.sinks.writers import saved


def meant_value(column: str) -> Column:
    """The known value that a cell of ``column`` probably means, or null if it is known, blank or unclear."""
    cell, plain = F.col(column), plain_letters(column)
    meant = F.lit(None).cast("string")
    for value in KNOWN_VALUES[column]:
        meant = F.when(plain == plain_letters(F.lit(value)), value).otherwise(meant)
    return F.when(is_filled(column) & ~cell.isin(list(KNOWN_VALUES[column])), meant)


def corrected_cells(ledger: DataFrame) -> DataFrame:
    """Cells whose value is replaced: ``line, column_name, old_value, new_value``."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), meant_value(c).alias("new_value")) for c in KNOWN_VALUES
    ])
    return ledger.select("line", F.inline(cells)).where("new_value is not null")


def with_known_values(ledger: DataFrame) -> DataFrame:
    """The ledger with every mistyped category replaced by the known value that it means."""
    return ledger.select(*[
        F.coalesce(meant_value(c), F.col(c)).alias(c) if c in KNOWN_VALUES else F.col(c) for c in LEDGER_COLUMNS
    ])


def in_doubt_and_sound(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that a correction may change or remove, and all others.

    In doubt are rows with an unknown category, and rows that equal another one
    in all but ``line`` once categories are corrected. They are found by a hash
    of their values. Should different rows share a hash, they are in doubt too,
    and a closer look leaves them as they are.
    """
    content = F.xxhash64(*VALUE_COLUMNS)
    contents = with_known_values(ledger).groupBy(content.alias("_content")).count()
    repeated = broadcast_if_small(saved(contents.where("count > 1").select("_content", F.lit(True).alias("_repeated"))))
    rows = ledger.withColumn("_content", content).join(repeated, "_content", "left")
    in_doubt = F.col("_repeated").isNotNull()
    for column, values in KNOWN_VALUES.items():
        in_doubt = in_doubt | (is_filled(column) & ~F.col(column).isin(list(values)))
    return rows.where(in_doubt).select(*LEDGER_COLUMNS), rows.where(~in_doubt).select(*LEDGER_COLUMNS)


def without_double_entries(ledger: DataFrame) -> DataFrame:
    """One row of each group of rows that are equal in every column but ``line``: the first."""
    return ledger.groupBy(*VALUE_COLUMNS).agg(F.min("line").alias("line")).select(*LEDGER_COLUMNS)


def content_digest() -> Column:
    """SHA-256 of a row's values without ``line``: the same for rows that are typed twice, null apart from blank."""
    values = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in VALUE_COLUMNS]
    return F.unhex(F.sha2(F.concat(*values), 256))


def invoices_to_renumber(ledger: DataFrame) -> DataFrame:
    """Ledger lines of invoices whose number an earlier invoice has: ``line, old_no, place``.

    Rows typed twice are one invoice, which stands at its first line, ``place``.
    Rows are compared by a digest, so that no shuffle moves whole ledger rows.
    """
    numbered = ledger.where(is_filled("receipt_no")).select(
        "line", F.col("receipt_no").alias("old_no"), content_digest().alias("content")
    )
    # Only numbers on several lines matter, which are few.
    repeated = saved(numbered.groupBy("old_no").count().where("count > 1").select("old_no"))
    rows = saved(numbered.join(broadcast_if_small(repeated), "old_no"))
    first = rows.groupBy("old_no").agg(F.min("line").alias("first_place"))
    invoices = rows.groupBy("content").agg(F.min("line").alias("place"))
    later = rows.join(invoices, "content").join(first, "old_no").where("place > first_place")
    return later.select("line", "old_no", "place")


def renumbered(lines: DataFrame, taken: DataFrame, archive_files: DataFrame, period: str) -> DataFrame:
    """Give each invoice of ``lines`` a free number of ``period``, by place: ``line, old_no, new_no``.

    ``taken`` has the ``receipt_no`` values that are in use.
    """
    lines = saved(lines)
    places = global_rank(lines.select("place").distinct(), ["place"])
    free = free_receipt_numbers(lines.sparkSession, taken, archive_files, period, places.count())
    new = places.join(free, "rank").select("place", F.col("receipt_no").alias("new_no"))
    return lines.join(new, "place").select("line", "old_no", "new_no")

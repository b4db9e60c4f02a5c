"""The invoice archive listing: ``factures/<YYYY-MM>/<file name>`` per entry.

Only PDFs count as issued invoices; DOCX drafts, Word lock files, ``Thumbs.db``
and upper-case ``.PDF`` copies do not. The listing is read as a table, so a
period's files are found by a filter that Spark evaluates next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.numbers import (
    archive_file_name,
    archive_period,
    format_receipt_number,
    pdf_sequence,
    receipt_number_of_pdf,
)

# An archived PDF: ``factures/<YYYY-MM>/<name>.pdf``, lower-case extension.
ARCHIVED_PDF = r"^factures/[0-9]{4}-[0-9]{2}/[^/]*\.pdf\z"


def parse_archive(archive_files: DataFrame) -> DataFrame:
    """Every listing entry with its period folder, file name and PDF sequence number.

    ``seq`` is the number before a final ``-<digits>.pdf``, else null.
    """
    name = archive_file_name("path")
    return archive_files.select(
        "file_id",
        archive_period("path").alias("period"),
        name.alias("file_name"),
        pdf_sequence(name).alias("seq"),
    )


def archive_scan(archive_files: DataFrame) -> DataFrame:
    """Issued invoice PDFs: one row per listing entry, repeats and empty files kept."""
    return archive_files.where(F.col("path").rlike(ARCHIVED_PDF)).select(
        "file_id",
        archive_period("path").alias("period"),
        archive_file_name("path").alias("file_name"),
    )


def archive_high_water(archive_files: DataFrame) -> DataFrame:
    """Highest PDF sequence number per period folder, 0 when none qualifies.

    DOCX-only numbers do not count. The maximum is a partial-then-final
    aggregate, so a busy month is never gathered in one task.
    """
    parsed = parse_archive(archive_files).where(F.col("period").isNotNull())
    return parsed.groupBy("period").agg(
        F.coalesce(F.max("seq"), F.lit(0)).cast("long").alias("high_water")
    )


def period_high_water(archive_files: DataFrame, period: str) -> DataFrame:
    """One row, one column ``high_water``: the period's highest PDF number, or 0."""
    prefix = f"factures/{period}/"
    in_period = archive_files.where(F.col("path").startswith(prefix))
    seqs = in_period.select(pdf_sequence(archive_file_name("path")).alias("seq"))
    return seqs.agg(F.coalesce(F.max("seq"), F.lit(0)).cast("long").alias("high_water"))


def rebuilt_receipt_numbers(archive_files: DataFrame) -> DataFrame:
    """Invoice numbers rebuilt from each numbered PDF's period and sequence."""
    parsed = parse_archive(archive_files).where(F.col("seq").isNotNull() & F.col("period").isNotNull())
    return parsed.select(
        "file_id",
        "period",
        "seq",
        format_receipt_number(F.col("period"), F.col("seq")).alias("receipt_no"),
    )


def archived_receipt_numbers(archive_files: DataFrame) -> DataFrame:
    """Distinct invoice numbers that have a PDF named ``YYYY-MM-NNNN.pdf``."""
    names = archive_files.select(receipt_number_of_pdf(archive_file_name("path")).alias("receipt_no"))
    return names.where(F.col("receipt_no").isNotNull()).distinct()

"""Invoice numbers: ``YYYY-MM-NNNN`` and the archive file names that carry them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facturo.functions.text import col

# Archive listing paths look like ``factures/<period>/<file name>``.
ARCHIVE_PATH = r"^factures/(.*)/([^/]*)\z"
# A PDF whose name ends with ``-<digits>.pdf`` (lower-case extension only).
NUMBERED_PDF = r"^(.*)-([0-9]+)\.pdf\z"
# A PDF named exactly like an invoice number: ``YYYY-MM-NNNN.pdf``.
RECEIPT_PDF = r"^([0-9]{4}-[0-9]{2}-[0-9]{4,})\.pdf\z"
# A billing period folder.
PERIOD = r"^[0-9]{4}-[0-9]{2}\z"


def format_receipt_number(period: Column, seq: str | Column) -> Column:
    """Period, a dash and the sequence number zero-padded to four digits.

    Numbers above 9999 keep all their digits (``lpad`` would cut them).
    """
    return F.format_string("%s-%04d", period, col(seq))


def archive_period(path: str | Column = "path") -> Column:
    """Folder between ``factures/`` and the last ``/``; null for other paths."""
    p = col(path)
    return F.when(p.rlike(ARCHIVE_PATH), F.regexp_extract(p, ARCHIVE_PATH, 1))


def archive_file_name(path: str | Column = "path") -> Column:
    """Text after the last ``/``."""
    return F.substring_index(col(path), "/", -1)


def pdf_sequence(file_name: str | Column) -> Column:
    """Digits before a final ``-<digits>.pdf`` as a number, else null."""
    name = col(file_name)
    return F.when(name.rlike(NUMBERED_PDF), F.regexp_extract(name, NUMBERED_PDF, 2).try_cast("long"))


def receipt_number_of_pdf(file_name: str | Column) -> Column:
    """The invoice number a PDF is named after, or null."""
    name = col(file_name)
    return F.when(name.rlike(RECEIPT_PDF), F.regexp_extract(name, RECEIPT_PDF, 1))


def receipt_paths(period: Column, receipt_no: str | Column, root: str = "factures") -> dict[str, Column]:
    """Archive paths of an invoice's DOCX and PDF, and the PDF's attachment name."""
    folder = F.concat_ws("/", F.lit(root), period)
    no = col(receipt_no)
    return {
        "docx_path": F.concat(folder, F.lit("/"), no, F.lit(".docx")),
        "pdf_path": F.concat(folder, F.lit("/"), no, F.lit(".pdf")),
        "attachment_name": F.concat(no, F.lit(".pdf")),
    }

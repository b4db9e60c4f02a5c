"""Dates printed on invoices and the billing period they fall in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facturo.functions.text import col
from facturo.settings import FRENCH_MONTHS, PAYMENT_TERM_DAYS


def billing_period(c: str | Column) -> Column:
    """``YYYY-MM`` of the issue date (not of the order date)."""
    return F.date_format(col(c), "yyyy-MM")


def due_date(c: str | Column, days: int = PAYMENT_TERM_DAYS) -> Column:
    return F.date_add(F.to_date(col(c)), days)


def french_date_label(c: str | Column) -> Column:
    """Unpadded day, short French month name and year: ``8 sept. 2001``."""
    d = F.to_date(col(c))
    months = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    return F.concat_ws(
        " ",
        F.dayofmonth(d).cast("string"),
        F.element_at(months, F.month(d)),
        F.lpad(F.year(d).cast("string"), 4, "0"),
    )

"""What an invoice's typed cells say: its month, its amount, and whether it is paid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An invoice number starts with its month.
MONTH_START = r"\A[0-9]{4}-(0[1-9]|1[0-2])-"
# A typed total once white space and the euro sign are gone.
TYPED_AMOUNT = r"\A[+-]?[0-9]{1,16}([.,][0-9]{2})?\z"


def invoice_month() -> Column:
    """``YYYY-MM`` of the invoice number, or null when it has no valid month."""
    number = F.col("receipt_no")
    return F.when(number.rlike(MONTH_START), F.substring(number, 1, 7))


def is_paid(paid_methods: Sequence[str]) -> Column:
    return F.coalesce(F.col("payment").isin(list(paid_methods)), F.lit(False))


def typed_amount() -> Column:
    """The total as typed, or null when it is no amount."""
    plain = F.regexp_replace(F.regexp_replace("total_text", r"(?U)\s", ""), r"€\z", "")
    return F.when(plain.rlike(TYPED_AMOUNT), F.translate(plain, ",", ".").cast("decimal(18,2)"))

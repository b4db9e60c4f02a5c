"""Money text in the ledger's style: ``4,00€``, ``0,45€``, ``-2,00€``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facturo.functions.text import col

MONEY = "decimal(18,2)"


def format_money(c: str | Column) -> Column:
    """Two decimals, a decimal comma, no grouping, then ``€`` with no space."""
    plain = col(c).cast(MONEY).cast("string")
    return F.concat(F.translate(plain, ".", ","), F.lit("€"))


def excluding_tax(c: str | Column) -> Column:
    """Label of a unit price: the money text followed by `` HT``."""
    return F.concat(format_money(c), F.lit(" HT"))


def including_tax(c: str | Column) -> Column:
    """Label of a line total: the money text followed by `` TTC``."""
    return F.concat(format_money(c), F.lit(" TTC"))


def typed_total_label(c: str | Column = "total_text") -> Column:
    """The total as typed in the ledger, never recomputed, followed by `` TTC``."""
    return F.concat(col(c), F.lit(" TTC"))

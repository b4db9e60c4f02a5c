"""Settings of a billing run and of the issuer printed on invoices and messages."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payment cells that mean an order has been paid. Anything else, blank
# included, leaves the order unpaid.
PAID_METHODS: tuple[str, ...] = ("Virement", "Lydia Pro", "Chèque")

# Short French month names printed in invoice dates, January to December.
FRENCH_MONTHS: tuple[str, ...] = (
    "janv.", "févr.", "mars", "avr.", "mai", "juin",
    "juil.", "août", "sept.", "oct.", "nov.", "déc.",
)

# Day on which the bundled jobs bill when no issue date is given.
DEFAULT_ISSUE_DATE = dt.date(2026, 7, 6)

# Days between an invoice's issue date and its due date.
PAYMENT_TERM_DAYS = 14

# Receipts per month allowed by the four-digit numbering; None lifts the cap.
DEFAULT_MAX_SEQ: int | None = None

ISSUER_KEYS: tuple[str, ...] = (
    "legal_name", "short_name", "long_name", "address", "treasurer_1", "treasurer_2",
    "treasurer_phone", "sender_email", "payee", "account_number", "iban", "bic",
    "payment_methods", "payment_term_days",
)


@dataclass(frozen=True)
class BillingRun:
    """When a run bills and how it numbers.

    ``issue_date`` fixes the billing period (``YYYY-MM``), the date printed on
    invoices and their due date. ``max_seq`` caps the sequence number within a
    period; ``None`` lets it grow past four digits.
    """

    issue_date: dt.date = DEFAULT_ISSUE_DATE
    max_seq: int | None = DEFAULT_MAX_SEQ
    paid_methods: tuple[str, ...] = PAID_METHODS
    payment_term_days: int = PAYMENT_TERM_DAYS

    @property
    def period(self) -> str:
        return self.issue_date.strftime("%Y-%m")

    @property
    def due_date(self) -> dt.date:
        return self.issue_date + dt.timedelta(days=self.payment_term_days)


@dataclass(frozen=True)
class Issuer:
    """The issuer's details, one value per setting key."""

    values: dict[str, str] = field(default_factory=dict)

    def get(self, key: str) -> str:
        return self.values.get(key, "")

    def lit(self, key: str):
        return F.lit(self.get(key))


def read_issuer(settings: DataFrame) -> Issuer:
    """Load the issuer settings table into an :class:`Issuer`.

    The table holds one row per known setting key, so the rows that are read
    are bounded by :data:`ISSUER_KEYS`; a key given twice is an error.
    """
    rows = (
        settings.where(F.col("setting_key").isin(list(ISSUER_KEYS)))
        .groupBy("setting_key")
        .agg(F.first("setting_value"), F.count("*"))
        .collect()
    )
    values: dict[str, str] = {}
    for key, value, count in rows:
        if count > 1:
            raise ValueError(f"issuer setting {key!r} is given twice")
        values[key] = value if value is not None else ""
    return Issuer(values)

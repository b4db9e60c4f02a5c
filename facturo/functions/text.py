"""Column expressions over the raw text cells of the ledger."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from facturo.schema import SERVICE

# E-mail patterns. ``\z`` anchors at the very end of the text, so a trailing
# newline fails (``$`` would let one through).
# Pattern A: accepted contacts of students and outside clients.
EMAIL_PATTERN_A = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+\z"
# Pattern B: the looser check for individual clients.
EMAIL_PATTERN_B = r"^[A-Za-z0-9.+_-]+@[A-Za-z0-9._-]+\.[a-zA-Z]*\z"

# A quantity cell, once trimmed of spaces only: an optional sign and digits.
QUANTITY_PATTERN = r"^[+-]?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the cell is null or the empty string; never null itself.

    Written as ``IS NULL OR = ''`` rather than ``coalesce(c, '') = ''`` so
    that Spark can push the test into the Parquet scan.
    """
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def is_filled(c: str | Column) -> Column:
    return ~is_blank(c)


def recipient_key(c: str | Column = "recipient") -> Column:
    """Case-insensitive client key: the Unicode lower case, untrimmed."""
    return F.lower(col(c))


def is_service(c: str | Column = "entry_type") -> Column:
    """Billable entries are exactly ``Prestation``; variants do not count.

    False, never null, on a null cell, and simple enough to reach the scan.
    """
    c = col(c)
    return c.isNotNull() & (c == F.lit(SERVICE))


def matches(c: str | Column, pattern: str) -> Column:
    """Regex match that is false, not null, on a null cell."""
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def valid_email_a(c: str | Column = "contact") -> Column:
    return matches(c, EMAIL_PATTERN_A)


def valid_email_b(c: str | Column = "contact") -> Column:
    return matches(c, EMAIL_PATTERN_B)


def quantity_ok(c: str | Column) -> Column:
    """A quantity cell is blank (no item) or a signed integer once trimmed."""
    trimmed = F.trim(col(c))
    return is_blank(c) | (trimmed.rlike(QUANTITY_PATTERN) & trimmed.try_cast("long").isNotNull())


def quantity_value(c: str | Column) -> Column:
    """Integer value of a valid quantity cell; null when blank or invalid."""
    trimmed = F.trim(col(c))
    return F.when(is_filled(c) & trimmed.rlike(QUANTITY_PATTERN), trimmed.try_cast("long"))


@lru_cache(maxsize=1)
def accented_letters() -> tuple[str, str]:
    """Every character that is one of a-z with marks once decomposed, and its letter."""
    letters = {}
    for code in range(0x80, sys.maxunicode):
        base, *marks = unicodedata.normalize("NFD", chr(code)).lower()
        if marks and "a" <= base <= "z" and all(map(unicodedata.combining, marks)):
            letters[chr(code)] = base
    return "".join(letters), "".join(letters.values())


def plain_letters(c: str | Column) -> Column:
    """The text in lower case, without accents and without white space around it."""
    trimmed = F.regexp_replace(col(c), r"(?U)\A\s+|\s+\z", "")
    accented, letters = accented_letters()
    return F.lower(F.regexp_replace(F.translate(trimmed, accented, letters), r"\p{M}", ""))

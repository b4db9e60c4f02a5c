"""Which ledger rows are pending, billable or rejected, and the row filters.

All of these are per-row predicates plus one lookup of the association
directory, so they run as narrow stages over the ledger scan. The directory
is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.text import (
    is_blank,
    is_filled,
    is_service,
    plain_letters,
    quantity_ok,
    recipient_key,
    valid_email_a,
    valid_email_b,
)
from facturo.schema import ASSOCIATION, CLIENT_TYPES, OUTSIDE, QUANTITY_COLUMNS, SERVICE, STUDENT
from facturo.settings import PAID_METHODS

# The values that the billing rules know, by column.
KNOWN_VALUES = {
    "entry_type": (SERVICE, "Commande", "Note de frais"),
    "client_type": CLIENT_TYPES,
    "payment": (*PAID_METHODS, "Non Payé", "En attente"),
}

# Why a pending order is not billed, in the order the reasons are tried.
UNKNOWN_ASSOCIATION = "unknown_association"
INVALID_CONTACT = "invalid_contact"
OTHER_CLIENT_TYPE = "other_client_type"
BAD_QUANTITY = "bad_quantity"


def pending_condition(paid_methods: Sequence[str] = PAID_METHODS):
    """A service with no receipt number whose payment is not a paid method.

    A null or blank payment is unpaid; values compare exactly.
    """
    payment = F.col("payment")
    unpaid = payment.isNull() | ~payment.isin(list(paid_methods))
    return is_service() & is_blank("receipt_no") & unpaid


def strict_pending_condition():
    """A service with no receipt number and a blank payment cell."""
    return is_service() & is_blank("receipt_no") & is_blank("payment")


def pending_orders(ledger: DataFrame, paid_methods: Sequence[str] = PAID_METHODS) -> DataFrame:
    return ledger.where(pending_condition(paid_methods))


def pending_orders_strict(ledger: DataFrame) -> DataFrame:
    return ledger.where(strict_pending_condition())


def filter_client_type(orders: DataFrame, client_type: str) -> DataFrame:
    """Rows whose client type equals ``client_type`` exactly (case, spaces, accents)."""
    return orders.where(F.col("client_type") == F.lit(client_type))


def filter_recipient(orders: DataFrame, name: str) -> DataFrame:
    """Rows of one recipient, ignoring case; blank recipients never match."""
    return orders.where(recipient_key() == F.lower(F.lit(name)))


def individual_lines(ledger: DataFrame, name: str) -> DataFrame:
    """Rows of one student, name compared exactly, with their zero-based position."""
    rows = ledger.where((F.col("recipient") == F.lit(name)) & (F.col("client_type") == F.lit(STUDENT)))
    return rows.select("line", (F.col("line") - 3).alias("position"))


def filter_valid_email(orders: DataFrame) -> DataFrame:
    return orders.where(valid_email_a("contact"))


def filter_mailable_individuals(orders: DataFrame) -> DataFrame:
    """Students whose contact passes the looser e-mail pattern."""
    return orders.where((F.col("client_type") == F.lit(STUDENT)) & valid_email_b("contact"))


def has_receipt(ledger: DataFrame) -> DataFrame:
    return ledger.select("line", is_filled("receipt_no").alias("has_receipt"))


def last_order_line(ledger: DataFrame) -> DataFrame:
    """One row: the largest line with a date, or 2 (the header) when none has one."""
    return ledger.agg(
        F.coalesce(F.max(F.when(is_filled("order_date"), F.col("line"))), F.lit(2)).cast("long").alias("last_line")
    )


def lines_without_receipt(ledger: DataFrame) -> DataFrame:
    """Rows from 3 up to the last dated one that have no receipt, of any type or payment.

    The last dated line is a scalar subquery, evaluated once and inlined.
    """
    last = last_order_line(ledger).scalar()
    return ledger.where((F.col("line") >= 3) & (F.col("line") <= last) & is_blank("receipt_no")).select("line")


def directory_keys(directory: DataFrame) -> DataFrame:
    """The directory's keys as written.

    The directory is a small lookup: callers pass it marked for broadcast
    after a size check (see ``BillingContext.directory``), and the mark
    carries over to this projection.
    """
    return directory.select("org_key")


def known_associations(pending: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows whose lower-cased recipient is a directory key as written."""
    keys = directory_keys(directory)
    return pending.join(keys, recipient_key() == keys["org_key"], "left_semi")


def association_details(pending: DataFrame, directory: DataFrame) -> DataFrame:
    """Association rows with their directory entry, or nulls when the name is unknown."""
    entries = directory.select("org_key", "official_name", "address", "treasurer_first_name", "treasurer_email")
    assos = pending.where(F.col("client_type") == F.lit(ASSOCIATION))
    joined = assos.join(entries, recipient_key() == entries["org_key"], "left")
    return joined.select(
        "line", "org_key", "official_name", "address", "treasurer_first_name", "treasurer_email"
    )


def unknown_associations(pending: DataFrame, directory: DataFrame) -> DataFrame:
    """Association rows whose name is missing from the directory."""
    keys = directory_keys(directory)
    assos = pending.where(F.col("client_type") == F.lit(ASSOCIATION))
    return assos.join(keys, recipient_key() == keys["org_key"], "left_anti").select("line", "recipient")


def quantities_valid():
    """True when every quantity cell of the row is blank or a signed integer."""
    ok = quantity_ok(QUANTITY_COLUMNS[0])
    for c in QUANTITY_COLUMNS[1:]:
        ok = ok & quantity_ok(c)
    return ok


def classify_pending(pending: DataFrame, directory: DataFrame) -> DataFrame:
    """Pending rows with the outcome of billing them.

    Adds ``recipient_key``; ``type_rank`` (0 known association, 1 student with
    a valid e-mail, 2 outside client with a valid e-mail, null otherwise);
    ``quantities_ok``; and ``reason``, null for rows that will be billed.
    Client types compare exactly, so ``asso`` or a decomposed ``Inté`` drop
    out. Associations need no contact.
    """
    keys = directory_keys(directory).withColumnRenamed("org_key", "_org_key")
    keyed = pending.withColumn("recipient_key", recipient_key())
    joined = keyed.join(keys, keyed["recipient_key"] == keys["_org_key"], "left")
    ctype = F.col("client_type")
    known = F.col("_org_key").isNotNull()
    email = valid_email_a("contact")
    type_rank = (
        F.when((ctype == F.lit(ASSOCIATION)) & known, F.lit(0))
        .when((ctype == F.lit(STUDENT)) & email, F.lit(1))
        .when((ctype == F.lit(OUTSIDE)) & email, F.lit(2))
    )
    reason = (
        F.when(ctype == F.lit(ASSOCIATION), F.when(~known, F.lit(UNKNOWN_ASSOCIATION)))
        .when(ctype.isin(STUDENT, OUTSIDE), F.when(~email, F.lit(INVALID_CONTACT)))
        .otherwise(F.lit(OTHER_CLIENT_TYPE))
    )
    qty_ok = quantities_valid()
    return (
        joined.withColumn("type_rank", type_rank.cast("int"))
        .withColumn("quantities_ok", qty_ok)
        .withColumn("reason", F.coalesce(reason, F.when(~F.col("quantities_ok"), F.lit(BAD_QUANTITY))))
        .drop("_org_key")
    )


def billable_orders(classified: DataFrame) -> DataFrame:
    """Pending rows that can be billed, whatever their quantities."""
    return classified.where(F.col("type_rank").isNotNull())


def billed_orders(classified: DataFrame) -> DataFrame:
    """Billable rows whose quantities are all valid: the orders a run numbers."""
    return classified.where(F.col("type_rank").isNotNull() & F.col("quantities_ok"))


def rejected_orders(classified: DataFrame) -> DataFrame:
    """Pending rows that are not billed, with the first reason that applies."""
    return classified.where(F.col("reason").isNotNull()).select("line", "reason")


def unrecognised_values(ledger: DataFrame) -> DataFrame:
    """Filled cells with a value that the rules don't know: ``line, column_name, value, meant``.

    ``meant`` is the known value that differs in case, accents or outer white
    space only, if there is one.
    """
    cells = ledger.unpivot("line", list(KNOWN_VALUES), "column_name", "value").where(is_filled("value"))
    known, meant = F.lit(False), F.lit(None).cast("string")
    plain = plain_letters("value")
    for column, values in KNOWN_VALUES.items():
        here = F.col("column_name") == column
        known = known | (here & F.col("value").isin(list(values)))
        for value in values:
            meant = F.when(here & (plain == plain_letters(F.lit(value))), value).otherwise(meant)
    return cells.where(~known).select("line", "column_name", "value", meant.alias("meant"))


def association_suggestions(unknown: DataFrame, directory: DataFrame) -> DataFrame:
    """The directory entry nearest to each unknown name: ``recipient_key, n_orders, org_key, distance``.

    ``unknown`` has the ``recipient`` of each order. Names are compared in
    lower case without outer spaces, by the fewest changed characters; ties go
    to the smallest key. The directory, one small file, becomes one value that
    every distinct name is compared with.
    """
    names = unknown.groupBy(recipient_key().alias("recipient_key")).agg(F.count("*").alias("n_orders"))
    names = names.where(F.trim("recipient_key") != "")
    entry = F.struct(F.lower(F.trim("org_key")).alias("name"), "org_key")
    compared = names.withColumn("entries", directory.agg(F.collect_list(entry)).scalar())
    nearest = F.array_min(F.transform("entries", lambda e: F.struct(
        F.levenshtein(F.trim("recipient_key"), e["name"]).alias("distance"), e["org_key"].alias("org_key")
    )))
    return compared.withColumn("nearest", nearest).select("recipient_key", "n_orders", "nearest.org_key", "nearest.distance")

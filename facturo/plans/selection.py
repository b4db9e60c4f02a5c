"""Jobs that pick ledger rows: pending, billable, rejected and the row filters.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facturo.operators import selection
from facturo.plans.context import BillingContext
from facturo.plans.sql_parts import (
    CLASSIFIED,
    DIRECTORY,
    EMAIL_A,
    EMAIL_B,
    PENDING,
    STRICT,
    with_ctes,
)
from facturo.schema import STUDENT


def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Services with no receipt number that are not paid."""
    return BillingContext(spark, folder).pending.select("line")


def pending_orders_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Services with no receipt number and a blank payment cell."""
    return selection.pending_orders_strict(BillingContext(spark, folder).ledger).select("line")


def filter_client_type(spark: SparkSession, folder: str, client_type: str = STUDENT) -> DataFrame:
    return selection.filter_client_type(BillingContext(spark, folder).ledger, client_type).select("line")


def filter_recipient(spark: SparkSession, folder: str, name: str = "Pulsar") -> DataFrame:
    return selection.filter_recipient(BillingContext(spark, folder).ledger, name).select("line")


def recipient_lines(spark: SparkSession, folder: str, name: str = "pulsar") -> DataFrame:
    """Line numbers of one recipient over the whole ledger, ignoring case."""
    return selection.filter_recipient(BillingContext(spark, folder).ledger, name).select("line")


def individual_lines(spark: SparkSession, folder: str, name: str = "Camille Martinel") -> DataFrame:
    return selection.individual_lines(BillingContext(spark, folder).ledger, name)


def filter_valid_email(spark: SparkSession, folder: str) -> DataFrame:
    return selection.filter_valid_email(BillingContext(spark, folder).ledger).select("line")


def filter_mailable_individuals(spark: SparkSession, folder: str) -> DataFrame:
    return selection.filter_mailable_individuals(BillingContext(spark, folder).ledger).select("line")


def has_receipt(spark: SparkSession, folder: str) -> DataFrame:
    return selection.has_receipt(BillingContext(spark, folder).ledger)


def last_order_line(spark: SparkSession, folder: str) -> DataFrame:
    return selection.last_order_line(BillingContext(spark, folder).ledger)


def lines_without_receipt(spark: SparkSession, folder: str) -> DataFrame:
    return selection.lines_without_receipt(BillingContext(spark, folder).ledger)


def known_associations(spark: SparkSession, folder: str) -> DataFrame:
    ctx = BillingContext(spark, folder)
    return selection.known_associations(ctx.pending, ctx.directory).select("line")


def association_details(spark: SparkSession, folder: str) -> DataFrame:
    ctx = BillingContext(spark, folder)
    return selection.association_details(ctx.pending, ctx.directory)


def unknown_associations(spark: SparkSession, folder: str) -> DataFrame:
    ctx = BillingContext(spark, folder)
    return selection.unknown_associations(ctx.pending, ctx.directory)


def billable_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Pending orders that can be billed, with their key and type rank."""
    return BillingContext(spark, folder).billable.select("line", "recipient_key", "type_rank")


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Pending orders that will not be billed, each with its reason."""
    return selection.rejected_orders(BillingContext(spark, folder).classified)

def unrecognised_values(spark: SparkSession, folder: str) -> DataFrame:
    """Types, client types and payments that the billing rules don't know, with the value probably meant."""
    return selection.unrecognised_values(BillingContext(spark, folder).ledger)


def association_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each association name missing from the directory, the entry that is most like it."""
    ctx = BillingContext(spark, folder)
    return selection.association_suggestions(selection.unknown_associations(ctx.pending, ctx.directory), ctx.directory)


# What the jobs above return, stated in SQL over the same tables; the tests
# run each job and its statement on one folder and compare the rows.

PENDING_ORDERS_SQL = with_ctes(PENDING) + "SELECT line FROM pending"

PENDING_ORDERS_STRICT_SQL = with_ctes(STRICT) + "SELECT line FROM strict_pending"

FILTER_CLIENT_TYPE_SQL = "SELECT line FROM order_ledger WHERE client_type = 'Inté'"

FILTER_RECIPIENT_SQL = "SELECT line FROM order_ledger WHERE lower(recipient) = lower('Pulsar')"

RECIPIENT_LINES_SQL = "SELECT line FROM order_ledger WHERE lower(recipient) = 'pulsar'"

INDIVIDUAL_LINES_SQL = (
    "SELECT line, line - 3 AS position FROM order_ledger "
    "WHERE recipient = 'Camille Martinel' AND client_type = 'Inté'"
)

FILTER_VALID_EMAIL_SQL = f"SELECT line FROM order_ledger WHERE coalesce(regexp_matches(contact, {EMAIL_A}), false)"

FILTER_MAILABLE_INDIVIDUALS_SQL = (
    f"SELECT line FROM order_ledger WHERE client_type = 'Inté' "
    f"AND coalesce(regexp_matches(contact, {EMAIL_B}), false)"
)

HAS_RECEIPT_SQL = "SELECT line, coalesce(receipt_no, '') <> '' AS has_receipt FROM order_ledger"

LAST_ORDER_LINE_SQL = (
    "SELECT CAST(coalesce(max(CASE WHEN coalesce(order_date, '') <> '' THEN line END), 2) AS BIGINT) AS last_line "
    "FROM order_ledger"
)

LINES_WITHOUT_RECEIPT_SQL = (
    "SELECT line FROM order_ledger WHERE line >= 3 AND coalesce(receipt_no, '') = '' AND line <= "
    "(SELECT coalesce(max(CASE WHEN coalesce(order_date, '') <> '' THEN line END), 2) FROM order_ledger)"
)

KNOWN_ASSOCIATIONS_SQL = with_ctes(PENDING, DIRECTORY) + (
    "SELECT line FROM pending WHERE recipient_key IN (SELECT org_key FROM directory)"
)

ASSOCIATION_DETAILS_SQL = with_ctes(PENDING, DIRECTORY) + (
    "SELECT p.line, d.org_key, d.official_name, d.address, d.treasurer_first_name, d.treasurer_email "
    "FROM pending p LEFT JOIN directory d ON p.recipient_key = d.org_key WHERE p.client_type = 'Asso'"
)

UNKNOWN_ASSOCIATIONS_SQL = with_ctes(PENDING, DIRECTORY) + (
    "SELECT line, recipient FROM pending WHERE client_type = 'Asso' "
    "AND NOT EXISTS (SELECT 1 FROM directory d WHERE d.org_key = pending.recipient_key)"
)

BILLABLE_ORDERS_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED) + (
    "SELECT line, recipient_key, CAST(type_rank AS INTEGER) AS type_rank FROM billable"
)

REJECTED_ORDERS_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED) + """SELECT line,
  CASE WHEN client_type = 'Asso' AND NOT known THEN 'unknown_association'
       WHEN client_type IN ('Inté', 'Exté') AND type_rank IS NULL THEN 'invalid_contact'
       WHEN client_type IS NULL OR client_type NOT IN ('Asso', 'Inté', 'Exté') THEN 'other_client_type'
       ELSE 'bad_quantity' END AS reason
FROM classified WHERE type_rank IS NULL OR NOT quantities_ok"""

"""Jobs over invoices already issued: what is unpaid, what clients owe, what was sold.

An invoice is a ledger row with a number. A row typed twice, equal in every
column but its line, is one invoice in the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.functions.invoices import invoice_month, is_paid, typed_amount
from facturo.functions.text import is_filled, quantity_value, recipient_key
from facturo.operators.selection import quantities_valid
from facturo.plans.context import BillingContext

TOTAL = "decimal(38,2)"


def invoices_once(ledger: DataFrame) -> DataFrame:
    """Every invoice once, without its line."""
    return ledger.where(is_filled("receipt_no")).drop("line").distinct()


def unpaid_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Billed rows whose payment is none of the paid methods, with their invoice month."""
    ctx = BillingContext(spark, folder)
    return ctx.ledger.where(is_filled("receipt_no") & ~is_paid(ctx.run.paid_methods)).select(
        "line", "receipt_no", invoice_month().alias("invoice_month"), "recipient", "contact", "total_text", "payment"
    )


def client_balances(spark: SparkSession, folder: str) -> DataFrame:
    """What each client was invoiced, has paid and still owes, by the totals as typed.

    A total that is no amount adds nothing and is counted in ``n_unreadable``.
    """
    ctx = BillingContext(spark, folder)
    rows = invoices_once(ctx.ledger).select(
        recipient_key().alias("recipient_key"), typed_amount().alias("amount"), is_paid(ctx.run.paid_methods).alias("paid"),
        invoice_month().alias("month"),
    )

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)

    return rows.groupBy("recipient_key").agg(
        F.count("*").alias("n_invoices"),
        F.count_if(F.col("amount").isNull()).alias("n_unreadable"),
        total(F.col("amount")).alias("invoiced"),
        total(F.when(F.col("paid"), F.col("amount"))).alias("paid_amount"),
        total(F.when(~F.col("paid"), F.col("amount"))).alias("open_amount"),
        F.min(F.when(~F.col("paid"), F.col("month"))).alias("oldest_open_month"),
    )


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, quantity and revenue per invoice month, client type and item, at catalog prices.

    An invoice with an invalid quantity is left out whole.
    """
    ctx = BillingContext(spark, folder)
    items = F.array(*[
        F.when(is_filled(item.item_code), F.struct(
            F.lit(pos).cast("int").alias("item_pos"), F.lit(item.designation).alias("designation"),
            quantity_value(item.item_code).cast("decimal(19,0)").alias("quantity"),
            F.lit(item.unit_price).cast("decimal(18,2)").alias("unit_price"),
        ))
        for pos, item in enumerate(ctx.catalog.items) if item
    ])
    sold = invoices_once(ctx.ledger).where(quantities_valid()).select(
        invoice_month().alias("invoice_month"), "client_type", F.inline(F.filter(items, lambda item: item.isNotNull()))
    )
    return sold.groupBy("invoice_month", "client_type", "item_pos", "designation").agg(
        F.count("*").alias("n_orders"),
        F.sum("quantity").cast("decimal(38,0)").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast(TOTAL).alias("revenue"),
    )

"""Line items and amounts of orders, priced from the catalog.

An order's items come from its five quantity cells: one item per non-blank
cell, in catalog order, ``'0'`` included. Items are built inside the row as
an array of structs, so pricing, nesting and totals need no shuffle; rows
are exploded only when a result asks for one row per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.functions.money import format_money
from facturo.functions.text import is_filled, is_service, quantity_value, recipient_key
from facturo.operators.selection import quantities_valid
from facturo.schema import QUANTITY_COLUMNS
from facturo.sources.catalog import Catalog

MONEY = "decimal(18,2)"


def exact_money(amount: Column, owner: str = "line") -> Column:
    """``amount`` as money; one that is too large fails the job instead of getting lost.

    The error names the value of column ``owner``, so that the cell can be found and corrected.
    """
    money = amount.try_cast(MONEY)
    too_large = F.raise_error(F.format_string(f"amount too large for an invoice, {owner} %s: %s", F.col(owner), amount))
    return F.when(amount.isNotNull() & money.isNull(), too_large.cast(MONEY)).otherwise(money)


def line_items(catalog: Catalog) -> Column:
    """``array<struct<item_pos, quantity, designation, unit_price, line_total>>``.

    One element per filled quantity cell in item order. ``line_total`` is the
    integer quantity times the unit price, in exact decimals (three stickers
    cost 0.45). Invalid cells give a null quantity; callers keep only orders
    whose quantities are all valid.
    """
    elements = []
    for pos, column in enumerate(QUANTITY_COLUMNS):
        item = catalog.item(pos)
        designation = F.lit(item.designation if item else None).cast("string")
        price = F.lit(item.unit_price if item else None).cast(MONEY)
        qty = quantity_value(column)
        element = F.struct(
            F.lit(pos).cast("int").alias("item_pos"),
            qty.alias("quantity"),
            designation.alias("designation"),
            price.alias("unit_price"),
            exact_money(qty * price).alias("line_total"),
        )
        elements.append(F.when(is_filled(column), element))
    return F.filter(F.array(*elements), lambda x: x.isNotNull())


def items_amount(items: Column) -> Column:
    """Sum of the items' line totals, 0 for an order with no item."""
    return F.aggregate(items, F.lit(0).cast(MONEY), lambda acc, x: exact_money(acc + x["line_total"]))


def unpivot_quantities(ledger: DataFrame) -> DataFrame:
    """One row per filled quantity cell: the column name and the cell unchanged."""
    long = ledger.unpivot("line", list(QUANTITY_COLUMNS), "item_code", "quantity_text")
    return long.where(is_filled("quantity_text"))


def with_items(orders: DataFrame, catalog: Catalog) -> DataFrame:
    """Orders with all quantities valid, with their ``items`` array."""
    return orders.where(quantities_valid()).withColumn("items", line_items(catalog))


def price_line_items(pending: DataFrame, catalog: Catalog) -> DataFrame:
    """One priced row per item of the orders whose quantities are all valid."""
    priced = with_items(pending, catalog)
    return priced.select("line", F.inline("items")).select(
        "line", "item_pos", "quantity", "unit_price", "line_total"
    )


def order_details(ledger: DataFrame, catalog: Catalog) -> DataFrame:
    """Items of every service row, with the typed total and recipient copied unchanged."""
    services = with_items(ledger.where(is_service()), catalog)
    return services.select("line", "total_text", "recipient", F.inline("items")).select(
        "line", "item_pos", "quantity", "designation", "unit_price", "line_total", "total_text", "recipient"
    )


def nest_line_items(orders: DataFrame, catalog: Catalog) -> DataFrame:
    """Each order's items as one ordered list; an order with no item gets ``[]``."""
    return orders.select("line", line_items(catalog).alias("items"))


def order_amounts(ledger: DataFrame, catalog: Catalog) -> DataFrame:
    """Each valid service row's total recomputed from its items, as money text too."""
    services = with_items(ledger.where(is_service()), catalog)
    amount = items_amount(F.col("items"))
    return services.select("line", amount.alias("amount")).withColumn("amount_text", format_money("amount"))


def total_mismatches(ledger: DataFrame, catalog: Catalog) -> DataFrame:
    """Service rows whose typed total is not exactly the recomputed money text."""
    services = with_items(ledger.where(is_service()), catalog)
    computed = services.select(
        "line", "total_text", items_amount(F.col("items")).alias("computed")
    ).withColumn("computed_text", format_money("computed"))
    differs = ~F.coalesce(F.col("total_text") == F.col("computed_text"), F.lit(False))
    return computed.where(differs)


def pending_amount_by_recipient(pending: DataFrame, catalog: Catalog) -> DataFrame:
    """Amount owed per recipient key on pending orders with valid quantities.

    A partial-then-final ``sum``: a recipient holding a third of the rows is
    summed inside every map task before anything is shuffled.
    """
    priced = with_items(pending, catalog).select(
        recipient_key().alias("recipient_key"), items_amount(F.col("items")).alias("amount")
    )
    return priced.groupBy("recipient_key").agg(
        F.count(F.lit(1)).alias("n_orders"),
        exact_money(F.sum("amount"), "recipient_key").alias("amount"),
    )

"""Recipients of a billing run: their order, routing and batches.

Orders are grouped by ``recipient_key`` (the lower-cased name), so ``BDE``
and ``bde`` are one client billed once. Processing order: recipients by their
first order, where orders compare by ``(type_rank, line)``, then each
recipient's orders together in that same order.

Per-recipient facts are partial-then-final aggregates (``min``, ``max_by``,
``count``): a recipient holding a third of all orders is reduced inside each
map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.operators.grouping import chunk_of, ordered_lists
from facturo.operators.ranking import global_rank


def first_positions(orders: DataFrame) -> DataFrame:
    """Per key, the ``(type_rank, line)`` of its first order."""
    return orders.groupBy("recipient_key").agg(
        F.min(F.struct(F.col("type_rank"), F.col("line"))).alias("first"),
    )


def processing_order(orders: DataFrame) -> DataFrame:
    """Orders with ``rank`` 1, 2, 3, ... in processing order.

    ``orders`` has ``line``, ``recipient_key`` and ``type_rank``; lines are
    unique, so the order is total. The join brings each key's first position
    to its orders. That table is derived from the orders, so it is not
    counted beforehand (which would compute it twice): adaptive execution
    measures it after its shuffle and broadcasts it when it is small, and
    otherwise splits the partition of a key holding many orders.
    """
    firsts = first_positions(orders).withColumnRenamed("recipient_key", "_key")
    joined = orders.join(firsts, orders["recipient_key"].eqNullSafe(firsts["_key"]), "inner").drop("_key")
    return global_rank(
        joined,
        [F.col("first.type_rank"), F.col("first.line"), F.col("type_rank"), F.col("line")],
    ).drop("first")


def distinct_recipients(billable: DataFrame) -> DataFrame:
    """Each billable key once: its first spelling and position, and how many types it has."""
    per_key = billable.groupBy("recipient_key").agg(
        F.min(F.struct(F.col("type_rank"), F.col("line"), F.col("recipient"))).alias("first"),
        F.count_distinct("type_rank").alias("n_types"),
    )
    flat = per_key.select(
        "recipient_key",
        F.col("first.recipient").alias("recipient"),
        F.col("first.type_rank").alias("first_type_rank"),
        F.col("first.line").alias("first_line"),
        F.col("n_types").cast("long").alias("n_types"),
    )
    ranked = global_rank(flat, ["first_type_rank", "first_line"], rank_col="position")
    return ranked.select(
        "recipient_key", "recipient", "first_type_rank", "first_line", "position", "n_types"
    )


def mixed_type_recipients(billable: DataFrame) -> DataFrame:
    """Keys whose billable orders carry more than one client type."""
    per_key = billable.groupBy("recipient_key").agg(
        F.array_sort(F.collect_set("type_rank")).alias("types"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    return per_key.where(F.size("types") > 1)


def recipient_routing(billable: DataFrame, directory: DataFrame) -> DataFrame:
    """Per key: type and name of its first order, address from its last one.

    ``to`` is the last order's contact, or the treasurer's e-mail of the
    key's directory entry when the last order is an association's.
    ``mixed_types`` flags keys with more than one type.
    """
    per_key = billable.groupBy("recipient_key").agg(
        F.min(F.struct(F.col("type_rank"), F.col("line"), F.col("client_type"), F.col("recipient"))).alias("first"),
        F.max(F.struct(F.col("type_rank"), F.col("line"), F.col("contact"))).alias("last"),
        (F.count_distinct("type_rank") > 1).alias("mixed_types"),
    )
    entries = directory.select(F.col("org_key"), F.col("treasurer_email"), F.col("treasurer_first_name"))
    joined = per_key.join(entries, per_key["recipient_key"] == entries["org_key"], "left")
    to = F.when(F.col("last.type_rank") == 0, F.col("treasurer_email")).otherwise(F.col("last.contact"))
    return joined.select(
        "recipient_key",
        F.col("first.client_type").alias("client_type"),
        F.col("first.recipient").alias("recipient"),
        to.alias("to"),
        "mixed_types",
        F.col("first.type_rank").alias("first_type_rank"),
        "treasurer_first_name",
    )


def recipient_batches(assignments: DataFrame) -> DataFrame:
    """Per billed key: order count, and lines and numbers in processing order."""
    batches = ordered_lists(
        assignments, "recipient_key",
        order=F.col("rank"), chunk=chunk_of(F.col("rank")),
        value=F.struct("line", "receipt_no"),
    )
    return batches.select(
        "recipient_key",
        F.col("n").alias("n_orders"),
        F.transform("values", lambda x: x["line"]).alias("lines"),
        F.transform("values", lambda x: x["receipt_no"]).alias("receipt_nos"),
    )

"""Running totals along one order over all rows, computed across the whole cluster.

A window without a key would send every row to one task. Here the rows are
sorted into ranges, each range gets its own running value, and what the ranges
before it add up to, one row per range, is carried over to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.sinks.writers import saved

PART = "_range"
ROW = "_range_row"


def in_order(df: DataFrame, *order_by: str) -> DataFrame:
    """``df`` sorted into ranges, with the number of each row's range and its place there.

    The rows are stored first, since sorting into ranges reads them twice, and
    again with their numbers, so that every later step sees the same ranges.
    """
    ordered = saved(df).repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return saved(ordered.select(
        "*", F.spark_partition_id().alias(PART), F.monotonically_increasing_id().alias(ROW)
    ))


def within_range() -> Window:
    return Window.partitionBy(PART).orderBy(ROW)


def carried_over(rows: DataFrame, value: Column, aggregate: Callable) -> DataFrame:
    """For each range, ``aggregate`` of ``value`` over all ranges before it: one row per range."""
    own = rows.groupBy(PART).agg(aggregate(value).alias("_own"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return own.select(PART, aggregate(F.col("_own")).over(before).alias("_carried"))


def running(
    rows: DataFrame, name: str, value: Column, aggregate: Callable, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add ``name``: ``aggregate`` of ``value`` over each row and all rows before it.

    ``rows`` come from :func:`in_order`; ``combine`` joins the value carried
    over to a range (null for the first one) and the one inside it.
    """
    inside = rows.withColumn("_inside", aggregate(value).over(within_range()))
    joined = inside.join(F.broadcast(carried_over(rows, value, aggregate)), PART)
    return joined.withColumn(name, combine(F.col("_carried"), F.col("_inside"))).drop("_carried", "_inside")

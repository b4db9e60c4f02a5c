"""Consecutive ranks over a total order, computed across the whole cluster.

Receipt numbers must follow one global order (1, 2, 3, ... with no gap), and a
``row_number()`` window without ``partitionBy`` would pull every row into one
task. Instead:

0. write the input once to the checkpoint folder: range partitioning
   samples its input in a job of its own and then shuffles it, and the
   input is usually a scan of the ledger with joins and aggregates, which
   would otherwise run twice;
1. range-partition the rows by the sort key and sort inside each partition
   (the key includes ``line``, so even a recipient holding a third of the
   orders is spread over many partitions);
2. give each row its index inside its partition;
3. write that result once to the checkpoint folder, so that the counts of
   step 4 and the ranks of step 5 read the very same rows and indices even if
   executors are lost and tasks rerun;
4. count rows per partition: one row per partition, a table whose size is
   bounded by the partition count, turned into running offsets;
5. rank = offset of the partition + index inside it + 1, with the offsets
   broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facturo.sinks.writers import checkpoint_dir

_PART = "_rank_part"
_ROW = "_rank_row"


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1, 2, 3, ... following ``order_by``, which must be a total order.

    The result is materialised in the session's checkpoint folder; the
    returned frame reads from it.
    """
    checkpoint_dir(df.sparkSession)
    n = num_partitions or default_partitions(df)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    source = df.checkpoint(eager=True)
    ordered = source.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    indexed = ordered.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_ROW),
    ).checkpoint(eager=True)
    sizes = indexed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"))
    # The row id is (partition index << 33) + position inside the partition.
    position = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    ranked = indexed.join(F.broadcast(offsets), _PART, "inner")
    return ranked.withColumn(rank_col, (F.col("_rank_offset") + position + 1).cast("long")).drop(
        _PART, _ROW, "_rank_offset"
    )


def rank_in_partition_order(df: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` 1, 2, 3, ... following the rows' current order.

    For a frame that is already in order partition by partition (every row of
    a partition precedes every row of the next, and rows are in order inside
    a partition), such as ``spark.range`` filtered by a broadcast join. The
    frame must compute the same rows in the same partitions every time it
    runs; then no sort, sample or checkpoint is needed: each row's rank is
    its position in its partition plus the sizes of the partitions before it
    (one row per partition, broadcast).
    """
    indexed = df.select(
        "*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_ROW)
    )
    sizes = indexed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"))
    position = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    ranked = indexed.join(F.broadcast(offsets), _PART, "inner")
    return ranked.withColumn(rank_col, (F.col("_rank_offset") + position + 1).cast("long")).drop(
        _PART, _ROW, "_rank_offset"
    )


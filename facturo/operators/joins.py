"""Join helpers.

A lookup table read from storage (the directory, per-sheet header positions,
a run's written assignments) is broadcast only after its rows and bytes have
been measured against a bound; above the bound the join is left to Spark's
shuffle join, where adaptive execution can still split a skewed key.

Tables derived from the large inputs (one row per client, say) are not
measured beforehand, since that would compute them twice. Their joins are
left to adaptive execution (``spark.sql.adaptive.enabled``, on by default),
which measures each side after its shuffle, broadcasts a side below
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and splits skewed
partitions of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds on a lookup table that is copied to every executor: rows, and bytes
# of its rows written as JSON (an upper estimate of their size in memory).
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def measure(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[int, int]:
    """Rows and bytes (as JSON) of ``df``, reading at most ``max_rows + 1`` rows.

    The row count is exact when it is at most ``max_rows``.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    measured = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")
    ).first()
    return int(measured["rows"]), int(measured["bytes"])


def fits_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes, measured in one job."""
    rows, size = measure(df, max_rows)
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The check reads the lookup table only, never the large side. Above
    either bound the join is left to a shuffle join, where adaptive execution
    can still split a skewed key.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df

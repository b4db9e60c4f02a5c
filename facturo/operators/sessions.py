"""User sessions from events: a user's events with less than half an hour between them.

Two events in one half hour of the clock always share a session. So events are
first reduced to one row per user and half hour, in every task before the
shuffle. What is left of even the busiest user is 48 rows a day, which are then
put together in order. The same rows can be stored and added to later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturo.operators.running import PART, in_order, running, within_range

PAUSE = "30 minutes"
EVENT_KEY = ["event_id", "user_id", "ts"]


def half_hours(events: DataFrame) -> DataFrame:
    """Distinct events per user and half hour: ``user_id, slot, first_ts, last_ts, n_events``."""
    return events.groupBy("user_id", F.window("ts", PAUSE).start.alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_events")
    )


def sessions(slots: DataFrame) -> DataFrame:
    """Sessions of each user: ``user_id, session_start, session_end, n_events``.

    ``slots`` come from :func:`half_hours`; several rows for one half hour are added up.
    """
    merged = slots.groupBy("user_id", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_events").alias("n_events")
    )
    of_user = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first_ts") - F.lag("last_ts").over(of_user)
    starts = merged.withColumn("starts", F.coalesce((pause >= F.expr(f"interval {PAUSE}")).cast("int"), F.lit(0)))
    numbered = starts.withColumn("number", F.sum("starts").over(of_user))
    return numbered.groupBy("user_id", "number").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"), F.sum("n_events").alias("n_events")
    ).drop("number")


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with a user and a time; one that was delivered twice counts once."""
    return events.select(*EVENT_KEY).dropna(subset=["user_id", "ts"]).dropDuplicates(EVENT_KEY)


def concurrent_sessions(found: DataFrame) -> DataFrame:
    """How many sessions run at once: ``from_ts, to_ts, n_sessions``, one row per longest period of one number.

    A session runs until half an hour after its last event.
    """
    change = F.inline(F.array(
        F.struct(F.col("session_start").alias("from_ts"), F.lit(1).alias("change")),
        F.struct((F.col("session_end") + F.expr(f"interval {PAUSE}")).alias("from_ts"), F.lit(-1).alias("change")),
    ))
    changes = found.select(change).groupBy("from_ts").agg(F.sum("change").alias("change")).where("change <> 0")
    rows = in_order(changes, "from_ts")
    counted = running(rows, "n_sessions", F.col("change"), F.sum, lambda earlier, own: F.coalesce(earlier, F.lit(0)) + own)
    firsts = rows.groupBy(PART).agg(F.min("from_ts").alias("first"))
    following = firsts.select(PART, F.lead("first").over(Window.orderBy(PART)).alias("next_range"))
    ends = F.coalesce(F.lead("from_ts").over(within_range()), "next_range").alias("to_ts")
    return counted.join(F.broadcast(following), PART).select("from_ts", ends, "n_sessions").where("to_ts is not null")

"""User sessions kept current while events stream in, with late events reported.

Each run adds the new events, reduced to half hours, to what earlier runs
stored, and then gives out all sessions anew. So an event that arrives late
corrects its session, joining two if it closes the gap between them. It is also
listed in ``late_events`` if its session had been given out as ended.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.operators import sessions
from facturo.sinks.writers import path_exists, scratch_root
from facturo.sources.tables import EVENTS, table_path
from facturo.streaming.table_stream import run_batches, stream_table


class SessionStream:
    """Keeps the sessions of the events table in ``folder`` below ``out_root``.

    ``half_hours/batch_id=<n>`` has the events of each batch, reduced;
    ``late_events/batch_id=<n>`` those that came too late; ``sessions/run=<n>`` the
    sessions that a run gave out. An event delivered twice is known by the
    stream's own state, in which each event has a row. A batch that is
    repeated after a failure replaces its own output.
    """

    def __init__(self, spark: SparkSession, folder: str, out_root: str):
        self.spark, self.folder, self.out_root = spark, folder, out_root

    def path(self, *parts: str) -> str:
        return os.path.join(self.out_root, *parts)

    def runs(self) -> int:
        """How many runs have given out sessions."""
        number = 0
        while path_exists(self.spark, self.path("sessions", f"run={number}", "_SUCCESS")):
            number += 1
        return number

    def last_event_given_out(self) -> dt.datetime | None:
        """The time of the last event in the sessions given out so far."""
        if not (number := self.runs()):
            return None
        return self.spark.read.parquet(self.path("sessions", f"run={number - 1}")).agg(F.max("session_end")).first()[0]

    def run_available(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Add all events that have arrived; returns the sessions given out."""
        number, seen_until = self.runs(), self.last_event_given_out()

        def process(batch: DataFrame, batch_id: int) -> None:
            reduced = sessions.half_hours(batch)
            reduced.write.mode("overwrite").parquet(self.path("half_hours", f"batch_id={batch_id}"))
            ended = F.lit(seen_until).cast("timestamp_ntz") - F.expr(f"interval {sessions.PAUSE}")
            late = batch.where(F.col("ts") <= ended)
            late.write.mode("overwrite").parquet(self.path("late_events", f"batch_id={batch_id}"))

        events = stream_table(self.spark, table_path(self.folder, EVENTS), max_files_per_trigger=max_files_per_trigger)
        run_batches(sessions.distinct_events(events), process, self.path("checkpoint"))
        current = sessions.sessions(self.spark.read.parquet(self.path("half_hours")))
        current.write.mode("overwrite").parquet(self.path("sessions", f"run={number}"))
        return self.spark.read.parquet(self.path("sessions", f"run={number}"))

    def late_events(self) -> DataFrame:
        """Events that arrived after their session was given out as ended."""
        return self.spark.read.parquet(self.path("late_events"))


def event_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions after streaming every events file that has arrived."""
    return SessionStream(spark, folder, scratch_root(spark, "event_sessions_stream")).run_available()

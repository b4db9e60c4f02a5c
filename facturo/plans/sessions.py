"""Jobs over user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facturo.operators import sessions
from facturo.sources.tables import EVENTS, read_table


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """How many user sessions ran at once, and when."""
    events = sessions.distinct_events(read_table(spark, folder, EVENTS))
    return sessions.concurrent_sessions(sessions.sessions(sessions.half_hours(events)))


SESSIONS = """delivered AS (
  SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM delivered
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS number FROM marked
), sessions AS (
  SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events FROM numbered GROUP BY user_id, number
)"""

EVENT_SESSIONS_SQL = f"WITH {SESSIONS} SELECT * FROM sessions"

CONCURRENT_SESSIONS_SQL = f"""WITH {SESSIONS}, changes AS (
  SELECT from_ts, sum(change) AS change FROM (
    SELECT session_start AS from_ts, 1 AS change FROM sessions
    UNION ALL SELECT session_end + INTERVAL 30 MINUTE, -1 FROM sessions)
  GROUP BY from_ts HAVING sum(change) <> 0
), periods AS (
  SELECT from_ts, lead(from_ts) OVER (ORDER BY from_ts) AS to_ts,
         CAST(sum(change) OVER (ORDER BY from_ts) AS BIGINT) AS n_sessions
  FROM changes
)
SELECT * FROM periods WHERE to_ts IS NOT NULL"""

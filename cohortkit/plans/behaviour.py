"""Sessions, journeys and activity-profile jobs over the event fact of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import activity, journeys, sessions
from cohortkit.plans import inputs
from cohortkit.plans.sql_common import CLEAN_EVENTS_SQL, micros_sql, pct_sql


def sessionize_events(spark: SparkSession, root: str) -> DataFrame:
    """Each staged event with its session number and start."""
    return sessions.sessionize_events(inputs.fact(spark, root)[0], tasks=inputs.tasks(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per user session."""
    tasks = inputs.tasks(spark, root)
    return sessions.session_summary(sessions.sessionize_events(inputs.fact(spark, root)[0], tasks=tasks), tasks)


def journey_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Which event follows which, with shares."""
    return journeys.journey_transitions(inputs.fact(spark, root)[0])


def step_reach_probability(spark: SparkSession, root: str) -> DataFrame:
    """Probability of eventually subscribing from each event."""
    fact, vocab = inputs.fact(spark, root)
    return journeys.step_reach_probability(journeys.journey_transitions(fact), goal=vocab.steps[-1])


def heavy_users(spark: SparkSession, root: str) -> DataFrame:
    """The twenty users with the most events."""
    return activity.heavy_users(inputs.fact(spark, root)[0])


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-user activity profile."""
    fact, vocab = inputs.fact(spark, root)
    return activity.user_activity_summary(fact, engaged=vocab.engaged)


def event_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows, events and users per event name."""
    return activity.event_volume_daily(inputs.fact(spark, root)[0], inputs.tasks(spark, root))


# Reference SQL (DuckDB), used by the tests.

SESSIONIZE_EVENTS_SQL = f"""
WITH c AS (SELECT event_id, user_id, event_name, event_ts_utc FROM ({CLEAN_EVENTS_SQL}) x),
l AS (SELECT *, lag(event_ts_utc) OVER (PARTITION BY user_id ORDER BY event_ts_utc, event_id) AS p FROM c),
f AS (SELECT *, CASE WHEN p IS NULL OR {micros_sql('p', 'event_ts_utc')} > 1800000000 THEN 1 ELSE 0 END AS n FROM l),
s AS (SELECT *, sum(n) OVER (PARTITION BY user_id ORDER BY event_ts_utc, event_id ROWS UNBOUNDED PRECEDING) AS k FROM f)
SELECT event_id, user_id, event_name, event_ts_utc, CAST(k AS INTEGER) AS session_number,
       min(event_ts_utc) OVER (PARTITION BY user_id, k) AS session_start
FROM s
"""

SESSION_SUMMARY_SQL = f"""
WITH s AS ({SESSIONIZE_EVENTS_SQL})
SELECT user_id, session_number, min(event_ts_utc) AS session_start, max(event_ts_utc) AS session_end,
       CAST(count(DISTINCT event_id) AS BIGINT) AS events,
       {micros_sql('min(event_ts_utc)', 'max(event_ts_utc)')} / 60000000.0 AS duration_minutes
FROM s GROUP BY user_id, session_number
"""

JOURNEY_TRANSITIONS_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, event_id, event_name, event_ts_utc FROM ({CLEAN_EVENTS_SQL}) x),
t AS (SELECT user_id, event_name AS from_event,
             coalesce(lead(event_name) OVER (PARTITION BY user_id ORDER BY event_ts_utc, event_id, event_name), 'end') AS to_event FROM e),
g AS (SELECT from_event, to_event, count(*) AS n, count(DISTINCT user_id) AS u FROM t GROUP BY 1, 2)
SELECT from_event, to_event, CAST(n AS BIGINT) AS transitions, CAST(u AS BIGINT) AS users,
       n / sum(n) OVER (PARTITION BY from_event) AS share
FROM g
"""

HEAVY_USERS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
u AS (SELECT user_id, count(DISTINCT event_id) AS events, count(DISTINCT CAST(event_ts_utc AS DATE)) AS active_days FROM c GROUP BY user_id),
t AS (SELECT count(DISTINCT event_id) AS total FROM c)
SELECT user_id, CAST(events AS BIGINT) AS events, CAST(active_days AS BIGINT) AS active_days,
       {pct_sql('events', '(SELECT total FROM t)')} AS share_pct
FROM u ORDER BY events DESC, user_id ASC LIMIT 20
"""


def _summary_sql() -> str:
    names = ["landing_page", "signup", "verify_email", "login", "start_trial", "feature_use", "subscribe", "cancel"]
    per_name = ", ".join(f"CAST(count(DISTINCT CASE WHEN event_name = '{n}' THEN event_id END) AS BIGINT) AS n_{n}" for n in names)
    return f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT user_id, CAST(count(DISTINCT event_id) AS BIGINT) AS events, {per_name},
  CAST(count(DISTINCT CASE WHEN event_name IN ('login', 'feature_use', 'start_trial', 'subscribe') THEN CAST(event_ts_utc AS DATE) END) AS BIGINT) AS active_days,
  min(event_ts_utc) AS first_seen_at, max(event_ts_utc) AS last_seen_at
FROM c GROUP BY user_id
"""


USER_ACTIVITY_SUMMARY_SQL = _summary_sql()

EVENT_VOLUME_DAILY_SQL = f"""
SELECT CAST(event_ts_utc AS DATE) AS event_date, event_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY 1, 2
"""

"""Star-schema and user-table jobs built from staged events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import modeling
from cohortkit.plans import inputs
from cohortkit.plans.sql_common import CLEAN_EVENTS_SQL, DIM_USERS_SQL


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """User dimension: first and last time per user and attribute combination."""
    return modeling.dim_users(inputs.staged(spark, root)[0])


def fact_events(spark: SparkSession, root: str) -> DataFrame:
    """Event fact: the staged events unchanged."""
    return inputs.fact(spark, root)[0]


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the user dimension and the event fact."""
    stg, _ = inputs.staged(spark, root)
    return modeling.table_row_counts({"dim_users": modeling.dim_users(stg), "fact_events": modeling.fact_events(stg)})


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five rows of the event fact in a fixed order."""
    return modeling.table_preview(inputs.fact(spark, root)[0], modeling.FACT_PREVIEW_ORDER, 5)


def plan_state(spark: SparkSession, root: str) -> DataFrame:
    """The plan in force at each staged event."""
    stg, vocab = inputs.staged(spark, root)
    return modeling.plan_state(stg, vocab.plan_setters)


def plan_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of moves between plans."""
    stg, vocab = inputs.staged(spark, root)
    return modeling.plan_transitions(modeling.plan_state(stg, vocab.plan_setters))


def current_user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per user with their latest country and device."""
    return modeling.current_user_dimension(inputs.staged(spark, root)[0])


def user_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each user's country and device."""
    return modeling.user_attribute_history(inputs.staged(spark, root)[0])


# Reference SQL (DuckDB), used by the tests.

DIM_USERS_REFERENCE_SQL = DIM_USERS_SQL

FACT_EVENTS_SQL = CLEAN_EVENTS_SQL

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'dim_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({DIM_USERS_SQL}) d
UNION ALL SELECT 'fact_events', CAST(count(*) AS BIGINT) FROM ({CLEAN_EVENTS_SQL}) f
"""

TABLE_PREVIEW_SQL = f"""
SELECT * FROM ({CLEAN_EVENTS_SQL}) f
ORDER BY event_id NULLS FIRST, event_ts_utc NULLS FIRST, event_name NULLS FIRST, user_id NULLS FIRST,
         device_type NULLS FIRST, country NULLS FIRST, plan_type NULLS FIRST
LIMIT 5
"""

PLAN_STATE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) x),
ranked AS (
  SELECT *, CASE event_name WHEN 'signup' THEN 1 WHEN 'start_trial' THEN 2 WHEN 'subscribe' THEN 3 END AS r FROM c
),
peers AS (
  SELECT user_id, event_ts_utc, event_id, max(r) AS pr FROM ranked GROUP BY user_id, event_ts_utc, event_id
),
carried AS (
  SELECT p.*, last_value(pr IGNORE NULLS) OVER (
      PARTITION BY user_id ORDER BY event_ts_utc, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state_rank
  FROM peers p
)
SELECT c.event_id, c.user_id, c.event_name, c.event_ts_utc, c.device_type, c.country, c.plan_type,
  CASE k.state_rank WHEN 1 THEN 'free' WHEN 2 THEN 'basic' WHEN 3 THEN 'pro' END AS plan_state
FROM c JOIN carried k ON c.user_id = k.user_id AND c.event_ts_utc = k.event_ts_utc AND c.event_id = k.event_id
"""

CURRENT_USER_DIMENSION_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) x),
g AS (
  SELECT user_id,
    arg_max({{'c': country, 'd': device_type}},
            (event_ts_utc, event_id, country IS NOT NULL, country, device_type IS NOT NULL, device_type)) AS cur,
    min(event_ts_utc) AS first_seen_at, max(event_ts_utc) AS last_seen_at, CAST(count(DISTINCT event_id) AS BIGINT) AS events
  FROM c GROUP BY user_id)
SELECT user_id, cur.c AS country, cur.d AS device_type, first_seen_at, last_seen_at, events FROM g
"""

PLAN_TRANSITIONS_SQL = f"""
WITH s AS ({PLAN_STATE_SQL}),
l AS (SELECT user_id, coalesce(plan_state, 'none') AS to_plan,
        coalesce(lag(coalesce(plan_state, 'none')) OVER (PARTITION BY user_id ORDER BY event_ts_utc, event_id), 'none') AS from_plan FROM s)
SELECT from_plan, to_plan, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM l WHERE from_plan <> to_plan GROUP BY 1, 2
"""

USER_ATTRIBUTE_HISTORY_SQL = f"""
WITH c AS (SELECT user_id, event_id, event_ts_utc, country, device_type FROM ({CLEAN_EVENTS_SQL}) x),
o AS (SELECT *, lag(country) OVER w AS pc, lag(device_type) OVER w AS pd, row_number() OVER w AS rn FROM c
      WINDOW w AS (PARTITION BY user_id ORDER BY event_ts_utc, event_id, country NULLS FIRST, device_type NULLS FIRST)),
f AS (SELECT *, CASE WHEN rn = 1 OR pc IS DISTINCT FROM country OR pd IS DISTINCT FROM device_type THEN 1 ELSE 0 END AS n FROM o),
v AS (SELECT *, sum(n) OVER (PARTITION BY user_id ORDER BY event_ts_utc, event_id, country NULLS FIRST, device_type NULLS FIRST
                            ROWS UNBOUNDED PRECEDING) AS version FROM f),
g AS (SELECT user_id, CAST(version AS INTEGER) AS version, first(country) AS country, first(device_type) AS device_type,
             min(event_ts_utc) AS valid_from, CAST(count(*) AS BIGINT) AS events FROM v GROUP BY user_id, version)
SELECT user_id, version, country, device_type, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, events
FROM g
"""

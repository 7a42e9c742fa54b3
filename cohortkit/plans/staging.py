"""Staging jobs: clean the raw log and report on what it holds and drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import cleaning
from cohortkit.plans import inputs
from cohortkit.plans.sql_common import CLEAN_EVENTS_SQL, NORMALISED_NAME_SQL
from cohortkit.sources import tables


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged events: the layer every report reads."""
    return inputs.staged(spark, root)[0]


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the raw table's primary key and required columns."""
    return cleaning.constraint_report(tables.event_log(spark, root), inputs.tasks(spark, root))


def event_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and distinct users of the staged events."""
    return cleaning.event_profile(inputs.staged(spark, root)[0])


def event_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged event names, ascending."""
    return cleaning.event_vocabulary(inputs.staged(spark, root)[0])


def quarantine_invalid_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that cleaning drops, with the first reason."""
    vocab = inputs.vocabulary(spark, root)
    return cleaning.quarantine_invalid_events(tables.event_log(spark, root), vocab.known)


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Latest received version of each event, cleaned."""
    vocab = inputs.vocabulary(spark, root)
    return cleaning.deduplicate_events(tables.event_log(spark, root), vocab.known)


def batch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch: repeats, nulls, unknown names, late and clock-ahead rows."""
    vocab = inputs.vocabulary(spark, root)
    return cleaning.batch_quality_report(tables.event_log(spark, root), vocab.known, inputs.tasks(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per event date, how long after the event its rows arrived."""
    return cleaning.late_arrival_profile(tables.event_log(spark, root))


def unknown_event_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw names that cleaning does not recognise."""
    vocab = inputs.vocabulary(spark, root)
    return cleaning.unknown_event_names(tables.event_log(spark, root), vocab.known)


# Reference SQL (DuckDB) of the staging reports, used by the tests.

CLEAN_EVENTS_REFERENCE_SQL = CLEAN_EVENTS_SQL

CONSTRAINT_REPORT_SQL = """
SELECT * FROM (
  SELECT 'duplicate_event_id' AS rule, CAST(count(event_id) - count(DISTINCT event_id) AS BIGINT) AS violations FROM event_log
  UNION ALL SELECT 'null_event_id', CAST(count_if(event_id IS NULL) AS BIGINT) FROM event_log
  UNION ALL SELECT 'null_user_id', CAST(count_if(user_id IS NULL) AS BIGINT) FROM event_log
  UNION ALL SELECT 'null_event_name', CAST(count_if(event_name IS NULL) AS BIGINT) FROM event_log
  UNION ALL SELECT 'null_event_timestamp', CAST(count_if(event_timestamp IS NULL) AS BIGINT) FROM event_log
  UNION ALL SELECT 'null_device_type', CAST(count_if(device_type IS NULL) AS BIGINT) FROM event_log
  UNION ALL SELECT 'null_country', CAST(count_if(country IS NULL) AS BIGINT) FROM event_log
)
"""

EVENT_PROFILE_SQL = f"SELECT count(*) AS event_rows, count(DISTINCT user_id) AS distinct_users FROM ({CLEAN_EVENTS_SQL}) c"

EVENT_VOCABULARY_SQL = f"SELECT DISTINCT event_name FROM ({CLEAN_EVENTS_SQL}) c ORDER BY event_name"

QUARANTINE_INVALID_EVENTS_SQL = f"""
SELECT event_id, batch_id, received_at,
  CASE WHEN user_id IS NULL THEN 'null_user_id'
       WHEN event_timestamp IS NULL THEN 'null_event_timestamp'
       WHEN event_name IS NULL THEN 'null_event_name'
       ELSE 'unknown_event_name' END AS reason,
  event_name AS raw_event_name
FROM event_log
WHERE user_id IS NULL OR event_timestamp IS NULL OR event_name IS NULL
   OR {NORMALISED_NAME_SQL} NOT IN (SELECT event_name FROM event_catalog)
"""

DEDUPLICATE_EVENTS_SQL = f"""
WITH latest AS (
  SELECT * FROM event_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) = 1
)
SELECT event_id, user_id, {NORMALISED_NAME_SQL} AS event_name, event_timestamp AS event_ts_utc,
       lower(trim(device_type, ' ')) AS device_type, upper(trim(country, ' ')) AS country,
       nullif(trim(plan_type, ' '), '') AS plan_type, received_at
FROM latest
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND {NORMALISED_NAME_SQL} IN (SELECT event_name FROM event_catalog)
"""

BATCH_QUALITY_REPORT_SQL = f"""
SELECT batch_id,
  CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_event_ids,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_log e2 WHERE e2.batch_id = e.batch_id)) AS BIGINT) AS exact_repeats,
  CAST(count_if(user_id IS NULL) AS BIGINT) AS null_user_id,
  CAST(count_if(event_timestamp IS NULL) AS BIGINT) AS null_event_timestamp,
  CAST(count_if(event_name IS NULL) AS BIGINT) AS null_event_name,
  CAST(count_if(event_name IS NOT NULL AND {NORMALISED_NAME_SQL} NOT IN (SELECT event_name FROM event_catalog)) AS BIGINT) AS unknown_names,
  CAST(count_if(epoch_us(received_at) - epoch_us(event_timestamp) > 86400000000) AS BIGINT) AS late_rows,
  CAST(count_if(event_timestamp > received_at) AS BIGINT) AS clock_ahead_rows,
  CAST(count_if(user_id IS NOT NULL AND event_timestamp IS NOT NULL AND {NORMALISED_NAME_SQL} IN (SELECT event_name FROM event_catalog)) AS BIGINT) AS clean_rows
FROM event_log e GROUP BY batch_id
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (SELECT CAST(event_timestamp AS DATE) AS event_date, epoch_us(received_at) - epoch_us(event_timestamp) AS lag
           FROM event_log WHERE event_timestamp IS NOT NULL)
SELECT event_date, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count_if(lag < 0) AS BIGINT) AS received_before_event,
  CAST(count_if(lag >= 0 AND lag <= 86400000000) AS BIGINT) AS received_within_1d,
  CAST(count_if(lag > 86400000000 AND lag <= 604800000000) AS BIGINT) AS received_1d_to_7d,
  CAST(count_if(lag > 604800000000) AS BIGINT) AS received_after_7d,
  max(lag) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY event_date
"""

UNKNOWN_EVENT_NAMES_SQL = f"""
SELECT event_name AS raw_event_name, {NORMALISED_NAME_SQL} AS normalised_name,
  CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM event_log
WHERE event_name IS NOT NULL AND {NORMALISED_NAME_SQL} NOT IN (SELECT event_name FROM event_catalog)
GROUP BY event_name
"""

"""Retention and activity jobs over the event fact of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import modeling, retention
from cohortkit.plans import inputs
from cohortkit.plans.sql_common import CLEAN_EVENTS_SQL, DIM_USERS_SQL, pct_sql


def _base(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    fact, vocab = inputs.fact(spark, root)
    return fact, retention.signup_cohort(fact), retention.daily_activity(fact, vocab.engaged)


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user, date) pairs with an engagement event."""
    return _base(spark, root)[2]


def signup_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first signup date."""
    return _base(spark, root)[1]


def activity_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Days from signup to each active date."""
    _, cohort, act = _base(spark, root)
    return retention.activity_offsets(cohort, act)


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Daily cohorts: day 0, 1, 7, 30 actives and rates; latest thirty cohorts."""
    _, cohort, act = _base(spark, root)
    return retention.retention_matrix(retention.activity_offsets(cohort, act))


def retention_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Day 1, 7, 30 retention per device type."""
    fact, cohort, act = _base(spark, root)
    return retention.retention_by(retention.activity_offsets(cohort, act), modeling.dim_users(fact), "device_type")


def retention_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Day 0 actives and day 1, 7, 30 retention per country."""
    fact, cohort, act = _base(spark, root)
    return retention.retention_by(retention.activity_offsets(cohort, act), modeling.dim_users(fact), "country", with_base=True)


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Pooled retention for days 0 to 30."""
    _, cohort, act = _base(spark, root)
    return retention.retention_curve(retention.activity_offsets(cohort, act), cohort)


def weekly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts by week since signup."""
    _, cohort, act = _base(spark, root)
    return retention.weekly_cohort_retention(retention.activity_offsets(cohort, act), cohort)


def rolling_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users active on day N or later, per daily cohort."""
    _, cohort, act = _base(spark, root)
    return retention.rolling_retention(retention.activity_offsets(cohort, act), cohort)


def active_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """DAU, WAU, MAU and stickiness."""
    return retention.active_users_daily(_base(spark, root)[2])


def approx_distinct_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct users per event date."""
    return retention.approx_distinct_users_daily(inputs.fact(spark, root)[0])


# Reference SQL (DuckDB), used by the tests.

DAILY_ACTIVITY_SQL = f"""
SELECT DISTINCT user_id, CAST(event_ts_utc AS DATE) AS activity_date FROM ({CLEAN_EVENTS_SQL}) c
WHERE event_name IN (SELECT event_name FROM event_catalog WHERE is_engagement)
"""

SIGNUP_COHORT_SQL = f"""
SELECT user_id, CAST(min(event_ts_utc) AS DATE) AS signup_date FROM ({CLEAN_EVENTS_SQL}) c
WHERE event_name = 'signup' GROUP BY user_id
"""

ACTIVITY_OFFSETS_SQL = f"""
SELECT s.user_id, s.signup_date, a.activity_date, CAST(a.activity_date - s.signup_date AS INTEGER) AS day_number
FROM ({SIGNUP_COHORT_SQL}) s JOIN ({DAILY_ACTIVITY_SQL}) a ON s.user_id = a.user_id
"""

RETENTION_MATRIX_SQL = f"""
WITH o AS ({ACTIVITY_OFFSETS_SQL}),
g AS (SELECT signup_date,
        count(DISTINCT CASE WHEN day_number = 0 THEN user_id END) AS d0,
        count(DISTINCT CASE WHEN day_number = 1 THEN user_id END) AS d1,
        count(DISTINCT CASE WHEN day_number = 7 THEN user_id END) AS d7,
        count(DISTINCT CASE WHEN day_number = 30 THEN user_id END) AS d30
      FROM o GROUP BY signup_date)
SELECT signup_date, CAST(d0 AS BIGINT) AS d0_users, CAST(d1 AS BIGINT) AS d1_retained, CAST(d7 AS BIGINT) AS d7_retained,
       CAST(d30 AS BIGINT) AS d30_retained, {pct_sql('d1', 'd0')} AS d1_retention_pct, {pct_sql('d7', 'd0')} AS d7_retention_pct,
       {pct_sql('d30', 'd0')} AS d30_retention_pct
FROM g ORDER BY signup_date DESC LIMIT 30
"""


def _retention_by_sql(segment: str, with_base: bool) -> str:
    base = "CAST(d0 AS BIGINT) AS d0_users, " if with_base else ""
    return f"""
WITH o AS ({ACTIVITY_OFFSETS_SQL}),
p AS (SELECT DISTINCT user_id, {segment} AS seg FROM ({DIM_USERS_SQL}) d),
g AS (SELECT p.seg,
        count(DISTINCT CASE WHEN day_number = 0 THEN o.user_id END) AS d0,
        count(DISTINCT CASE WHEN day_number = 1 THEN o.user_id END) AS d1,
        count(DISTINCT CASE WHEN day_number = 7 THEN o.user_id END) AS d7,
        count(DISTINCT CASE WHEN day_number = 30 THEN o.user_id END) AS d30
      FROM o JOIN p ON o.user_id = p.user_id GROUP BY p.seg)
SELECT seg AS {segment}, {base}{pct_sql('d1', 'd0')} AS d1_retention_pct, {pct_sql('d7', 'd0')} AS d7_retention_pct,
       {pct_sql('d30', 'd0')} AS d30_retention_pct
FROM g
"""


RETENTION_BY_DEVICE_SQL = _retention_by_sql("device_type", False)
RETENTION_BY_COUNTRY_SQL = _retention_by_sql("country", True)

RETENTION_CURVE_SQL = f"""
WITH o AS ({ACTIVITY_OFFSETS_SQL}),
days AS (SELECT CAST(range AS INTEGER) AS day_number FROM range(0, 31)),
a AS (SELECT d.day_number, count(DISTINCT o.user_id) AS n FROM days d LEFT JOIN o ON o.day_number = d.day_number GROUP BY d.day_number),
b AS (SELECT a.*, (SELECT n FROM a a0 WHERE a0.day_number = 0) AS d0,
             (SELECT count(*) FROM ({SIGNUP_COHORT_SQL}) s) AS k FROM a)
SELECT day_number, CAST(n AS BIGINT) AS active_users, {pct_sql('n', 'd0')} AS pct_of_day0, {pct_sql('n', 'k')} AS pct_of_cohort
FROM b
"""

WEEKLY_COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT user_id, CAST(date_trunc('week', signup_date) AS DATE) AS signup_week FROM ({SIGNUP_COHORT_SQL}) x),
sizes AS (SELECT signup_week, count(*) AS cohort_users FROM s GROUP BY signup_week),
o AS (SELECT user_id, CAST(date_trunc('week', signup_date) AS DATE) AS signup_week, CAST(day_number // 7 AS INTEGER) AS week_number
      FROM ({ACTIVITY_OFFSETS_SQL}) y WHERE day_number >= 0),
a AS (SELECT signup_week, week_number, count(DISTINCT user_id) AS active_users FROM o GROUP BY signup_week, week_number)
SELECT a.signup_week, a.week_number, CAST(sizes.cohort_users AS BIGINT) AS cohort_users, CAST(a.active_users AS BIGINT) AS active_users,
       {pct_sql('a.active_users', 'sizes.cohort_users')} AS retention_pct
FROM a JOIN sizes ON a.signup_week = sizes.signup_week
"""

ROLLING_RETENTION_SQL = f"""
WITH s AS ({SIGNUP_COHORT_SQL}), o AS ({ACTIVITY_OFFSETS_SQL}),
u AS (SELECT s.user_id, s.signup_date,
        max(CASE WHEN o.day_number >= 1 THEN 1 ELSE 0 END) AS r1,
        max(CASE WHEN o.day_number >= 7 THEN 1 ELSE 0 END) AS r7,
        max(CASE WHEN o.day_number >= 30 THEN 1 ELSE 0 END) AS r30
      FROM s LEFT JOIN o ON s.user_id = o.user_id GROUP BY s.user_id, s.signup_date),
g AS (SELECT signup_date, count(*) AS n, sum(r1) AS a, sum(r7) AS b, sum(r30) AS c FROM u GROUP BY signup_date)
SELECT signup_date, CAST(n AS BIGINT) AS cohort_users, CAST(a AS BIGINT) AS d1_rolling, CAST(b AS BIGINT) AS d7_rolling,
       CAST(c AS BIGINT) AS d30_rolling, {pct_sql('a', 'n')} AS d1_rolling_pct, {pct_sql('b', 'n')} AS d7_rolling_pct,
       {pct_sql('c', 'n')} AS d30_rolling_pct
FROM g
"""

ACTIVE_USERS_DAILY_SQL = f"""
WITH a AS ({DAILY_ACTIVITY_SQL}),
d AS (SELECT DISTINCT activity_date FROM a),
m AS (SELECT d.activity_date,
        count(DISTINCT CASE WHEN a.activity_date = d.activity_date THEN a.user_id END) AS dau,
        count(DISTINCT CASE WHEN a.activity_date > d.activity_date - 7 THEN a.user_id END) AS wau,
        count(DISTINCT a.user_id) AS mau
      FROM d JOIN a ON a.activity_date <= d.activity_date AND a.activity_date > d.activity_date - 30
      GROUP BY d.activity_date)
SELECT activity_date, CAST(dau AS BIGINT) AS dau, CAST(wau AS BIGINT) AS wau, CAST(mau AS BIGINT) AS mau,
       {pct_sql('dau', 'mau')} AS stickiness_pct
FROM m
"""


def weekly_active_users_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Weekly active users per country and device, with the change from the week before."""
    fact, vocab = inputs.fact(spark, root)
    return retention.weekly_active_users_by_segment(fact, vocab.engaged)


WEEKLY_ACTIVE_USERS_BY_SEGMENT_SQL = f"""
WITH a AS (
  SELECT DISTINCT CAST(date_trunc('week', event_ts_utc) AS DATE) AS w, country, device_type, user_id
  FROM ({CLEAN_EVENTS_SQL}) c
  WHERE event_name IN (SELECT event_name FROM event_catalog WHERE is_engagement)
), n AS (SELECT w, country, device_type, count(*) AS n FROM a GROUP BY ALL),
s AS (SELECT w, country, device_type FROM n UNION SELECT w + 7, country, device_type FROM n),
r AS (
  SELECT s.w, s.country, s.device_type, coalesce(t.n, 0) AS n, coalesce(p.n, 0) AS p
  FROM s LEFT JOIN n t ON t.w = s.w AND t.country IS NOT DISTINCT FROM s.country AND t.device_type IS NOT DISTINCT FROM s.device_type
  LEFT JOIN n p ON p.w + 7 = s.w AND p.country IS NOT DISTINCT FROM s.country AND p.device_type IS NOT DISTINCT FROM s.device_type
)
SELECT CAST(w AS DATE) AS week_start, country, device_type, CAST(n AS BIGINT) AS active_users, CAST(p AS BIGINT) AS previous_users,
       CAST(n - p AS BIGINT) AS change,
       CASE WHEN p > 0 THEN sign(n - p) * floor((20000 * abs(n - p) + p) // (2 * p)) / 100.0 END AS change_pct
FROM r
"""

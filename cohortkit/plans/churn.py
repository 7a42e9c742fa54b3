"""Churn, cancellation and lifecycle jobs over the event fact of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import churn, modeling, retention
from cohortkit.plans import inputs
from cohortkit.plans.retention import DAILY_ACTIVITY_SQL, SIGNUP_COHORT_SQL
from cohortkit.plans.sql_common import CLEAN_EVENTS_SQL, DIM_USERS_SQL, FIRST_STEP_TIMES_SQL, micros_sql, pct_sql


def _last(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    fact, vocab = inputs.fact(spark, root)
    return fact, churn.user_last_activity(fact, vocab.engaged)


def user_last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each engaged user's last active date."""
    return _last(spark, root)[1]


def churn_flags(spark: SparkSession, root: str) -> DataFrame:
    """Churn flags of the twenty most recently active users."""
    return churn.churn_flags(_last(spark, root)[1])


def churn_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per signup month; latest twelve months."""
    fact, last = _last(spark, root)
    return churn.churn_by_cohort(retention.signup_cohort(fact), last)


def churn_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per device type, one count per dimension row."""
    fact, last = _last(spark, root)
    return churn.churn_by(last, modeling.dim_users(fact), "device_type", per_row=True)


def churn_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per country, each user once per country seen."""
    fact, last = _last(spark, root)
    return churn.churn_by(last, modeling.dim_users(fact), "country", per_row=False)


def point_in_time_churn(spark: SparkSession, root: str) -> DataFrame:
    """Month-end churn snapshots that ignore later events."""
    fact, vocab = inputs.fact(spark, root)
    return churn.point_in_time_churn(retention.daily_activity(fact, vocab.engaged))


def reactivated_users(spark: SparkSession, root: str) -> DataFrame:
    """Users who came back after more than thirty idle days."""
    fact, vocab = inputs.fact(spark, root)
    return churn.reactivated_users(retention.daily_activity(fact, vocab.engaged))


def cancellation_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rate of subscribers per signup month."""
    return churn.cancellation_by_cohort(inputs.fact(spark, root)[0])


def subscription_spans(spark: SparkSession, root: str) -> DataFrame:
    """First subscription, its first cancellation and its length."""
    return churn.subscription_spans(inputs.fact(spark, root)[0])


def lifecycle_stage_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Users per lifecycle stage on the report date."""
    fact, vocab = inputs.fact(spark, root)
    return churn.lifecycle_stage_snapshot(fact, engaged=vocab.engaged)


# Reference SQL (DuckDB), used by the tests.

USER_LAST_ACTIVITY_SQL = f"""
SELECT user_id, CAST(max(event_ts_utc) AS DATE) AS last_active_date FROM ({CLEAN_EVENTS_SQL}) c
WHERE event_name IN (SELECT event_name FROM event_catalog WHERE is_engagement) GROUP BY user_id
"""

CHURN_FLAGS_SQL = f"""
SELECT user_id, last_active_date, CAST(CASE WHEN last_active_date <= DATE '2024-10-31' THEN 1 ELSE 0 END AS INTEGER) AS is_churned
FROM ({USER_LAST_ACTIVITY_SQL}) l ORDER BY last_active_date DESC, user_id ASC LIMIT 20
"""

CHURN_BY_COHORT_SQL = f"""
WITH j AS (SELECT CAST(date_trunc('month', s.signup_date) AS DATE) AS signup_month, l.last_active_date
           FROM ({SIGNUP_COHORT_SQL}) s JOIN ({USER_LAST_ACTIVITY_SQL}) l ON s.user_id = l.user_id),
g AS (SELECT signup_month, count(*) AS n, count_if(last_active_date <= DATE '2024-10-31') AS k FROM j GROUP BY 1)
SELECT signup_month, CAST(n AS BIGINT) AS total_users, CAST(k AS BIGINT) AS churned_users, {pct_sql('k', 'n')} AS churn_rate_pct
FROM g ORDER BY signup_month DESC LIMIT 12
"""

CHURN_BY_DEVICE_SQL = f"""
WITH g AS (SELECT d.device_type, count(*) AS n, count_if(l.last_active_date <= DATE '2024-10-31') AS k
           FROM ({USER_LAST_ACTIVITY_SQL}) l JOIN ({DIM_USERS_SQL}) d ON l.user_id = d.user_id GROUP BY d.device_type)
SELECT device_type, CAST(n AS BIGINT) AS total_users, CAST(k AS BIGINT) AS churned_users, {pct_sql('k', 'n')} AS churn_rate_pct FROM g
"""

CHURN_BY_COUNTRY_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, country FROM ({DIM_USERS_SQL}) d),
g AS (SELECT p.country, count(DISTINCT l.user_id) AS n,
             count(DISTINCT CASE WHEN l.last_active_date <= DATE '2024-10-31' THEN l.user_id END) AS k
      FROM ({USER_LAST_ACTIVITY_SQL}) l JOIN p ON l.user_id = p.user_id GROUP BY p.country)
SELECT country, CAST(n AS BIGINT) AS total_users, CAST(k AS BIGINT) AS churned_users, {pct_sql('k', 'n')} AS churn_rate_pct FROM g
"""

POINT_IN_TIME_CHURN_SQL = f"""
WITH a AS ({DAILY_ACTIVITY_SQL}),
m AS (SELECT CAST(last_day(CAST(x AS DATE)) AS DATE) AS as_of_date FROM range(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(x)),
u AS (SELECT m.as_of_date, a.user_id, max(a.activity_date) AS last_date
      FROM m JOIN a ON a.activity_date <= m.as_of_date GROUP BY m.as_of_date, a.user_id),
g AS (SELECT m.as_of_date, count(u.user_id) AS n, count_if(u.last_date <= m.as_of_date - 30) AS k
      FROM m LEFT JOIN u ON u.as_of_date = m.as_of_date GROUP BY m.as_of_date)
SELECT as_of_date, CAST(n AS BIGINT) AS engaged_users, CAST(k AS BIGINT) AS churned_users, {pct_sql('k', 'n')} AS churn_rate_pct FROM g
"""

REACTIVATED_USERS_SQL = f"""
WITH a AS ({DAILY_ACTIVITY_SQL}),
g AS (SELECT user_id, activity_date,
        CAST(activity_date - lag(activity_date) OVER (PARTITION BY user_id ORDER BY activity_date) AS INTEGER) AS gap FROM a)
SELECT user_id, CAST(count_if(gap >= 31) AS BIGINT) AS reactivations, min(CASE WHEN gap >= 31 THEN activity_date END) AS first_return_date,
       CAST(max(gap) AS INTEGER) AS longest_gap_days
FROM g GROUP BY user_id HAVING count_if(gap >= 31) > 0
"""

CANCELLATION_BY_COHORT_SQL = f"""
WITH f AS ({FIRST_STEP_TIMES_SQL}), c AS ({CLEAN_EVENTS_SQL}),
u AS (SELECT f.user_id, CAST(date_trunc('month', f.signup_time) AS DATE) AS signup_month,
        EXISTS (SELECT 1 FROM c WHERE c.user_id = f.user_id AND c.event_name = 'cancel' AND c.event_ts_utc >= f.subscribe_time) AS cancelled
      FROM f WHERE f.signup_time IS NOT NULL AND f.subscribe_time IS NOT NULL),
g AS (SELECT signup_month, count(*) AS n, count_if(cancelled) AS k FROM u GROUP BY 1)
SELECT signup_month, CAST(n AS BIGINT) AS subscribed_users, CAST(k AS BIGINT) AS cancelled_users, {pct_sql('k', 'n')} AS cancel_rate_pct FROM g
"""

SUBSCRIPTION_SPANS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
s AS (SELECT user_id, min(event_ts_utc) AS subscribe_time FROM c WHERE event_name = 'subscribe' GROUP BY user_id),
x AS (SELECT s.user_id, s.subscribe_time,
        (SELECT min(c.event_ts_utc) FROM c WHERE c.user_id = s.user_id AND c.event_name = 'cancel' AND c.event_ts_utc >= s.subscribe_time) AS cancel_time
      FROM s)
SELECT user_id, subscribe_time, cancel_time, {micros_sql('subscribe_time', 'cancel_time')} / 86400000000.0 AS subscribed_days FROM x
"""

LIFECYCLE_STAGE_SNAPSHOT_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) x WHERE CAST(event_ts_utc AS DATE) <= DATE '2024-11-30'),
u AS (SELECT user_id,
        arg_max(event_name = 'cancel', (event_ts_utc, event_name = 'cancel')) FILTER (WHERE event_name IN ('subscribe', 'cancel')) AS last_is_cancel,
        max(CASE WHEN event_name IN ('login', 'feature_use', 'start_trial', 'subscribe') THEN CAST(event_ts_utc AS DATE) END) AS last_eng,
        bool_or(event_name = 'subscribe') AS s, bool_or(event_name = 'start_trial') AS t,
        bool_or(event_name = 'verify_email') AS v, bool_or(event_name = 'signup') AS g
      FROM c GROUP BY user_id),
st AS (SELECT CASE WHEN last_is_cancel THEN 'cancelled' WHEN last_eng <= DATE '2024-10-31' THEN 'dormant'
                   WHEN s THEN 'subscriber' WHEN t THEN 'trial' WHEN v THEN 'verified' WHEN g THEN 'signed_up' ELSE 'visitor' END AS stage FROM u),
names AS (SELECT * FROM (VALUES ('cancelled'), ('dormant'), ('subscriber'), ('trial'), ('verified'), ('signed_up'), ('visitor')) v(stage)),
k AS (SELECT names.stage, count(st.stage) AS n, (SELECT count(*) FROM st) AS a
      FROM names LEFT JOIN st ON st.stage = names.stage GROUP BY names.stage)
SELECT stage, CAST(n AS BIGINT) AS users, {pct_sql('n', 'a')} AS share_pct FROM k
"""

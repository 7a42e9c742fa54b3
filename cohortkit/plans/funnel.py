"""Signup-funnel jobs over the event fact of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import funnel, modeling
from cohortkit.plans import inputs
from cohortkit.plans.sql_common import (
    CLEAN_EVENTS_SQL,
    DIM_USERS_SQL,
    FIRST_STEP_TIMES_SQL,
    micros_sql,
    pct_sql,
    round_hours_twice_sql,
)


def _fst(spark: SparkSession, root: str) -> DataFrame:
    fact, vocab = inputs.fact(spark, root)
    return funnel.first_step_times(fact, vocab.steps)


def first_step_times(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the first time of each funnel step."""
    return _fst(spark, root)


def funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users who ever did each funnel step."""
    return funnel.funnel_counts(_fst(spark, root))


def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Step counts and step-to-step conversion rates."""
    return funnel.funnel_conversion(_fst(spark, root))


def funnel_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Users with a step and without the next."""
    return funnel.funnel_dropoff(_fst(spark, root))


def funnel_dropoff_pct(spark: SparkSession, root: str) -> DataFrame:
    """Drop-off after each step as a share of the step's users."""
    return funnel.funnel_dropoff_pct(_fst(spark, root))


def step_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per user, hours between consecutive first step times."""
    return funnel.step_durations(_fst(spark, root))


def median_step_hours(spark: SparkSession, root: str) -> DataFrame:
    """Exact median hours between consecutive steps."""
    return funnel.median_step_hours(_fst(spark, root))


def approx_median_step_hours(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median hours between consecutive steps."""
    return funnel.approx_median_step_hours(_fst(spark, root))


def _segments(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    fact, vocab = inputs.fact(spark, root)
    return funnel.first_step_times(fact, vocab.steps), modeling.dim_users(fact)


def conversion_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Landing-to-subscribe conversion of the five best countries."""
    fst, dim = _segments(spark, root)
    return funnel.conversion_by_country(fst, dim)


def conversion_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Landing-to-subscribe conversion of every device type."""
    fst, dim = _segments(spark, root)
    return funnel.conversion_by_device(fst, dim)


def converted_within_window(spark: SparkSession, root: str) -> DataFrame:
    """Users subscribed within 30 days of their first signup."""
    return funnel.converted_within_window(_fst(spark, root))


def cohort_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per signup month, the share converted within 30 days; latest twelve months."""
    return funnel.cohort_conversion(_fst(spark, root))


def engagement_gap(spark: SparkSession, root: str) -> DataFrame:
    """Users who signed up and never used a feature."""
    return funnel.engagement_gap(inputs.fact(spark, root)[0])


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Activation rate and median signup-to-verification hours."""
    return funnel.kpi_summary(_fst(spark, root))


def signup_to_subscribe(spark: SparkSession, root: str) -> DataFrame:
    """Overall signup-to-subscription rate."""
    return funnel.signup_to_subscribe(_fst(spark, root))


# Reference SQL (DuckDB), used by the tests.

FIRST_STEP_TIMES_REFERENCE_SQL = FIRST_STEP_TIMES_SQL

FUNNEL_COUNTS_SQL = f"""
SELECT CAST(count(landing_time) AS BIGINT) AS landing_users, CAST(count(signup_time) AS BIGINT) AS signed_up_users,
       CAST(count(verify_time) AS BIGINT) AS verified_users, CAST(count(trial_time) AS BIGINT) AS trial_users,
       CAST(count(subscribe_time) AS BIGINT) AS subscribed_users
FROM ({FIRST_STEP_TIMES_SQL}) f
"""

FUNNEL_CONVERSION_SQL = f"""
WITH c AS (SELECT count(landing_time) AS l, count(signup_time) AS s, count(verify_time) AS v,
                  count(trial_time) AS t, count(subscribe_time) AS p FROM ({FIRST_STEP_TIMES_SQL}) f)
SELECT CAST(l AS BIGINT) AS landing_users, CAST(s AS BIGINT) AS signup_users, {pct_sql('s', 'l')} AS landing_to_signup_pct,
       CAST(v AS BIGINT) AS verify_users, {pct_sql('v', 's')} AS signup_to_verify_pct,
       CAST(t AS BIGINT) AS trial_users, {pct_sql('t', 'v')} AS activation_rate_pct,
       CAST(p AS BIGINT) AS subscribed_users, {pct_sql('p', 't')} AS trial_to_subscribe_pct
FROM c
"""

FUNNEL_DROPOFF_SQL = f"""
SELECT CAST(sum(CASE WHEN landing_time IS NOT NULL AND signup_time IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS dropped_after_landing,
       CAST(sum(CASE WHEN signup_time IS NOT NULL AND verify_time IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS dropped_after_signup,
       CAST(sum(CASE WHEN verify_time IS NOT NULL AND trial_time IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS dropped_after_verify,
       CAST(sum(CASE WHEN trial_time IS NOT NULL AND subscribe_time IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS dropped_after_trial
FROM ({FIRST_STEP_TIMES_SQL}) f
"""

FUNNEL_DROPOFF_PCT_SQL = f"""
WITH f AS ({FIRST_STEP_TIMES_SQL}),
d AS (SELECT sum(CASE WHEN landing_time IS NOT NULL AND signup_time IS NULL THEN 1 ELSE 0 END) AS a, count(landing_time) AS an,
             sum(CASE WHEN signup_time IS NOT NULL AND verify_time IS NULL THEN 1 ELSE 0 END) AS b, count(signup_time) AS bn,
             sum(CASE WHEN verify_time IS NOT NULL AND trial_time IS NULL THEN 1 ELSE 0 END) AS c, count(verify_time) AS cn,
             sum(CASE WHEN trial_time IS NOT NULL AND subscribe_time IS NULL THEN 1 ELSE 0 END) AS e, count(trial_time) AS en
      FROM f)
SELECT {pct_sql('a', 'an')} AS dropped_after_landing_pct, {pct_sql('b', 'bn')} AS dropped_after_signup_pct,
       {pct_sql('c', 'cn')} AS dropped_after_verify_pct, {pct_sql('e', 'en')} AS dropped_after_trial_pct
FROM d
"""

STEP_DURATIONS_SQL = f"""
SELECT user_id,
  {micros_sql('landing_time', 'signup_time')} / 3600000000.0 AS hours_land_to_signup,
  {micros_sql('signup_time', 'verify_time')} / 3600000000.0 AS hours_signup_to_verify,
  {micros_sql('verify_time', 'trial_time')} / 3600000000.0 AS hours_verify_to_trial,
  {micros_sql('trial_time', 'subscribe_time')} / 3600000000.0 AS hours_trial_to_subscribe
FROM ({FIRST_STEP_TIMES_SQL}) f
"""

_SPANS_SQL = f"""
WITH f AS ({FIRST_STEP_TIMES_SQL}),
s AS (
  SELECT 'a' AS m, {micros_sql('landing_time', 'signup_time')} AS v FROM f
  UNION ALL SELECT 'b', {micros_sql('signup_time', 'verify_time')} FROM f
  UNION ALL SELECT 'c', {micros_sql('verify_time', 'trial_time')} FROM f
  UNION ALL SELECT 'd', {micros_sql('trial_time', 'subscribe_time')} FROM f
),
r AS (SELECT m, v, row_number() OVER (PARTITION BY m ORDER BY v) - 1 AS rk, count(*) OVER (PARTITION BY m) AS n
      FROM s WHERE v IS NOT NULL),
t AS (SELECT m, CASE WHEN max(n) % 2 = 1 THEN 2 * sum(v) ELSE sum(v) END AS tw
      FROM r WHERE rk = (n - 1) // 2 OR rk = n // 2 GROUP BY m)
"""

MEDIAN_STEP_HOURS_SQL = (
    _SPANS_SQL
    + f"""
SELECT max(CASE WHEN m = 'a' THEN {round_hours_twice_sql('tw')} END) AS med_land_to_signup_hrs,
       max(CASE WHEN m = 'b' THEN {round_hours_twice_sql('tw')} END) AS med_signup_to_verify_hrs,
       max(CASE WHEN m = 'c' THEN {round_hours_twice_sql('tw')} END) AS med_verify_to_trial_hrs,
       max(CASE WHEN m = 'd' THEN {round_hours_twice_sql('tw')} END) AS med_trial_to_subscribe_hrs
FROM (SELECT 1) one LEFT JOIN t ON true
"""
)


def _conversion_by_sql(segment: str, limit: str) -> str:
    return f"""
WITH j AS (SELECT d.{segment} AS seg, f.landing_time, f.subscribe_time
           FROM ({FIRST_STEP_TIMES_SQL}) f JOIN ({DIM_USERS_SQL}) d ON f.user_id = d.user_id),
g AS (SELECT seg, count(landing_time) AS l, count(subscribe_time) AS s FROM j GROUP BY seg)
SELECT seg AS {segment}, CAST(l AS BIGINT) AS landing_users, CAST(s AS BIGINT) AS subscribed_users,
       {pct_sql('s', 'l')} AS landing_to_subscribe_pct
FROM g ORDER BY landing_to_subscribe_pct DESC NULLS FIRST, seg ASC NULLS FIRST {limit}
"""


CONVERSION_BY_COUNTRY_SQL = _conversion_by_sql("country", "LIMIT 5")
CONVERSION_BY_DEVICE_SQL = _conversion_by_sql("device_type", "")

CONVERTED_WITHIN_WINDOW_SQL = f"""
WITH f AS ({FIRST_STEP_TIMES_SQL}), c AS ({CLEAN_EVENTS_SQL})
SELECT f.user_id, f.signup_time, min(c.event_ts_utc) AS first_subscribe_time
FROM f JOIN c ON c.user_id = f.user_id AND c.event_name = 'subscribe'
 AND c.event_ts_utc <= f.signup_time + INTERVAL 30 DAY
WHERE f.signup_time IS NOT NULL
GROUP BY f.user_id, f.signup_time
"""

COHORT_CONVERSION_SQL = f"""
WITH f AS ({FIRST_STEP_TIMES_SQL}),
w AS ({CONVERTED_WITHIN_WINDOW_SQL}),
g AS (SELECT CAST(date_trunc('month', f.signup_time) AS DATE) AS signup_month, count(*) AS n, count(w.user_id) AS k
      FROM f LEFT JOIN w ON f.user_id = w.user_id WHERE f.signup_time IS NOT NULL GROUP BY 1)
SELECT signup_month, CAST(n AS BIGINT) AS signed_users, CAST(k AS BIGINT) AS subscribed_within_30d,
       {pct_sql('k', 'n')} AS pct_subscribed_within_30d
FROM g ORDER BY signup_month DESC LIMIT 12
"""

ENGAGEMENT_GAP_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS users_with_no_early_engagement FROM c
WHERE event_name = 'signup' AND user_id NOT IN (SELECT user_id FROM c WHERE event_name = 'feature_use')
"""

KPI_SUMMARY_SQL = f"""
WITH f AS ({FIRST_STEP_TIMES_SQL}),
r AS (SELECT {micros_sql('signup_time', 'verify_time')} AS v,
             row_number() OVER (ORDER BY {micros_sql('signup_time', 'verify_time')}) - 1 AS rk,
             count(*) OVER () AS n
      FROM f WHERE signup_time IS NOT NULL AND verify_time IS NOT NULL),
t AS (SELECT CASE WHEN max(n) % 2 = 1 THEN 2 * sum(v) ELSE sum(v) END AS tw FROM r WHERE rk = (n - 1) // 2 OR rk = n // 2)
SELECT (SELECT {pct_sql('count(trial_time)', 'count(verify_time)')} FROM f) AS activation_rate_pct,
       (SELECT {round_hours_twice_sql('tw')} FROM t) AS verification_delay_hrs
"""

SIGNUP_TO_SUBSCRIBE_SQL = f"""
WITH c AS (SELECT count(signup_time) AS s, count(subscribe_time) AS p FROM ({FIRST_STEP_TIMES_SQL}) f)
SELECT CAST(s AS BIGINT) AS signup_users, CAST(p AS BIGINT) AS subscribed_users, {pct_sql('p', 's')} AS signup_to_subscribe_pct FROM c
"""


def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Strict in-order funnel counts and rates."""
    fact, vocab = inputs.fact(spark, root)
    return funnel.ordered_funnel(fact, vocab.steps)


def funnel_by_segment_month(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts by landing month, country and device."""
    return funnel.funnel_by_segment_month(inputs.fact(spark, root)[0])


def step_conversion_windows(spark: SparkSession, root: str) -> DataFrame:
    """Step-to-step conversion within 1, 7 and 30 days."""
    fact, vocab = inputs.fact(spark, root)
    return funnel.step_conversion_windows(funnel.first_step_times(fact, vocab.steps), steps=vocab.steps)


def time_to_convert_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Signup-to-subscribe hours in six buckets."""
    return funnel.time_to_convert_histogram(_fst(spark, root))


def cohort_funnel_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per signup month, later steps reached and cancellations."""
    fact, vocab = inputs.fact(spark, root)
    return funnel.cohort_funnel_matrix(fact, vocab.steps)


def approx_time_to_convert_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quantiles of signup-to-subscribe hours."""
    return funnel.approx_time_to_convert_quantiles(_fst(spark, root))


ORDERED_FUNNEL_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
t1 AS (SELECT user_id, min(event_ts_utc) AS t FROM c WHERE event_name = 'landing_page' GROUP BY user_id),
t2 AS (SELECT c.user_id, min(c.event_ts_utc) AS t FROM c JOIN t1 ON c.user_id = t1.user_id AND c.event_ts_utc >= t1.t WHERE c.event_name = 'signup' GROUP BY c.user_id),
t3 AS (SELECT c.user_id, min(c.event_ts_utc) AS t FROM c JOIN t2 ON c.user_id = t2.user_id AND c.event_ts_utc >= t2.t WHERE c.event_name = 'verify_email' GROUP BY c.user_id),
t4 AS (SELECT c.user_id, min(c.event_ts_utc) AS t FROM c JOIN t3 ON c.user_id = t3.user_id AND c.event_ts_utc >= t3.t WHERE c.event_name = 'start_trial' GROUP BY c.user_id),
t5 AS (SELECT c.user_id, min(c.event_ts_utc) AS t FROM c JOIN t4 ON c.user_id = t4.user_id AND c.event_ts_utc >= t4.t WHERE c.event_name = 'subscribe' GROUP BY c.user_id),
n AS (SELECT 1 AS step_number, 'landing_page' AS event_name, (SELECT count(*) FROM t1) AS users
      UNION ALL SELECT 2, 'signup', (SELECT count(*) FROM t2)
      UNION ALL SELECT 3, 'verify_email', (SELECT count(*) FROM t3)
      UNION ALL SELECT 4, 'start_trial', (SELECT count(*) FROM t4)
      UNION ALL SELECT 5, 'subscribe', (SELECT count(*) FROM t5))
SELECT CAST(step_number AS INTEGER) AS step_number, event_name, CAST(users AS BIGINT) AS users,
  {pct_sql('users', 'lag(users) OVER (ORDER BY step_number)')} AS pct_of_previous,
  {pct_sql('users', 'first_value(users) OVER (ORDER BY step_number)')} AS pct_of_first
FROM n
"""

FUNNEL_BY_SEGMENT_MONTH_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
f AS ({FIRST_STEP_TIMES_SQL}),
seg AS (SELECT user_id, country, device_type FROM c WHERE event_name = 'landing_page'
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts_utc, event_id, country NULLS FIRST, device_type NULLS FIRST) = 1),
g AS (SELECT CAST(date_trunc('month', f.landing_time) AS DATE) AS landing_month, seg.country, seg.device_type,
             count(*) AS l, count(f.signup_time) AS s, count(f.subscribe_time) AS p
      FROM f JOIN seg ON f.user_id = seg.user_id WHERE f.landing_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT landing_month, country, device_type, CAST(l AS BIGINT) AS landing_users, CAST(s AS BIGINT) AS signup_users,
       CAST(p AS BIGINT) AS subscribed_users, {pct_sql('p', 'l')} AS landing_to_subscribe_pct
FROM g
"""


def _window_rows_sql() -> str:
    parts = []
    pairs = [("landing_page", "signup", "landing_time", "signup_time"), ("signup", "verify_email", "signup_time", "verify_time"),
             ("verify_email", "start_trial", "verify_time", "trial_time"), ("start_trial", "subscribe", "trial_time", "subscribe_time")]
    for fs, ts, a, b in pairs:
        for wd in (1, 7, 30):
            parts.append(
                f"SELECT '{fs}' AS from_step, '{ts}' AS to_step, {wd} AS window_days, count({a}) AS base_users, "
                f"count_if({b} >= {a} AND {b} <= {a} + INTERVAL {wd} DAY) AS converted_users FROM f"
            )
    return " UNION ALL ".join(parts)


STEP_CONVERSION_WINDOWS_SQL = f"""
WITH f AS ({FIRST_STEP_TIMES_SQL}), r AS ({_window_rows_sql()})
SELECT from_step, to_step, CAST(window_days AS INTEGER) AS window_days, CAST(base_users AS BIGINT) AS base_users,
       CAST(converted_users AS BIGINT) AS converted_users, {pct_sql('converted_users', 'base_users')} AS conversion_pct
FROM r
"""

TIME_TO_CONVERT_HISTOGRAM_SQL = f"""
WITH f AS ({FIRST_STEP_TIMES_SQL}),
d AS (SELECT {micros_sql('signup_time', 'subscribe_time')} / 3600000000.0 AS h FROM f WHERE signup_time IS NOT NULL AND subscribe_time IS NOT NULL),
b AS (SELECT * FROM (VALUES ('negative', 1), ('under_1h', 2), ('1h_to_1d', 3), ('1d_to_7d', 4), ('7d_to_30d', 5), ('over_30d', 6)) v(bucket, bucket_order)),
k AS (SELECT CASE WHEN h < 0 THEN 'negative' WHEN h < 1 THEN 'under_1h' WHEN h < 24 THEN '1h_to_1d' WHEN h < 168 THEN '1d_to_7d'
                  WHEN h < 720 THEN '7d_to_30d' ELSE 'over_30d' END AS bucket FROM d),
g AS (SELECT b.bucket, b.bucket_order, count(k.bucket) AS n, (SELECT count(*) FROM d) AS a FROM b LEFT JOIN k ON k.bucket = b.bucket GROUP BY 1, 2)
SELECT bucket, CAST(bucket_order AS INTEGER) AS bucket_order, CAST(n AS BIGINT) AS users, {pct_sql('n', 'a')} AS pct_of_users FROM g
"""

COHORT_FUNNEL_MATRIX_SQL = f"""
WITH f AS ({FIRST_STEP_TIMES_SQL}), c AS ({CLEAN_EVENTS_SQL}),
g AS (SELECT CAST(date_trunc('month', signup_time) AS DATE) AS signup_month, count(*) AS n, count(verify_time) AS v,
             count(trial_time) AS t, count(subscribe_time) AS s,
             count_if(user_id IN (SELECT user_id FROM c WHERE event_name = 'cancel')) AS x
      FROM f WHERE signup_time IS NOT NULL GROUP BY 1)
SELECT signup_month, CAST(n AS BIGINT) AS signed_users, CAST(v AS BIGINT) AS verified_users, CAST(t AS BIGINT) AS trial_users,
       CAST(s AS BIGINT) AS subscribed_users, CAST(x AS BIGINT) AS cancelled_users, {pct_sql('s', 'n')} AS subscribe_pct
FROM g
"""

"""Revenue and subscription reports over the payments and events of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.operators import churn, modeling, payments, retention, revenue
from cohortkit.plans import inputs
from cohortkit.plans.payments import SETTLED_PAYMENTS_SQL, settled_payments
from cohortkit.plans.retention import SIGNUP_COHORT_SQL
from cohortkit.plans.sql_common import CLEAN_EVENTS_SQL
from cohortkit.sources import tables, warehouse
from cohortkit.sources.release import Release


def monthly_recurring_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Recurring revenue per month, and what was won, raised, lowered and lost."""
    return revenue.monthly_recurring_revenue(settled_payments(spark, root))


def cohort_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per signed-up user to date, by signup month and months since."""
    return revenue.cohort_lifetime_value(settled_payments(spark, root), retention.signup_cohort(inputs.fact(spark, root)[0]))


def subscription_payment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per user, days subscribed but not paid for and days paid for but not subscribed."""
    return revenue.subscription_payment_audit(inputs.fact(spark, root)[0], settled_payments(spark, root))


def subscription_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of subscriptions that outlast each number of days, running ones taken into account."""
    fact = inputs.fact(spark, root)[0].where(F.to_date("event_ts_utc") <= F.lit(config.CHURN_AS_OF))
    return revenue.subscription_survival_curve(churn.subscription_spans(fact))


REVENUE_TABLES = ("settled_payments", "rejected_payments", "monthly_recurring_revenue", "cohort_lifetime_value")


def revenue_reports(spark: SparkSession, notices: DataFrame, cohort: DataFrame, root: str) -> Release:
    """Settle payment notices, set unusable ones aside, and compute the revenue reports from what was settled.

    The four tables under ``root`` are replaced together. Until then, and if the job
    stops on the way, readers find those of the run before.
    """
    release = Release(spark, root)
    settled = release.replace("settled_payments", payments.settled_payments(notices))
    release.replace("rejected_payments", payments.rejected_payments(notices))
    release.replace("monthly_recurring_revenue", revenue.monthly_recurring_revenue(settled))
    release.replace("cohort_lifetime_value", revenue.cohort_lifetime_value(settled, cohort))
    release.publish()
    return release


def revenue_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Save the revenue tables of a data folder under the shared folder; returns their row counts."""
    cohort = retention.signup_cohort(inputs.fact(spark, root)[0])
    release = revenue_reports(spark, tables.read_table(spark, root, "subscription_payments"), cohort, warehouse.job_folder(spark, "revenue_report_job", root))
    return modeling.table_row_counts({name: release.read(name) for name in REVENUE_TABLES})


MONTHLY_RECURRING_REVENUE_SQL = f"""
WITH p AS ({SETTLED_PAYMENTS_SQL}),
months AS (SELECT CAST(unnest(generate_series(min(date_trunc('month', charged_at)), max(date_trunc('month', charged_at)), INTERVAL 1 MONTH)) AS DATE) AS month FROM p),
paid AS (SELECT user_id, CAST(date_trunc('month', charged_at) + to_months(CAST(k AS INT)) AS DATE) AS month, sum(amount_cents // period_months) AS cents
         FROM p, generate_series(0, 11) g(k) WHERE k < period_months GROUP BY ALL HAVING sum(amount_cents // period_months) > 0),
pairs AS (SELECT coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month, coalesce(a.cents, 0) AS now, coalesce(b.cents, 0) AS before
          FROM paid a FULL JOIN paid b ON a.user_id = b.user_id AND a.month = b.month + INTERVAL 1 MONTH)
SELECT m.month, CAST(count(*) FILTER (WHERE now > 0) AS BIGINT) AS subscribers, CAST(coalesce(sum(now), 0) AS BIGINT) AS mrr_cents,
       CAST(coalesce(sum(now) FILTER (WHERE before = 0), 0) AS BIGINT) AS new_cents,
       CAST(coalesce(sum(now - before) FILTER (WHERE before > 0 AND now > before), 0) AS BIGINT) AS expansion_cents,
       CAST(coalesce(sum(before - now) FILTER (WHERE now > 0 AND now < before), 0) AS BIGINT) AS contraction_cents,
       CAST(coalesce(sum(before) FILTER (WHERE now = 0), 0) AS BIGINT) AS churned_cents
FROM months m LEFT JOIN pairs ON pairs.month = m.month GROUP BY m.month
"""

COHORT_LIFETIME_VALUE_SQL = f"""
WITH p AS ({SETTLED_PAYMENTS_SQL}),
c AS (SELECT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month FROM ({SIGNUP_COHORT_SQL}) s),
sizes AS (SELECT signup_month, count(*) AS cohort_users FROM c GROUP BY ALL),
g AS (SELECT signup_month, cohort_users, unnest(range(0, date_diff('month', signup_month, (SELECT max(charged_at) FROM p)) + 1)) AS month_number FROM sizes),
r AS (SELECT signup_month, date_diff('month', signup_month, charged_at) AS n, p.user_id, amount_cents FROM p JOIN c USING (user_id))
SELECT g.signup_month, CAST(g.month_number AS INT) AS month_number, g.cohort_users, count(DISTINCT r.user_id) AS paying_users,
       CAST(coalesce(sum(r.amount_cents), 0) AS BIGINT) AS revenue_cents, coalesce(sum(r.amount_cents), 0) / g.cohort_users AS value_per_user_cents
FROM g LEFT JOIN r ON r.signup_month = g.signup_month AND r.n <= g.month_number GROUP BY g.signup_month, g.month_number, g.cohort_users
"""

SUBSCRIPTION_PAYMENT_AUDIT_SQL = f"""
WITH p AS ({SETTLED_PAYMENTS_SQL}), e AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) c WHERE event_name IN ('subscribe', 'cancel')),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-11-30', INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT user_id, day FROM e JOIN days ON CAST(event_ts_utc AS DATE) <= day
      GROUP BY ALL HAVING arg_max(event_name, (event_ts_utc, event_name = 'cancel')) = 'subscribe'),
c AS (SELECT DISTINCT user_id, day FROM p JOIN days ON day >= CAST(charged_at AS DATE) AND day < CAST(charged_at AS DATE) + to_months(period_months))
SELECT coalesce(s.user_id, c.user_id) AS user_id, count(s.user_id) AS subscribed_days, count(c.user_id) AS paid_days,
       count(*) FILTER (WHERE c.user_id IS NULL) AS unpaid_days, count(*) FILTER (WHERE s.user_id IS NULL) AS unsubscribed_paid_days
FROM s FULL JOIN c ON s.user_id = c.user_id AND s.day = c.day GROUP BY 1
"""

REJECTED_PAYMENTS_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM subscription_payments) n
WHERE payment_id NOT IN (SELECT payment_id FROM ({SETTLED_PAYMENTS_SQL}) s)
QUALIFY received_at = max(received_at) OVER (PARTITION BY payment_id) AND lower(trim(status, ' ')) = 'paid'
"""

REVENUE_REPORT_JOB_SQL = f"""
SELECT 'settled_payments' AS table_name, count(*) AS row_count FROM ({SETTLED_PAYMENTS_SQL}) t
UNION ALL SELECT 'rejected_payments', count(*) FROM ({REJECTED_PAYMENTS_SQL}) t
UNION ALL SELECT 'monthly_recurring_revenue', count(*) FROM ({MONTHLY_RECURRING_REVENUE_SQL}) t
UNION ALL SELECT 'cohort_lifetime_value', count(*) FROM ({COHORT_LIFETIME_VALUE_SQL}) t
"""

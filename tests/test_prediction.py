"""Learned scores judged on held-out labels, and the forecast's shape and bounds.

Labels are computed here in DuckDB from the raw log, independently of the
library; the scores must rank them with the stated area under the ROC curve.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from cohortkit.operators.prediction import first_hour_features
from cohortkit.plans import prediction
from cohortkit.plans.sql_common import CLEAN_EVENTS_SQL, FIRST_STEP_TIMES_SQL
from tests.compare import duck

ENGAGED = "event_name IN ('login', 'feature_use', 'start_trial', 'subscribe')"

CHURN_LABELS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT user_id,
       CASE WHEN count_if({ENGAGED} AND CAST(event_ts_utc AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2024-11-30') = 0
            THEN 1 ELSE 0 END AS label
FROM c GROUP BY user_id
HAVING count_if({ENGAGED} AND CAST(event_ts_utc AS DATE) <= DATE '2024-09-30') > 0
"""

PROPENSITY_LABELS_SQL = f"""
WITH f AS ({FIRST_STEP_TIMES_SQL}),
p AS (
  SELECT user_id, signup_time FROM f
  WHERE CAST(signup_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
    AND (subscribe_time IS NULL OR subscribe_time > signup_time + INTERVAL 1 HOUR)
),
c AS ({CLEAN_EVENTS_SQL})
SELECT p.user_id,
       CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.user_id = p.user_id AND c.event_name = 'subscribe'
                         AND c.event_ts_utc > p.signup_time + INTERVAL 1 HOUR
                         AND c.event_ts_utc <= p.signup_time + INTERVAL 30 DAY) THEN 1 ELSE 0 END AS label
FROM p
"""


def auc(scores: pd.Series, labels: pd.Series) -> float:
    """Area under the ROC curve by the rank-sum formula (ties share ranks)."""
    ranks = scores.rank(method="average")
    pos = labels == 1
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    return float((ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))


def _judge(spark_df, labels: pd.DataFrame, score: str) -> float:
    got = spark_df.toPandas()
    assert got["user_id"].is_unique
    assert set(got["user_id"]) == set(labels["user_id"])
    assert got[score].between(0.0, 1.0).all()
    merged = labels.merge(got, on="user_id")
    return auc(merged[score], merged["label"])


@pytest.mark.parametrize("which", ["sf001"])
def test_churn_risk_scores_rank_held_out_labels(spark, request, which):
    root = request.getfixturevalue(which)
    assert _judge(prediction.churn_risk_scores(spark, root), duck(root, CHURN_LABELS_SQL), "churn_score") >= 0.80


@pytest.mark.parametrize("which", ["sf001"])
def test_subscribe_propensity_scores_rank_held_out_labels(spark, request, which):
    root = request.getfixturevalue(which)
    assert _judge(prediction.subscribe_propensity_scores(spark, root), duck(root, PROPENSITY_LABELS_SQL), "subscribe_score") >= 0.65


def test_scores_cover_every_population_user_on_odd_rows(spark, odd_dir):
    labels = duck(odd_dir, CHURN_LABELS_SQL)
    got = prediction.churn_risk_scores(spark, odd_dir).toPandas()
    assert got["user_id"].is_unique and set(got["user_id"]) == set(labels["user_id"])


def test_forecast_follows_the_last_received_date(spark, sf001):
    got = prediction.active_users_forecast(spark, sf001).toPandas()
    last = duck(sf001, "SELECT CAST(max(received_at) AS DATE) AS d FROM event_log")["d"][0]
    last = pd.Timestamp(last).date()
    assert list(got["days_ahead"]) == list(range(1, 29))
    assert [pd.Timestamp(d).date() for d in got["forecast_date"]] == [last + dt.timedelta(days=k) for k in range(1, 29)]
    assert (got["dau_low"] <= got["dau_forecast"]).all() and (got["dau_forecast"] <= got["dau_high"]).all()
    assert (got["dau_low"] >= 0).all()


def test_propensity_scores_without_later_signups_fall_back_to_first_hour_progress(spark):
    # Made-up rows: two signups inside the scored range and no later cohort to learn from.
    from cohortkit.operators import funnel, prediction as ops

    t = dt.datetime
    rows = [
        (1, 10, "landing_page", t(2024, 3, 1, 9, 0), "web", "US", None),
        (2, 10, "signup", t(2024, 3, 1, 9, 5), "web", "US", None),
        (3, 10, "verify_email", t(2024, 3, 1, 9, 20), "web", "US", None),
        (4, 11, "signup", t(2024, 3, 2, 9, 5), "android", "DE", None),
        (5, 11, "subscribe", t(2024, 3, 9, 9, 5), "android", "DE", "pro"),
    ]
    fact = spark.createDataFrame(rows, "event_id bigint, user_id bigint, event_name string, event_ts_utc timestamp_ntz, "
                                 "device_type string, country string, plan_type string")
    log = spark.createDataFrame([(t(2024, 3, 10),)], "received_at timestamp_ntz")
    got = {r.user_id: r.subscribe_score for r in ops.subscribe_propensity_scores(fact, funnel.first_step_times(fact), log).collect()}
    assert got == {10: 0.5, 11: 0.0}


def _spark_dayofweek(d: dt.date) -> int:
    return (d.weekday() + 1) % 7 + 1  # 1 = Sunday ... 7 = Saturday


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_forecast_equals_least_squares_on_the_same_series(spark, request, which):
    import numpy as np

    root = request.getfixturevalue(which)
    first, last = (pd.Timestamp(duck(root, f"SELECT CAST({f}(received_at) AS DATE) AS d FROM event_log")["d"][0]).date() for f in ("min", "max"))
    sql = f"""
    WITH c AS ({CLEAN_EVENTS_SQL})
    SELECT CAST(event_ts_utc AS DATE) AS d, count(DISTINCT user_id) AS dau FROM c
    WHERE {ENGAGED} GROUP BY 1
    """
    counts = {pd.Timestamp(r.d).date(): int(r.dau) for r in duck(root, sql).itertuples()}
    days = [last - dt.timedelta(days=k) for k in range((last - first).days, -1, -1)]

    def row(d):
        t = float((d - last).days)
        return [1.0, t] + [1.0 if _spark_dayofweek(d) == k else 0.0 for k in range(2, 8)]

    x = np.array([row(d) for d in days])
    y = np.log1p(np.array([counts.get(d, 0) for d in days], dtype=float))
    root_weight = np.sqrt(2.0 ** (x[:, 1] / 28))
    beta = np.linalg.lstsq(x * root_weight[:, None], y * root_weight, rcond=None)[0]
    future = [last + dt.timedelta(days=k) for k in range(1, 29)]
    expected = np.maximum(np.expm1(np.array([row(d) for d in future]) @ beta), 0.0)
    got = prediction.active_users_forecast(spark, root).toPandas().sort_values("days_ahead")
    assert np.allclose(got["dau_forecast"].to_numpy(), expected, rtol=1e-6, atol=1e-6)


def test_device_of_equal_times_is_that_of_the_latest_event_id(spark):
    """Made-up user whose two events after signup have one time."""
    at = dt.datetime(2024, 3, 1, 10)
    events = [(5, 1, "signup", at, "web"), (9, 1, "login", at, "ios"), (7, 1, "login", at, "android")]
    signups = spark.createDataFrame([(1, at, None)], "user_id bigint, signup_time timestamp_ntz, landing_time timestamp_ntz")
    schema = "event_id bigint, user_id bigint, event_name string, event_ts_utc timestamp_ntz, device_type string"
    for rows in (events, events[::-1]):
        (found,) = first_hour_features(spark.createDataFrame(rows, schema), signups).collect()
        assert (found.device_web, found.device_android, found.device_ios) == (0, 0, 1)

"""Learned scores and a forecast: churn risk, subscribe propensity and daily active users.

Features are per-user aggregations of the event fact, computed with the same
partial (map-side) aggregations as the reports, so a very active account
costs one partial row per task, not one task. Models are Spark MLlib
estimators, which train by distributed aggregation over the feature rows;
nothing is gathered on the driver but the fitted coefficients.

Every model here is trained only on rows that precede the rows it scores, or
on users outside the scored population, so a score never sees its own label.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.functions import MICROS_PER_HOUR, micros_between
from cohortkit.operators.ordered import hour_chunk

# Churn risk: score on 2024-10-01 whether an engaged user stays idle for the
# following two months (61 days, October and November).
CHURN_SCORE_DATE = dt.date(2024, 10, 1)
CHURN_HORIZON_DAYS = 61

# Subscribe propensity: signups of 2024-01-01 to 2024-09-30, scored from their
# first hour, for a subscribe within thirty days.
PROPENSITY_FROM = dt.date(2024, 1, 1)
PROPENSITY_TO = dt.date(2024, 9, 30)
PROPENSITY_OBSERVE_HOURS = 1
PROPENSITY_WINDOW_DAYS = 30

# Forecast: the next four weeks; a date counts half as much as one four weeks later.
FORECAST_HALF_LIFE_DAYS = 28
FORECAST_HORIZON_DAYS = 28


def _day(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def _fit_classifier(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel | None:
    """A fitted model, or None if ``train`` does not hold both labels.

    The training rows are kept while they are counted and fitted, so the log is read for them once.
    """
    train = train.select(*features, label).persist()
    try:
        labels = train.agg(F.min(label).alias("low"), F.max(label).alias("high")).first()
        return None if labels["low"] == labels["high"] else _classifier(features, label).fit(train)
    finally:
        train.unpersist()


def _classifier(features: Sequence[str], label: str) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=100, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, scaler, model])


def _positive_probability() -> Column:
    return vector_to_array("probability").getItem(1)


# Churn risk ------------------------------------------------------------------------------------

CHURN_FEATURES = (
    "days_since_last_engaged",
    "tenure_days",
    "engaged_days",
    "engaged_days_last_14",
    "engaged_days_last_30",
    "engaged_days_last_60",
    "log_events",
    "log_events_last_30",
    "feature_uses_last_30",
    "logins_last_30",
    "has_subscribed",
    "has_cancelled",
    "active_span_days",
)


def churn_features(fact: DataFrame, cutoff: dt.date, engaged: Sequence[str] = config.ENGAGEMENT_EVENTS) -> DataFrame:
    """Per user engaged before ``cutoff``: activity features from rows strictly before it.

    One aggregation per (user, date) and one per user; both combine partially
    before their shuffle.
    """
    c = _day(cutoff)
    rows = fact.where(F.col("event_ts_utc") < F.lit(cutoff).cast("timestamp_ntz")).select(
        "user_id", F.to_date("event_ts_utc").alias("d"), "event_name"
    )
    is_engaged = F.col("event_name").isin(list(engaged))
    days = rows.groupBy("user_id", "d").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(is_engaged.cast("int")).alias("engaged"),
        F.sum((F.col("event_name") == "feature_use").cast("int")).alias("feature_uses"),
        F.sum((F.col("event_name") == "login").cast("int")).alias("logins"),
        F.max((F.col("event_name") == "subscribe").cast("int")).alias("subscribed"),
        F.max((F.col("event_name") == "cancel").cast("int")).alias("cancelled"),
    )
    age = F.datediff(c, F.col("d"))
    eng = F.col("engaged") == 1
    per_user = days.groupBy("user_id").agg(
        F.max(F.when(eng, F.col("d"))).alias("last_engaged"),
        F.min(F.when(eng, F.col("d"))).alias("first_engaged"),
        F.min("d").alias("first_seen"),
        F.sum(F.col("engaged")).alias("engaged_days"),
        F.sum(F.when(eng & (age <= 14), 1).otherwise(0)).alias("engaged_days_last_14"),
        F.sum(F.when(eng & (age <= 30), 1).otherwise(0)).alias("engaged_days_last_30"),
        F.sum(F.when(eng & (age <= 60), 1).otherwise(0)).alias("engaged_days_last_60"),
        F.sum("events").alias("events"),
        F.sum(F.when(age <= 30, F.col("events")).otherwise(0)).alias("events_last_30"),
        F.sum(F.when(age <= 30, F.col("feature_uses")).otherwise(0)).alias("feature_uses_last_30"),
        F.sum(F.when(age <= 30, F.col("logins")).otherwise(0)).alias("logins_last_30"),
        F.max("subscribed").alias("has_subscribed"),
        F.max("cancelled").alias("has_cancelled"),
    )
    return per_user.where(F.col("last_engaged").isNotNull()).select(
        "user_id",
        F.datediff(c, "last_engaged").cast("double").alias("days_since_last_engaged"),
        F.datediff(c, "first_seen").cast("double").alias("tenure_days"),
        F.col("engaged_days").cast("double").alias("engaged_days"),
        F.col("engaged_days_last_14").cast("double").alias("engaged_days_last_14"),
        F.col("engaged_days_last_30").cast("double").alias("engaged_days_last_30"),
        F.col("engaged_days_last_60").cast("double").alias("engaged_days_last_60"),
        F.log1p("events").alias("log_events"),
        F.log1p("events_last_30").alias("log_events_last_30"),
        F.col("feature_uses_last_30").cast("double").alias("feature_uses_last_30"),
        F.col("logins_last_30").cast("double").alias("logins_last_30"),
        F.col("has_subscribed").cast("double").alias("has_subscribed"),
        F.col("has_cancelled").cast("double").alias("has_cancelled"),
        F.datediff("last_engaged", "first_engaged").cast("double").alias("active_span_days"),
    ).fillna(0.0, subset=list(CHURN_FEATURES))


def idle_label(fact: DataFrame, start: dt.date, days: int, engaged: Sequence[str] = config.ENGAGEMENT_EVENTS) -> DataFrame:
    """Users with an engagement row dated in ``[start, start + days)``: ``returned`` = 1."""
    d = F.to_date("event_ts_utc")
    return (
        fact.where(F.col("event_name").isin(list(engaged)) & (d >= _day(start)) & (d < F.date_add(_day(start), days)))
        .select("user_id")
        .distinct()
        .withColumn("returned", F.lit(1))
    )


def churn_risk_scores(
    fact: DataFrame,
    score_date: dt.date = CHURN_SCORE_DATE,
    horizon_days: int = CHURN_HORIZON_DAYS,
    engaged: Sequence[str] = config.ENGAGEMENT_EVENTS,
) -> DataFrame:
    """Risk that each user engaged before ``score_date`` stays idle for ``horizon_days`` after it.

    The model is trained one horizon earlier: features before
    ``score_date - horizon_days`` and the idle label over the horizon that
    ends at ``score_date``. Training and scoring therefore read only rows
    dated before ``score_date``.
    """
    train_date = score_date - dt.timedelta(days=horizon_days)
    train = (
        churn_features(fact, train_date, engaged)
        .join(idle_label(fact, train_date, horizon_days, engaged), "user_id", "left")
        .select("*", F.when(F.col("returned").isNull(), 1.0).otherwise(0.0).alias("label"))
    )
    features = churn_features(fact, score_date, engaged)
    model = _fit_classifier(train, CHURN_FEATURES, "label")
    if model is None:
        # Nothing to learn from: rank by idle time, capped at the horizon.
        idle = F.least(F.col("days_since_last_engaged") / F.lit(float(horizon_days)), F.lit(1.0))
        return features.select("user_id", idle.alias("churn_score"))
    scored = model.transform(features)
    return scored.select("user_id", _positive_probability().alias("churn_score"))


# Subscribe propensity --------------------------------------------------------------------------

PROPENSITY_FEATURES = (
    "events_first_hour",
    "verified_first_hour",
    "trial_first_hour",
    "feature_uses_first_hour",
    "logins_first_hour",
    "landed_before_signup",
    "log_hours_landing_to_signup",
    "minutes_to_verify",
    "minutes_to_trial",
    "signup_hour_of_day",
    "signup_day_of_week",
    "device_web",
    "device_android",
    "device_ios",
)


def first_hour_features(
    fact: DataFrame, signups: DataFrame, observe_hours: int = PROPENSITY_OBSERVE_HOURS
) -> DataFrame:
    """Per signed-up user, features of their rows from ``signup_time`` to ``signup_time + observe_hours``.

    ``signups`` holds ``user_id``, ``signup_time`` and ``landing_time``. The
    join is on user and hour, so a very active user's other rows stay where
    they are.
    """
    limit = F.col("signup_time") + F.make_dt_interval(F.lit(0), F.lit(observe_hours))
    observed = signups.select("user_id", "signup_time", "landing_time", F.explode(F.sequence(hour_chunk("signup_time"), hour_chunk(limit))).alias("_hour"))
    rows = fact.select("user_id", "event_id", "event_name", "event_ts_utc", "device_type", hour_chunk("event_ts_utc").alias("_hour"))
    rows = rows.join(observed, ["user_id", "_hour"]).where(F.col("event_ts_utc").between(F.col("signup_time"), limit))
    minutes_after = micros_between("signup_time", "event_ts_utc") / F.lit(60_000_000.0)
    agg = rows.groupBy("user_id", "signup_time", "landing_time").agg(
        F.count(F.lit(1)).alias("events_first_hour"),
        F.max((F.col("event_name") == "verify_email").cast("int")).alias("verified_first_hour"),
        F.max((F.col("event_name") == "start_trial").cast("int")).alias("trial_first_hour"),
        F.sum((F.col("event_name") == "feature_use").cast("int")).alias("feature_uses_first_hour"),
        F.sum((F.col("event_name") == "login").cast("int")).alias("logins_first_hour"),
        F.min(F.when(F.col("event_name") == "verify_email", minutes_after)).alias("minutes_to_verify"),
        F.min(F.when(F.col("event_name") == "start_trial", minutes_after)).alias("minutes_to_trial"),
        F.max(F.struct("event_ts_utc", "event_id", "device_type"))["device_type"].alias("device"),
    )
    landed = F.col("landing_time").isNotNull() & (F.col("landing_time") <= F.col("signup_time"))
    unseen = float(observe_hours * 60 * 2)
    return agg.select(
        "user_id",
        F.col("events_first_hour").cast("double").alias("events_first_hour"),
        F.col("verified_first_hour").cast("double").alias("verified_first_hour"),
        F.col("trial_first_hour").cast("double").alias("trial_first_hour"),
        F.col("feature_uses_first_hour").cast("double").alias("feature_uses_first_hour"),
        F.col("logins_first_hour").cast("double").alias("logins_first_hour"),
        landed.cast("double").alias("landed_before_signup"),
        F.when(landed, F.log1p(micros_between("landing_time", "signup_time") / F.lit(float(MICROS_PER_HOUR))))
        .otherwise(0.0)
        .alias("log_hours_landing_to_signup"),
        F.coalesce(F.col("minutes_to_verify"), F.lit(unseen)).alias("minutes_to_verify"),
        F.coalesce(F.col("minutes_to_trial"), F.lit(unseen)).alias("minutes_to_trial"),
        F.hour("signup_time").cast("double").alias("signup_hour_of_day"),
        F.dayofweek("signup_time").cast("double").alias("signup_day_of_week"),
        (F.col("device") == "web").cast("double").alias("device_web"),
        (F.col("device") == "android").cast("double").alias("device_android"),
        (F.col("device") == "ios").cast("double").alias("device_ios"),
    ).fillna(0.0, subset=list(PROPENSITY_FEATURES))


def _subscribed_within(signups: DataFrame, window_days: int) -> DataFrame:
    """``label`` = 1 for signups whose first subscribe, which lies after the observed hours, is within ``window_days``."""
    end = F.col("signup_time") + F.make_dt_interval(F.lit(window_days))
    return signups.select("user_id", F.when(F.col("subscribe_time") <= end, 1.0).otherwise(0.0).alias("label"))


def propensity_signups(
    fst: DataFrame, first_from: dt.date, first_to: dt.date, observe_hours: int = PROPENSITY_OBSERVE_HOURS
) -> DataFrame:
    """Signups dated ``first_from`` to ``first_to`` with no subscribe by the end of the observed hour."""
    limit = F.col("signup_time") + F.make_dt_interval(F.lit(0), F.lit(observe_hours))
    d = F.to_date("signup_time")
    return fst.where(
        F.col("signup_time").isNotNull()
        & (d >= _day(first_from))
        & (d <= _day(first_to))
        & (F.col("subscribe_time").isNull() | (F.col("subscribe_time") > limit))
    ).select("user_id", "signup_time", "landing_time", "subscribe_time")


def subscribe_propensity_scores(
    fact: DataFrame,
    fst: DataFrame,
    log: DataFrame,
    first_from: dt.date = PROPENSITY_FROM,
    first_to: dt.date = PROPENSITY_TO,
    observe_hours: int = PROPENSITY_OBSERVE_HOURS,
    window_days: int = PROPENSITY_WINDOW_DAYS,
) -> DataFrame:
    """Likelihood that each signup of ``first_from``..``first_to`` subscribes within ``window_days``.

    Scores use only each user's first ``observe_hours`` after signup. The
    model learns from the later signups outside the scored range whose whole
    window closes before the last receipt time of ``log``, so it never sees
    a scored user's label.
    """
    scored_users = propensity_signups(fst, first_from, first_to, observe_hours)
    # One scalar: the last receipt time of the log, which bounds the observed windows.
    last_received = log.agg(F.max("received_at")).first()[0]
    later = propensity_signups(fst, first_to + dt.timedelta(days=1), dt.date(9999, 12, 31), observe_hours).where(
        F.col("signup_time") + F.make_dt_interval(F.lit(window_days)) <= F.lit(last_received).cast("timestamp_ntz")
    )
    train = first_hour_features(fact, later, observe_hours).join(_subscribed_within(later, window_days), "user_id")
    features = first_hour_features(fact, scored_users, observe_hours)
    model = _fit_classifier(train, PROPENSITY_FEATURES, "label")
    if model is None:
        return features.select("user_id", first_hour_progress().alias("subscribe_score"))
    scored = model.transform(features)
    return scored.select("user_id", _positive_probability().alias("subscribe_score"))


def first_hour_progress() -> Column:
    """A score in [0, 1] without training: how far the first hour went down the funnel.

    Used when the log holds no later signups of both outcomes to learn from.
    """
    uses = F.least(F.col("feature_uses_first_hour"), F.lit(3.0)) / F.lit(3.0)
    return (F.col("verified_first_hour") + F.col("trial_first_hour") + uses + F.col("landed_before_signup")) / F.lit(4.0)


# Daily active users forecast ------------------------------------------------------------------


def active_users_forecast(
    activity: DataFrame,
    log: DataFrame,
    horizon_days: int = FORECAST_HORIZON_DAYS,
) -> DataFrame:
    """Daily active users forecast for ``horizon_days`` after the last observed date.

    The last observed date is the last date on which rows were received
    (event dates after it are clock errors). Over all dates
    from the first to the last receipt the model fits log(1 + dau) to a linear
    trend and a day-of-week effect, recent dates weighing more; days with no
    active user count as zero. Output:
    ``forecast_date``, ``days_ahead``, ``dau_forecast`` and an 80% band from
    the residual spread.
    """
    last = log.agg(F.to_date(F.min("received_at")).alias("first_date"), F.to_date(F.max("received_at")).alias("last_date"))
    counts = activity.groupBy("activity_date").agg(F.count(F.lit(1)).alias("dau"))
    days = last.select(
        F.explode(F.sequence("first_date", "last_date")).alias("d"), "last_date"
    )
    series = days.join(counts, days["d"] == counts["activity_date"], "left").select(
        "d", F.datediff("d", "last_date").cast("double").alias("t"), F.log1p(F.coalesce("dau", F.lit(0))).alias("y")
    )
    dow = [(F.dayofweek("d") == k).cast("double").alias(f"dow_{k}") for k in range(2, 8)]
    feature_cols = ["t"] + [f"dow_{k}" for k in range(2, 8)]
    weight = F.pow(F.lit(2.0), F.col("t") / F.lit(float(FORECAST_HALF_LIFE_DAYS))).alias("weight")
    train = series.select("d", "t", "y", weight, *dow)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_features")
    model = LinearRegression(featuresCol="_features", labelCol="y", weightCol="weight", regParam=0.0, solver="normal").fit(assembler.transform(train))
    spread = model.summary.rootMeanSquaredError
    future = last.select(
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days))).alias("d"), "last_date"
    ).select("d", F.datediff("d", "last_date").cast("double").alias("t"), *dow)
    pred = model.transform(assembler.transform(future))
    z = 1.2816  # two-sided 80% normal quantile
    return pred.select(
        F.col("d").alias("forecast_date"),
        F.col("t").cast("int").alias("days_ahead"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("dau_forecast"),
        F.greatest(F.expm1(F.col("prediction") - F.lit(z * spread)), F.lit(0.0)).alias("dau_low"),
        F.greatest(F.expm1(F.col("prediction") + F.lit(z * spread)), F.lit(0.0)).alias("dau_high"),
    )

"""Churn-risk and subscribe-propensity scores and the active-users forecast over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import funnel, prediction, retention
from cohortkit.plans import inputs
from cohortkit.sources import tables


def churn_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Risk of each recently engaged user going idle over the next two months."""
    fact, vocab = inputs.fact(spark, root)
    return prediction.churn_risk_scores(fact, engaged=vocab.engaged)


def subscribe_propensity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of each new signup subscribing within thirty days, from their first hour."""
    fact, vocab = inputs.fact(spark, root)
    fst = funnel.first_step_times(fact, vocab.steps)
    return prediction.subscribe_propensity_scores(fact, fst, tables.event_log(spark, root))


def active_users_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users forecast for four weeks after the last observed date."""
    fact, vocab = inputs.fact(spark, root)
    return prediction.active_users_forecast(retention.daily_activity(fact, vocab.engaged), tables.event_log(spark, root))

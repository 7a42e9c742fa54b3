"""Inactivity churn, reactivation, cancellation and lifecycle stages.

Churn here means inactivity, not cancellation: a user is churned when their
last engagement date is on or before ``as_of - idle_days`` (inclusive, on
dates). Users with no engagement event are in neither count. Events after
``as_of`` are not filtered unless a report says so (``point_in_time_churn``
and ``lifecycle_stage_snapshot`` do).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.functions import micros_between, pct
from cohortkit.functions.metrics import MICROS_PER_DAY
from cohortkit.operators.ordered import hour_chunk

AS_OF = config.CHURN_AS_OF
IDLE = config.CHURN_IDLE_DAYS


def cutoff(as_of: dt.date, idle_days: int) -> Column:
    return F.date_sub(F.lit(as_of), idle_days)


def user_last_activity(fact: DataFrame, engaged: Sequence[str] = config.ENGAGEMENT_EVENTS) -> DataFrame:
    """Each engaged user's last active date (date of their latest engagement event)."""
    return (
        fact.where(F.col("event_name").isin(list(engaged)))
        .groupBy("user_id")
        .agg(F.to_date(F.max("event_ts_utc")).alias("last_active_date"))
    )


def churn_flags(last: DataFrame, as_of: dt.date = AS_OF, idle_days: int = IDLE, latest: int | None = 20) -> DataFrame:
    """Churn flag (1 or 0) of the most recently active users; ``latest=None`` keeps all."""
    out = last.select("user_id", "last_active_date", (F.col("last_active_date") <= cutoff(as_of, idle_days)).cast("int").alias("is_churned"))
    if latest is not None:
        out = out.orderBy(F.col("last_active_date").desc(), F.col("user_id").asc()).limit(latest)
    return out


def churn_by_cohort(cohort: DataFrame, last: DataFrame, as_of: dt.date = AS_OF, idle_days: int = IDLE, latest: int | None = 12) -> DataFrame:
    """Per signup month, users both signed up and engaged, the churned ones and the rate."""
    churned = F.col("last_active_date") <= cutoff(as_of, idle_days)
    out = (
        cohort.join(last, "user_id")
        .groupBy(F.trunc("signup_date", "month").alias("signup_month"))
        .agg(F.count(F.lit(1)).alias("total_users"), F.count_if(churned).alias("churned_users"))
        .withColumn("churn_rate_pct", pct("churned_users", "total_users"))
    )
    if latest is not None:
        out = out.orderBy(F.col("signup_month").desc()).limit(latest)
    return out


def churn_by(last: DataFrame, dim: DataFrame, segment: str, as_of: dt.date = AS_OF, idle_days: int = IDLE, per_row: bool = True) -> DataFrame:
    """Churn rate per segment of the user dimension; a signup is not required.

    With ``per_row`` a user counts once per dimension row (as the star schema
    joins); otherwise once per distinct segment value they were seen with.
    """
    seg = dim.select("user_id", segment)
    if not per_row:
        seg = seg.distinct()
    churned = F.col("last_active_date") <= cutoff(as_of, idle_days)
    return (
        last.join(seg, "user_id")
        .groupBy(segment)
        .agg(F.count(F.lit(1)).alias("total_users"), F.count_if(churned).alias("churned_users"))
        .withColumn("churn_rate_pct", pct("churned_users", "total_users"))
    )


def month_ends(first: dt.date, last: dt.date) -> Column:
    """Array of the last days of the months from ``first`` to ``last``."""
    return F.transform(
        F.sequence(F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"), F.expr("INTERVAL 1 MONTH")),
        lambda m: F.last_day(m),
    )


def point_in_time_churn(
    activity: DataFrame, first: dt.date = dt.date(2024, 1, 31), last: dt.date = AS_OF, idle_days: int = IDLE
) -> DataFrame:
    """Monthly churn snapshots that only see activity up to each snapshot date.

    At snapshot ``M`` a user is engaged when their first active date is on or
    before ``M``, and churned when engaged and not active in
    ``(M - idle_days, M]``. Each active date is matched only to the few
    snapshots whose window holds it, so the work is linear in the activity.
    """
    ends = month_ends(first, last)
    firsts = activity.groupBy("user_id").agg(F.min("activity_date").alias("_first"))
    engaged = (
        firsts.select(F.explode(F.filter(ends, lambda m: m >= F.col("_first"))).alias("as_of_date"))
        .groupBy("as_of_date")
        .agg(F.count(F.lit(1)).alias("engaged_users"))
    )
    recent = (
        activity.select(
            "user_id",
            F.explode(
                F.filter(ends, lambda m: (F.col("activity_date") <= m) & (F.col("activity_date") > F.date_sub(m, idle_days)))
            ).alias("as_of_date"),
        )
        .groupBy("as_of_date")
        .agg(F.count_distinct("user_id").alias("_recent"))
    )
    snapshots = activity.sparkSession.range(1).select(F.explode(ends).alias("as_of_date"))
    out = snapshots.join(engaged, "as_of_date", "left").join(recent, "as_of_date", "left")
    eng = F.coalesce("engaged_users", F.lit(0))
    churned = eng - F.coalesce("_recent", F.lit(0))
    return out.select("as_of_date", eng.alias("engaged_users"), churned.alias("churned_users"), pct(churned, eng).alias("churn_rate_pct"))


def reactivated_users(activity: DataFrame, gap_days: int = 31) -> DataFrame:
    """Users with consecutive active dates at least ``gap_days`` apart.

    The per-user window runs over distinct active dates, so its size is
    bounded by the calendar, not by how many events a user sends.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy("activity_date")
    gaps = activity.select("user_id", "activity_date", F.datediff("activity_date", F.lag("activity_date").over(w)).alias("gap"))
    return (
        gaps.groupBy("user_id")
        .agg(
            F.count_if(F.col("gap") >= gap_days).alias("reactivations"),
            F.min(F.when(F.col("gap") >= gap_days, F.col("activity_date"))).alias("first_return_date"),
            F.max("gap").cast("int").alias("longest_gap_days"),
        )
        .where(F.col("reactivations") > 0)
    )


def cancellation_by_cohort(fact: DataFrame) -> DataFrame:
    """Per signup month, subscribers and those who cancelled at or after their first subscribe."""
    per_user = fact.groupBy("user_id").agg(
        F.min(F.when(F.col("event_name") == "signup", F.col("event_ts_utc"))).alias("_signup"),
        F.min(F.when(F.col("event_name") == "subscribe", F.col("event_ts_utc"))).alias("_sub"),
        F.max(F.when(F.col("event_name") == "cancel", F.col("event_ts_utc"))).alias("_last_cancel"),
    )
    return (
        per_user.where(F.col("_signup").isNotNull() & F.col("_sub").isNotNull())
        .groupBy(F.trunc(F.to_date("_signup"), "month").alias("signup_month"))
        .agg(
            F.count(F.lit(1)).alias("subscribed_users"),
            F.count_if(F.col("_last_cancel") >= F.col("_sub")).alias("cancelled_users"),
        )
        .withColumn("cancel_rate_pct", pct("cancelled_users", "subscribed_users"))
    )


def subscription_spans(fact: DataFrame) -> DataFrame:
    """Per subscriber: first subscribe, first cancel at or after it, and days between.

    Rows are summarised per user-hour. In the hour of the first subscribe only
    cancels at or after it count; in later hours every cancel does.
    """
    when = lambda name: F.when(F.col("event_name") == name, F.col("event_ts_utc"))
    hour = Window.partitionBy("user_id", "_hour")
    rows = fact.where(F.col("event_name").isin("subscribe", "cancel")).select(
        "user_id", hour_chunk("event_ts_utc").alias("_hour"), when("subscribe").alias("_sub"), when("cancel").alias("_cancel")
    )
    hours = rows.withColumn("_hour_sub", F.min("_sub").over(hour)).groupBy("user_id", "_hour").agg(
        F.min("_sub").alias("_sub"),
        F.min("_cancel").alias("_any"),
        F.min(F.when(F.col("_cancel") >= F.col("_hour_sub"), F.col("_cancel"))).alias("_after"),
    )
    hours = hours.withColumn("subscribe_time", F.min("_sub").over(Window.partitionBy("user_id"))).where("subscribe_time is not null")
    first = hour_chunk("subscribe_time")
    cancel = F.when(F.col("_hour") > first, F.col("_any")).when(F.col("_hour") == first, F.col("_after"))
    return hours.groupBy("user_id", "subscribe_time").agg(F.min(cancel).alias("cancel_time")).select(
        "user_id",
        "subscribe_time",
        "cancel_time",
        (micros_between("subscribe_time", "cancel_time") / F.lit(float(MICROS_PER_DAY))).alias("subscribed_days"),
    )


STAGES = ("cancelled", "dormant", "subscriber", "trial", "verified", "signed_up", "visitor")


def lifecycle_stage_snapshot(
    fact: DataFrame, as_of: dt.date = AS_OF, idle_days: int = IDLE, engaged: Sequence[str] = config.ENGAGEMENT_EVENTS
) -> DataFrame:
    """Users per lifecycle stage on ``as_of``, seeing only rows dated on or before it.

    Each user gets the first stage that applies: cancelled (their latest
    subscribe-or-cancel is a cancel; a cancel wins a tie), dormant (last
    engagement on or before ``as_of - idle_days``), subscriber, trial,
    verified, signed up, else visitor. Always seven rows.
    """
    rows = fact.where(F.to_date("event_ts_utc") <= F.lit(as_of))
    name = F.col("event_name")
    per_user = rows.groupBy("user_id").agg(
        F.max(F.when(name.isin("subscribe", "cancel"), F.struct("event_ts_utc", (name == "cancel").alias("c")))).alias("_sc"),
        F.max(F.when(name.isin(list(engaged)), F.to_date("event_ts_utc"))).alias("_eng"),
        *[F.max((name == n).cast("int")).alias(f"_{n}") for n in ("subscribe", "start_trial", "verify_email", "signup")],
    )
    stage = (
        F.when(F.col("_sc.c"), "cancelled")
        .when(F.col("_eng") <= cutoff(as_of, idle_days), "dormant")
        .when(F.col("_subscribe") == 1, "subscriber")
        .when(F.col("_start_trial") == 1, "trial")
        .when(F.col("_verify_email") == 1, "verified")
        .when(F.col("_signup") == 1, "signed_up")
        .otherwise("visitor")
    )
    staged = per_user.select(stage.alias("stage"))
    counts = staged.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col("stage") == s).alias(s) for s in STAGES])
    rows7 = counts.select(
        "_all", F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("users")) for s in STAGES])).alias("r")
    )
    return rows7.select("r.stage", "r.users", pct("r.users", "_all").alias("share_pct"))

"""Per-user and per-day activity profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.functions import pct
from cohortkit.operators.spread import spread


def heavy_users(fact: DataFrame, top: int = 20) -> DataFrame:
    """The users with the most distinct events, with their share of all events.

    Ranked by events descending, then user ascending. The overall distinct
    event count is attached to the ``top`` rows only, through a window over
    those few rows.
    """
    per_user = fact.groupBy("user_id").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct(F.to_date("event_ts_utc")).alias("active_days")
    )
    leaders = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(top)
    total = fact.agg(F.count_distinct("event_id").alias("_total"))
    rows = leaders.withColumn("_total", F.lit(None).cast("long")).unionByName(
        total.select(F.lit(None).cast("long").alias("user_id"), F.lit(None).cast("long").alias("events"),
                     F.lit(None).cast("long").alias("active_days"), "_total")
    )
    everything = Window.partitionBy(F.lit(0))
    return (
        rows.withColumn("_all", F.max("_total").over(everything))
        .where(F.col("user_id").isNotNull())
        .select("user_id", "events", "active_days", pct("events", "_all").alias("share_pct"))
    )


def user_activity_summary(
    fact: DataFrame, names: Sequence[str] = config.KNOWN_EVENTS, engaged: Sequence[str] = config.ENGAGEMENT_EVENTS
) -> DataFrame:
    """Per user: distinct events overall and per name, engaged days, first and last times.

    Repeated rows count once: the rows are first reduced to one per (user,
    event id) with a flag per name, so no distinct aggregate is repeated per name.
    """
    name = F.col("event_name")
    per_event = fact.groupBy("user_id", "event_id").agg(
        *[F.max((name == n).cast("int")).alias(f"_{n}") for n in names],
        F.min("event_ts_utc").alias("_first"),
        F.max("event_ts_utc").alias("_last"),
    )
    per_user = per_event.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.sum(f"_{n}").cast("long").alias(f"n_{n}") for n in names],
        F.min("_first").alias("first_seen_at"),
        F.max("_last").alias("last_seen_at"),
    )
    days = (
        fact.where(name.isin(list(engaged)))
        .select("user_id", F.to_date("event_ts_utc").alias("d"))
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("active_days"))
    )
    return per_user.join(days, "user_id", "left").select(
        "user_id",
        "events",
        *[f"n_{n}" for n in names],
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        "first_seen_at",
        "last_seen_at",
    )


def event_volume_daily(fact: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per (date, event name): rows, distinct events and distinct users. ``tasks``: see ``spread``.

    Events and users are counted apart and added up, as one aggregate with both
    would copy every row for each of them.
    """
    keys = ["event_date", "event_name"]
    rows = fact.select(F.to_date("event_ts_utc").alias("event_date"), "event_name", "event_id", "user_id")
    none = F.lit(0).cast("long")
    events = spread(rows, tasks, *keys, "event_id").groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("event_id").alias("distinct_events"))
    users = spread(rows, tasks, *keys, "user_id").groupBy(*keys).agg(F.count_distinct("user_id").alias("users"))
    parts = events.withColumn("users", none).unionByName(users.select(*keys, none.alias("row_count"), none.alias("distinct_events"), "users"))
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("row_count", "distinct_events", "users")])

"""The star schema and the user-level tables built from staged events.

``dim_users`` is one row per user *and attribute combination*: a user seen
with two countries or devices has several rows, and joins to it count the user
once per row. ``current_user_dimension`` is the one-row-per-user alternative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.operators.ordered import with_carried, with_chunk, with_neighbours, with_running_count


def dim_users(stg: DataFrame, attrs: Sequence[str] = ("country", "device_type")) -> DataFrame:
    """First and last event time per user and attribute combination.

    A null attribute forms its own group; every staged event counts, cancel
    included; repeated rows change nothing.
    """
    return stg.groupBy("user_id", *attrs).agg(
        F.min("event_ts_utc").alias("first_seen_at"), F.max("event_ts_utc").alias("last_seen_at")
    )


def fact_events(stg: DataFrame) -> DataFrame:
    """The event fact: the seven staged columns, no filter, no deduplication."""
    return stg.select(*config.CLEAN_COLUMNS)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_preview(df: DataFrame, order_by: Sequence[str] | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed order, ascending with nulls first."""
    cols = list(order_by) if order_by else list(df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


FACT_PREVIEW_ORDER = ("event_id", "event_ts_utc", "event_name", "user_id", "device_type", "country", "plan_type")


def current_user_dimension(stg: DataFrame) -> DataFrame:
    """One row per user: latest country and device, first and last times, distinct events.

    The latest attributes are those of the user's last row ordered by time,
    event id, country and device (nulls first), taken with a ``max_by``
    aggregate that merges map-side.
    """
    order = F.struct("event_ts_utc", "event_id", "country", "device_type")
    return stg.groupBy("user_id").agg(
        F.max_by(F.struct("country", "device_type"), order).alias("_cur"),
        F.min("event_ts_utc").alias("first_seen_at"),
        F.max("event_ts_utc").alias("last_seen_at"),
        F.count_distinct("event_id").alias("events"),
    ).select("user_id", "_cur.country", "_cur.device_type", "first_seen_at", "last_seen_at", "events")


def plan_state(stg: DataFrame, plans: Sequence[tuple[str, str]] = config.PLAN_SETTERS) -> DataFrame:
    """The plan in force at each staged event, derived from the plan-setting events.

    Per user, rows are ordered by time then event id. A setting row gets its
    own plan; rows before the first setting row get null; the stored
    ``plan_type`` is ignored. Rows tied on both keys are taken together: if any
    of them sets a plan they all get the highest one (plans rank in the order
    given), else the plan in force before them.
    """
    ranks = {name: i + 1 for i, (name, _) in enumerate(plans)}
    names = {i + 1: plan for i, (_, plan) in enumerate(plans)}
    rank = F.lit(None).cast("int")
    for name, r in ranks.items():
        rank = F.when(F.col("event_name") == name, F.lit(r)).otherwise(rank)
    order = ["event_ts_utc", "event_id"]
    df = with_chunk(stg.select(*config.CLEAN_COLUMNS), "event_ts_utc").withColumn("_set", rank)
    # Peers share (time, event id), so they always fall in the same hourly chunk.
    peers = Window.partitionBy("user_id", "_chunk", "event_ts_utc", "event_id")
    df = df.withColumn("_peer_set", F.max("_set").over(peers))
    df = with_carried(df, "user_id", order, "_peer_set", "_plan_rank")
    label = F.lit(None).cast("string")
    for r, plan in names.items():
        label = F.when(F.col("_plan_rank") == r, F.lit(plan)).otherwise(label)
    return df.select(*config.CLEAN_COLUMNS, label.alias("plan_state"))


def plan_transitions(states: DataFrame) -> DataFrame:
    """How often users move from one plan to another (null read as ``none``).

    A transition is a row whose plan differs from the previous row's, per user
    in time then event-id order; a user's first row is a transition from
    ``none`` when it has a plan.
    """
    order = ["event_ts_utc", "event_id"]
    df = with_chunk(states.select("user_id", "event_id", "event_ts_utc", F.coalesce("plan_state", F.lit("none")).alias("plan")), "event_ts_utc")
    df = with_neighbours(df, "user_id", order, ["plan"], prev=True)
    moves = df.select("user_id", F.coalesce("prev_plan", F.lit("none")).alias("from_plan"), F.col("plan").alias("to_plan")).where(
        F.col("from_plan") != F.col("to_plan")
    )
    return moves.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("users")
    )


def user_attribute_history(stg: DataFrame) -> DataFrame:
    """Slowly changing history of each user's (country, device_type).

    Per user, rows are ordered by time, event id, country and device, nulls
    first. A version starts at the first row and wherever the pair differs from
    the previous row's (null equal to null); a return to earlier values starts
    a new version. ``valid_to`` is the next version's ``valid_from``.
    """
    order = ["event_ts_utc", "event_id", "country", "device_type"]
    df = with_chunk(stg.select("user_id", "event_id", "event_ts_utc", "country", "device_type"), "event_ts_utc")
    df = with_neighbours(df, "user_id", order, ["country", "device_type", "event_ts_utc"], prev=True)
    changed = (
        F.col("prev_event_ts_utc").isNull()
        | ~F.col("country").eqNullSafe(F.col("prev_country"))
        | ~F.col("device_type").eqNullSafe(F.col("prev_device_type"))
    )
    df = with_running_count(df.withColumn("_new", changed), "user_id", order, "_new", "version")
    versions = df.groupBy("user_id", "version").agg(
        F.min_by(F.struct("country", "device_type", "_chunk"), F.struct(*order)).alias("_v"),
        F.min("event_ts_utc").alias("valid_from"),
        F.count(F.lit(1)).alias("events"),
    ).select("user_id", "version", "_v.country", "_v.device_type", "_v._chunk", "valid_from", "events")
    versions = with_neighbours(versions, "user_id", ["version"], ["valid_from"], prev=False, nxt=True)
    return versions.select(
        "user_id",
        "version",
        "country",
        "device_type",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        "events",
    )

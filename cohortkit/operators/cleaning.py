"""Staging: clean the raw log, explain what it drops, and check its quality.

Cleaning trims U+0020 spaces from all text, lower-cases event names and
devices, upper-cases countries, turns a blank plan into null, and drops rows
without a user, a time or a known event name. It does not deduplicate and
keeps placeholder timestamps: the staging layer is the log, made comparable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.functions import micros_between, normalise_name, trim_spaces
from cohortkit.functions.metrics import MICROS_PER_DAY, MICROS_PER_HOUR
from cohortkit.operators.spread import spread


def is_clean(known: Sequence[str] = config.KNOWN_EVENTS) -> Column:
    """True for raw rows that cleaning keeps."""
    return (
        F.col("user_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & F.coalesce(normalise_name("event_name").isin(list(known)), F.lit(False))
    )


def clean_columns() -> list[Column]:
    """The seven staged columns computed from the raw ones."""
    return [
        F.col("event_id"),
        F.col("user_id"),
        normalise_name("event_name").alias("event_name"),
        F.col("event_timestamp").alias("event_ts_utc"),
        F.lower(trim_spaces("device_type")).alias("device_type"),
        F.upper(trim_spaces("country")).alias("country"),
        F.nullif(trim_spaces("plan_type"), F.lit("")).alias("plan_type"),
    ]


def clean_events(raw: DataFrame, known: Sequence[str] = config.KNOWN_EVENTS) -> DataFrame:
    """Staged events: one row per kept raw row, repeats kept.

    ``event_timestamp`` becomes ``event_ts_utc`` unchanged (no zone shift).
    A null device or country stays null and a blank one becomes empty; a plan
    keeps its case. Names padded with tabs, no-break or zero-width spaces are
    unknown and dropped.
    """
    return raw.where(is_clean(known)).select(*clean_columns())


def failure_reason(known: Sequence[str] = config.KNOWN_EVENTS) -> Column:
    """The first rule a raw row breaks, or null when cleaning keeps it."""
    return (
        F.when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("event_timestamp").isNull(), "null_event_timestamp")
        .when(F.col("event_name").isNull(), "null_event_name")
        .when(~normalise_name("event_name").isin(list(known)), "unknown_event_name")
    )


def quarantine_invalid_events(raw: DataFrame, known: Sequence[str] = config.KNOWN_EVENTS) -> DataFrame:
    """Every raw row that cleaning drops, repeats included, with the first reason.

    Together with ``clean_events`` this partitions the raw rows exactly.
    """
    return (
        raw.select("event_id", "batch_id", "received_at", failure_reason(known).alias("reason"), F.col("event_name").alias("raw_event_name"))
        .where(F.col("reason").isNotNull())
    )


def latest_versions(log: DataFrame, key: str = "event_id", version: str = "received_at") -> DataFrame:
    """One row per ``key``: the version with the greatest ``version``.

    Rows equal in key and version are copies, so the choice is unique. The
    pick is a ``max_by`` aggregate, merged map-side, so a key delivered many
    times never lands whole in one task.
    """
    others = [c for c in log.columns if c != key]
    picked = log.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def deduplicate_events(log: DataFrame, known: Sequence[str] = config.KNOWN_EVENTS) -> DataFrame:
    """The latest received version of each event, cleaned; ``received_at`` kept.

    An event whose latest version fails cleaning is absent, even when an older
    version would pass.
    """
    latest = latest_versions(log)
    return latest.where(is_clean(known)).select(*clean_columns(), "received_at")


def constraint_report(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Violations of the raw table's key and required columns, one row per rule.

    ``duplicate_event_id`` counts non-null ids minus distinct non-null ids; the
    six ``null_*`` rules count nulls. Empty strings are not null. ``tasks``: see ``spread``.
    """
    required = ["event_id", "user_id", "event_name", "event_timestamp", "device_type", "country"]
    flags = raw.select("event_id", *[F.col(c).isNull().alias(f"null_{c}") for c in required])
    counts = spread(flags, tasks, "event_id").agg(
        (F.count("event_id") - F.count_distinct("event_id")).alias("duplicate_event_id"),
        *[F.count_if(F.col(f"null_{c}")).alias(f"null_{c}") for c in required],
    )
    rules = ["duplicate_event_id"] + [f"null_{c}" for c in required]
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules])).alias("r")
    ).select("r.rule", "r.violations")


def batch_quality_report(log: DataFrame, known: Sequence[str] = config.KNOWN_EVENTS, tasks: int | None = None) -> DataFrame:
    """Per delivery batch: rows, distinct ids, exact repeats, nulls, unknown names,
    late rows (received more than 24 hours after the event), clock-ahead rows
    (event time after receipt) and rows that cleaning keeps.

    Rows equal in ``event_id`` and ``received_at`` are copies, so distinct whole
    rows are distinct ``(event_id, received_at)`` pairs. Counting is done in two
    aggregations, per batch and event, then per batch. ``tasks``: see ``spread``.
    """
    late = micros_between("event_timestamp", "received_at") > F.lit(MICROS_PER_DAY)
    ahead = F.col("event_timestamp") > F.col("received_at")
    unknown = F.col("event_name").isNotNull() & ~normalise_name("event_name").isin(list(known))
    flags = {
        "null_user_id": F.col("user_id").isNull(),
        "null_event_timestamp": F.col("event_timestamp").isNull(),
        "null_event_name": F.col("event_name").isNull(),
        "unknown_names": unknown,
        "late_rows": late,
        "clock_ahead_rows": ahead,
        "clean_rows": is_clean(known),
    }
    flagged = log.select("batch_id", "event_id", "received_at", *[flag.alias(name) for name, flag in flags.items()])
    per_event = spread(flagged, tasks, "batch_id", "event_id").groupBy("batch_id", "event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("received_at").alias("versions"),
        *[F.count_if(F.col(name)).alias(name) for name in flags],
    )
    return per_event.groupBy("batch_id").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_event_ids"),
        (F.sum("rows") - F.sum("versions")).alias("exact_repeats"),
        *[F.sum(name).alias(name) for name in flags],
    )


def late_arrival_profile(log: DataFrame) -> DataFrame:
    """Per event date, how long after the event its rows arrived.

    The lag is ``received_at - event_timestamp``, exact; the four buckets
    (before the event, within a day, one to seven days, later) add up to the
    row count. Rows without an event time are left out.
    """
    lag = micros_between("event_timestamp", "received_at")
    day, week = MICROS_PER_DAY, 7 * MICROS_PER_DAY
    return (
        log.where(F.col("event_timestamp").isNotNull())
        .select(F.to_date("event_timestamp").alias("event_date"), lag.alias("lag"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("lag") < 0).alias("received_before_event"),
            F.count_if((F.col("lag") >= 0) & (F.col("lag") <= day)).alias("received_within_1d"),
            F.count_if((F.col("lag") > day) & (F.col("lag") <= week)).alias("received_1d_to_7d"),
            F.count_if(F.col("lag") > week).alias("received_after_7d"),
            (F.max("lag") / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"),
        )
    )


def unknown_event_names(log: DataFrame, known: Sequence[str] = config.KNOWN_EVENTS) -> DataFrame:
    """Raw names that cleaning does not recognise, compared byte for byte."""
    unknown = F.col("event_name").isNotNull() & ~normalise_name("event_name").isin(list(known))
    return (
        log.where(unknown)
        .groupBy(F.col("event_name").alias("raw_event_name"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
        )
        .select(
            "raw_event_name",
            normalise_name("raw_event_name").alias("normalised_name"),
            "row_count",
            "users",
            "first_event_at",
            "last_event_at",
        )
    )


def event_profile(events: DataFrame) -> DataFrame:
    """Row count and distinct users of staged events; repeated rows each count."""
    return events.agg(F.count(F.lit(1)).alias("event_rows"), F.count_distinct("user_id").alias("distinct_users"))


def event_vocabulary(events: DataFrame) -> DataFrame:
    """Distinct event names of staged events, ascending by code point."""
    return events.select("event_name").distinct().orderBy("event_name")

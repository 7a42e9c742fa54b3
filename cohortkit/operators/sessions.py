"""Gap-based user sessions.

A session starts at a user's first event and at every event more than the
gap (30 minutes by default, strictly) after the previous one; events with
equal times are always in the same session. The ordered scan is chunked per
user-hour (as in ``operators.ordered``), so a very active account is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.functions import micros_between
from cohortkit.functions.metrics import MICROS_PER_MINUTE
from cohortkit.operators.ordered import CHUNK, with_chunk
from cohortkit.operators.spread import spread

ORDER = ["event_ts_utc", "event_id"]


def sessionize_events(fact: DataFrame, gap_minutes: int = config.SESSION_GAP_MINUTES, tasks: int | None = None) -> DataFrame:
    """Each staged row with its per-user ``session_number`` (1, 2, ...) and ``session_start``.

    One shuffle of the rows, by (user, hour chunk). Inside a chunk a window
    finds the session starts after its first row; a one-row-per-chunk summary
    then tells each chunk whether its first row starts a session, how many
    sessions began before it and the start of the session it continues. The
    summary is joined back on the same keys, so the rows are not shuffled again.
    ``tasks``: see ``spread``.
    """
    gap = F.lit(gap_minutes * MICROS_PER_MINUTE)
    ts = F.col("event_ts_utc")
    rows = with_chunk(fact.select("event_id", "user_id", "event_name", "event_ts_utc"), "event_ts_utc")
    rows = spread(rows, tasks, "user_id", CHUNK)
    in_chunk = Window.partitionBy("user_id", CHUNK).orderBy(*ORDER)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("event_ts_utc").over(in_chunk)
    rows = rows.withColumn("_new", prev.isNotNull() & (micros_between(prev, ts) > gap))
    rows = rows.withColumn("_local_n", F.sum(F.col("_new").cast("long")).over(upto)).withColumn(
        "_local_start", F.last(F.when(F.col("_new"), ts), ignorenulls=True).over(upto)
    )
    # Starts follow time order, so the chunk's last start is its latest start time.
    chunks = rows.groupBy("user_id", CHUNK).agg(
        F.min("event_ts_utc").alias("_first_ts"),
        F.max("event_ts_utc").alias("_last_ts"),
        F.sum(F.col("_new").cast("long")).alias("_n"),
        F.max(F.when(F.col("_new"), ts)).alias("_last_start"),
    )
    chunks = spread(chunks, tasks, "user_id")
    by_chunk = Window.partitionBy("user_id").orderBy(CHUNK)
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last_ts").over(by_chunk)
    chunks = chunks.withColumn("_first_new", prev_last.isNull() | (micros_between(prev_last, "_first_ts") > gap))
    summary = chunks.select(
        "user_id",
        CHUNK,
        "_first_new",
        "_first_ts",
        F.coalesce(F.sum(F.col("_first_new").cast("long") + F.col("_n")).over(before), F.lit(0)).alias("_n_before"),
        F.last(F.coalesce(F.col("_last_start"), F.when(F.col("_first_new"), F.col("_first_ts"))), ignorenulls=True)
        .over(before)
        .alias("_start_before"),
    )
    out = rows.join(summary, ["user_id", CHUNK])
    return out.select(
        "event_id",
        "user_id",
        "event_name",
        "event_ts_utc",
        (F.col("_n_before") + F.col("_first_new").cast("long") + F.col("_local_n")).cast("int").alias("session_number"),
        F.coalesce(F.col("_local_start"), F.when(F.col("_first_new"), F.col("_first_ts")), F.col("_start_before")).alias(
            "session_start"
        ),
    )


def session_summary(sessions: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (user, session): start, end, distinct events and length in minutes. ``tasks``: see ``spread``."""
    return (
        spread(sessions, tasks, "user_id", "session_number", "event_id")
        .groupBy("user_id", "session_number")
        .agg(
            F.min("event_ts_utc").alias("session_start"),
            F.max("event_ts_utc").alias("session_end"),
            F.count_distinct("event_id").alias("events"),
        )
        .withColumn("duration_minutes", micros_between("session_start", "session_end") / F.lit(float(MICROS_PER_MINUTE)))
    )

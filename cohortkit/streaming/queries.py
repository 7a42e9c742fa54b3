"""Streaming staging and live reports over a stream of raw event-log rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit import config
from cohortkit.functions import micros_between
from cohortkit.functions.metrics import MICROS_PER_MINUTE
from cohortkit.operators import cleaning
from cohortkit.sources import warehouse

CLEAN_WITH_RECEIPT = list(config.CLEAN_COLUMNS) + ["received_at"]


def clean_stream(raw: DataFrame, known: Sequence[str] = config.KNOWN_EVENTS) -> DataFrame:
    """Cleaning as ``clean_events`` defines it, row by row; keeps ``received_at``."""
    return raw.where(cleaning.is_clean(known)).select(*cleaning.clean_columns(), "received_at")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_instant(wall_clock: Column | str) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as the ``timestamp`` instant it names.

    Event-time watermarks need ``timestamp``; going through microseconds
    since the epoch keeps the session time zone out of it.
    """
    return F.timestamp_micros(micros_between(_epoch(), wall_clock))


def as_wall_clock(instant: Column | str) -> Column:
    """The inverse of ``as_instant``: a ``timestamp`` back as a UTC ``timestamp_ntz``."""
    col = F.col(instant) if isinstance(instant, str) else instant
    secs = (F.unix_micros(col).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


#: State lives in RocksDB, on the executors' disks with a cache of fixed size, as it grows with every event ever
#: seen. Each micro-batch saves only what it changed. The cache is small, as RocksDB holds two to three times its size
#: of an executor's memory, outside the heap; so are write buffers, as each state partition fills its own.
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.maxMemoryUsageMB": "200",
    f"{_ROCKSDB}.writeBufferSizeMB": "16",
}


def _start(
    raw: DataFrame, writer, trigger: dict | None, state_partitions: int | None, path: str | None = None
) -> StreamingQuery:
    """Start ``writer``; ``state_partitions`` sets the number of state-store partitions.

    A stateful query takes that number from ``spark.sql.shuffle.partitions``
    when it first starts and keeps it in its checkpoint, as it does the kind of
    its state store. So these settings are made only around the start, and the
    session's own values are restored at once.
    """
    writer = writer.trigger(**trigger) if trigger else writer
    spark = raw.sparkSession
    wanted = dict(STATE_STORE)
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    old = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return writer.start(path) if path is not None else writer.start()
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Keyed tables kept as change logs ---------------------------------------------------------------

EPOCH_COLUMN = "batch_epoch"
COMPACTED = "compacted"
COMPACT_EVERY = 100


def _epoch_done(spark: SparkSession, root: str, table: str, epoch: int) -> bool:
    prefix = f"{epoch:012d}-"
    return any(v.startswith(prefix) for v in warehouse.versions(spark, root, table))


def _write_epoch(spark: SparkSession, df: DataFrame, root: str, table: str, epoch: int, tag: str | None = None) -> None:
    warehouse.write_version(df, root, table, f"{epoch:012d}-{tag or uuid.uuid4().hex[:8]}")


def upsert_keyed(
    spark: SparkSession,
    updates: DataFrame,
    epoch: int,
    root: str,
    table: str,
    keys: Sequence[str],
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Record the rows of ``updates`` as the values of their keys as of micro-batch ``epoch``.

    Each micro-batch appends only its own rows, tagged with the batch id, as
    one new folder, so a write costs the size of the batch, not of the table.
    A batch replayed after a restart finds its folder and writes nothing.
    ``read_keyed`` folds the folders into one row per key (the value from the
    latest batch); every ``compact_every`` batches that fold is written as one
    folder, so reads of a long-running stream stay short.
    """
    if _epoch_done(spark, root, table, epoch):
        return
    _write_epoch(spark, updates.withColumn(EPOCH_COLUMN, F.lit(epoch).cast("long")), root, table, epoch)
    if compact_every and epoch > 0 and epoch % compact_every == 0:
        _write_epoch(spark, _fold(spark, root, table, keys), root, table, epoch, tag=COMPACTED)


def _fold(spark: SparkSession, root: str, table: str, keys: Sequence[str]) -> DataFrame:
    found = warehouse.versions(spark, root, table)
    # Start from the newest compaction; only batches after it are read with it.
    base = max((i for i, v in enumerate(found) if v.endswith(f"-{COMPACTED}")), default=0)
    paths = [warehouse.version_path(root, table, v) for v in found[base:]]
    changes = spark.read.parquet(*paths)
    values = [c for c in changes.columns if c not in keys and c != EPOCH_COLUMN]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values, EPOCH_COLUMN), EPOCH_COLUMN).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + [EPOCH_COLUMN]])


def read_keyed(spark: SparkSession, root: str, table: str, keys: Sequence[str] | None = None) -> DataFrame | None:
    """The current content of a table written by a streaming query, or None before the first batch.

    With ``keys``, the table is a change log (see ``upsert_keyed``) and the
    result has one row per key; without, the newest batch's snapshot.
    """
    if not warehouse.versions(spark, root, table):
        return None
    if keys is None:
        return warehouse.read_current(spark, root, table)
    return _fold(spark, root, table, keys).drop(EPOCH_COLUMN)


def read_log(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All rows that the micro-batches of a stream have appended to a table, or None before the first one.

    Starts at the newest compaction, which holds all rows up to its micro-batch,
    and takes one folder for each later micro-batch.
    """
    found = [v.split("-", 1) for v in warehouse.versions(spark, root, table)]
    base = max((epoch for epoch, tag in found if tag == COMPACTED), default="")
    chosen = {base: COMPACTED} if base else {}
    for epoch, tag in found:
        if epoch > base:
            chosen.setdefault(epoch, tag)
    paths = [warehouse.version_path(root, table, f"{epoch}-{tag}") for epoch, tag in chosen.items()]
    return spark.read.parquet(*paths) if paths else None


# Staging ---------------------------------------------------------------------------------------


def start_clean_events(
    raw: DataFrame,
    root: str,
    checkpoint: str,
    known: Sequence[str] = config.KNOWN_EVENTS,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Clean rows as they arrive and append each event id once to ``fact_events`` (see ``read_log``).

    Per event id the first passing version is kept: within a micro-batch the
    one with the smallest ``received_at``, across batches that of the first
    batch that has one. State holds that version and the times of the first and
    last batch with the id; they are equal only in the batch that appends it.
    A batch repeated after a restart keeps its time and finds its folder, so
    rows are neither lost nor repeated.
    """
    rows = clean_stream(raw, known).withColumn("_batch", F.current_timestamp())
    firsts = rows.groupBy("event_id").agg(
        F.min_by(F.struct(*CLEAN_WITH_RECEIPT), "received_at").alias("_row"), F.min("_batch").alias("_first"), F.max("_batch").alias("_last")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if not _epoch_done(spark, root, "fact_events", epoch):
            _write_epoch(spark, batch.where("_first = _last").select("_row.*"), root, "fact_events", epoch)

    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _start(raw, writer, trigger, state_partitions)


# Live reports ----------------------------------------------------------------------------------


def start_daily_active_users(
    raw: DataFrame,
    root: str,
    checkpoint: str,
    engaged: Sequence[str] = config.ENGAGEMENT_EVENTS,
    known: Sequence[str] = config.KNOWN_EVENTS,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``daily_active_users`` (activity_date, dau) current, however late rows arrive.

    (user, date) pairs are deduplicated in state; the per-date counts that
    change in a batch are upserted into the keyed table.
    """
    pairs = (
        clean_stream(raw, known)
        .where(F.col("event_name").isin(list(engaged)))
        .select("user_id", F.to_date("event_ts_utc").alias("activity_date"))
        .dropDuplicates(["user_id", "activity_date"])
    )
    counts = pairs.groupBy("activity_date").agg(F.count(F.lit(1)).alias("dau"))

    def publish(batch: DataFrame, epoch: int) -> None:
        upsert_keyed(batch.sparkSession, batch, epoch, root, "daily_active_users", ["activity_date"])

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _start(raw, writer, trigger, state_partitions)


FUNNEL_LABELS = ("landing_users", "signed_up_users", "verified_users", "trial_users", "subscribed_users")


def start_funnel_counts(
    raw: DataFrame,
    root: str,
    checkpoint: str,
    steps: Sequence[str] = config.FUNNEL_STEPS,
    known: Sequence[str] = config.KNOWN_EVENTS,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Publish the running funnel step counts (one row) after every micro-batch."""
    firsts = clean_stream(raw, known).where(F.col("event_name").isin(list(steps))).select("user_id", "event_name").dropDuplicates(
        ["user_id", "event_name"]
    )
    counts = firsts.groupBy("event_name").agg(F.count(F.lit(1)).alias("users"))

    def publish(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if _epoch_done(spark, root, "funnel_counts", epoch):
            return
        row = batch.groupBy().agg(
            *[F.coalesce(F.max(F.when(F.col("event_name") == s, F.col("users"))), F.lit(0)).alias(lab) for s, lab in zip(steps, FUNNEL_LABELS)]
        )
        _write_epoch(spark, row, root, "funnel_counts", epoch)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _start(raw, writer, trigger, state_partitions)


def start_user_last_activity(
    raw: DataFrame,
    root: str,
    checkpoint: str,
    engaged: Sequence[str] = config.ENGAGEMENT_EVENTS,
    known: Sequence[str] = config.KNOWN_EVENTS,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each engaged user's last active date into ``user_last_activity``.

    The running maximum lives in state, so a late row with an older date
    leaves the stored date unchanged.
    """
    last = (
        clean_stream(raw, known)
        .where(F.col("event_name").isin(list(engaged)))
        .groupBy("user_id")
        .agg(F.max(F.to_date("event_ts_utc")).alias("last_active_date"))
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        upsert_keyed(batch.sparkSession, batch, epoch, root, "user_last_activity", ["user_id"])

    writer = last.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _start(raw, writer, trigger, state_partitions)


def start_event_counts(
    raw: DataFrame,
    sink: str,
    checkpoint: str,
    known: Sequence[str] = config.KNOWN_EVENTS,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append the hour, name and receipt time of every cleaned row to a Parquet sink, each row once.

    ``event_counts`` turns the sink into hourly counts at any time. No state is
    kept, so late rows are never dropped and a restart goes on where it stopped.
    """
    rows = clean_stream(raw, known).select(
        F.date_trunc("hour", as_instant("event_ts_utc")).alias("hour"), "event_name", "received_at", (F.col("event_ts_utc") <= F.col("received_at")).alias("on_time")
    )
    rows = rows.select(as_wall_clock("hour").alias("event_hour"), "event_name", "received_at", "on_time")
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(raw, writer, trigger, state_partitions, sink)


def event_counts(rows: DataFrame, delay_hours: int = 2) -> DataFrame:
    """Counts per hour and event name from the rows of ``start_event_counts``.

    An hour closes when the first row arrives whose event time lies at least
    ``delay_hours`` after the hour's end. Rows whose event time is after their own
    receipt close no hour. What arrives later counts as ``late_events``, so both
    counts add up to all rows.
    """
    counted = rows.groupBy("event_hour", "event_name", "received_at").agg(F.count("*").alias("n"))
    hours = rows.groupBy("event_hour").agg(F.min(F.when(F.col("on_time"), F.col("received_at"))).alias("first"))
    # One row per hour of the calendar, so a single ordered pass over them stays small.
    later = Window.orderBy(F.expr("unix_seconds(cast(cast(event_hour as string) || ' UTC' as timestamp))").desc()).rangeBetween(Window.unboundedPreceding, -3600 * (delay_hours + 1))
    closed = hours.select(F.col("event_hour").alias("_hour"), F.min("first").over(later).alias("closed_at"))
    in_time = F.col("closed_at").isNull() | (F.col("received_at") <= F.col("closed_at"))
    return counted.join(closed, F.col("event_hour") == F.col("_hour")).groupBy("event_hour", "event_name", "closed_at").agg(
        F.sum(F.when(in_time, F.col("n")).otherwise(0)).alias("events"), F.sum(F.when(in_time, 0).otherwise(F.col("n"))).alias("late_events")
    )


# Sessions are kept as parts: stretches of a user's time in which no gap exceeds the limit. Parts of any
# batches join into the same sessions, whatever their order.
SESSION_PARTS = "session_parts"


def event_times() -> Column:
    """What the newest batch changes about one event, from all its times and the batches that brought them.

    An event with one time adds 1 to the count of its session. One delivered again with another
    time counts once in each session that holds any of its times, so each of its times is listed
    with its id, and the 1 counted at first is taken back.
    """
    newest = F.array_max(F.transform("_seen", lambda s: s["batch"]))
    before = F.array_distinct(F.transform(F.filter("_seen", lambda s: s["batch"] < newest), lambda s: s["at"]))
    new = F.array_except(F.transform("_seen", lambda s: s["at"]), before)
    moved = F.size(before) + F.size(new) > 1

    def times(at: Column, counted: Column) -> Column:
        return F.transform(at, lambda t: F.struct(t.alias("at"), counted.cast("long").alias("events"), F.when(moved, F.col("event_id")).alias("moved_id")))

    take_back = (F.size(before) == 1) & (F.size(new) > 0)
    return F.concat(times(new, F.when(moved, 0).otherwise(1)), F.filter(times(before, F.lit(-1)), lambda _: take_back))


def _with_session(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """Number the session of every part. A user has at most a few parts an hour, however many events."""
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((micros_between(reached, "session_start") > gap_minutes * MICROS_PER_MINUTE).cast("int"), F.lit(1))
    return parts.withColumn("_opens", opens).withColumn("session_number", F.sum("_opens").over(in_order).cast("int")).drop("_opens")


def read_sessions(spark: SparkSession, root: str, gap_minutes: int = config.SESSION_GAP_MINUTES) -> DataFrame | None:
    """The sessions of ``start_sessions`` as of its last micro-batch, numbered per user in time order, or None before the first."""
    parts = read_log(spark, root, SESSION_PARTS)
    if parts is None:
        return None
    sessions = _with_session(parts, gap_minutes).groupBy("user_id", "session_number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        (F.sum("events") + F.count_distinct("moved_id")).alias("events"),
    )
    return sessions.withColumn("duration_minutes", micros_between("session_start", "session_end") / F.lit(float(MICROS_PER_MINUTE)))

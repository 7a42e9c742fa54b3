"""Streamed sessions and staging over small made-up deliveries, with restarts between them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.streaming import queries

START = dt.datetime(2024, 1, 1, 9, 0)


def _deliver(spark, folder, rows, start, **options):
    """Add one file of raw rows (event_id, user_id, minute, received minute) and run the stream until it is read."""
    raw = [(e, u, "login", START + dt.timedelta(minutes=m), "web", "US", None, 1, START + dt.timedelta(minutes=r)) for e, u, m, r in rows]
    spark.createDataFrame(raw, config.EVENT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/input")
    stream = spark.readStream.schema(config.EVENT_LOG_SCHEMA).parquet(f"{folder}/input")
    query = start(stream, f"{folder}/out", f"{folder}/checkpoint", state_partitions=2, **options)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _sessions(rows):
    """A plain loop over each user's times: (user, number, first minute, last minute, distinct events)."""
    found = []
    for user in {u for _, u, _, _ in rows}:
        number, last = 0, None
        for minute, event in sorted((m, e) for e, u, m, _ in rows if u == user):
            if last is None or minute - last > config.SESSION_GAP_MINUTES:
                number += 1
                found.append([user, number, minute, minute, set()])
            last = found[-1][3] = minute
            found[-1][4].add(event)
    return sorted((u, n, a, b, len(ids)) for u, n, a, b, ids in found)


def _read(spark, folder):
    minute = lambda t: int((t - START).total_seconds() // 60)
    return sorted((r.user_id, r.session_number, minute(r.session_start), minute(r.session_end), r.events) for r in queries.read_sessions(spark, f"{folder}/out").collect())


def test_staging_keeps_the_first_delivered_version(spark, scratch):
    _deliver(spark, scratch, [(1, 7, 0, 9), (1, 7, 3, 5), (2, 7, 1, 6)], queries.start_clean_events)
    _deliver(spark, scratch, [(1, 7, 8, 2), (3, 7, 4, 4), (3, 7, 4, 4)], queries.start_clean_events)
    rows = queries.read_log(spark, f"{scratch}/out", "fact_events").collect()
    minute = lambda t: int((t - START).total_seconds() // 60)
    assert sorted((r.event_id, minute(r.received_at)) for r in rows) == [(1, 5), (2, 6), (3, 4)]


def _keeps_state_on_disk(spark, folder, start):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    _deliver(spark, folder, [(1, 7, 0, 1)], start)
    with open(f"{folder}/checkpoint/offsets/0") as saved:
        assert "RocksDBStateStoreProvider" in saved.read()
    assert spark.conf.get(provider) == before


def test_staging_state_lives_on_disk(spark, scratch):
    _keeps_state_on_disk(spark, scratch, queries.start_clean_events)


def test_state_leaves_memory_while_it_is_still_small(spark, scratch):
    """The state of 400,000 made-up events, about 40 MB for each partition, goes to disk instead of staying in write buffers."""
    at = F.lit(START).cast("timestamp_ntz")
    made_up = {"event_id": F.col("id"), "user_id": F.col("id"), "event_name": F.lit("login"), "event_timestamp": at, "device_type": F.lit("web"),
               "country": F.lit("US"), "plan_type": F.lit("free"), "batch_id": F.lit(1), "received_at": at}
    spark.range(400_000).select(*[made_up[f.name].cast(f.dataType).alias(f.name) for f in config.EVENT_LOG_SCHEMA]).write.parquet(f"{scratch}/input")
    stream = spark.readStream.schema(config.EVENT_LOG_SCHEMA).parquet(f"{scratch}/input")
    query = queries.start_clean_events(stream, f"{scratch}/out", f"{scratch}/checkpoint", state_partitions=2)
    try:
        query.processAllAvailable()
        state = [s for p in query.recentProgress for s in p["stateOperators"]]
    finally:
        query.stop()
    assert max(s["customMetrics"]["rocksdbSstFileSize"] for s in state) > 0
    assert queries.read_log(spark, f"{scratch}/out", "fact_events").count() == 400_000

"""A warehouse updated batch by batch, and period counts from stored summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import incremental, inputs, jobs
from cohortkit.sources import tables, warehouse
from cohortkit.sources.release import Release
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_deliveries_one_by_one_equal_a_full_rebuild(spark, request, scratch, which):
    root = request.getfixturevalue(which)
    log, vocab = tables.event_log(spark, root), inputs.vocabulary(spark, root)
    ids = sorted(r[0] for r in log.select("batch_id").distinct().collect())
    for last in (ids[len(ids) // 3], ids[-3], ids[-1], ids[-1]):
        release = incremental.apply_deliveries(spark, log.where(F.col("batch_id") <= last), f"{scratch}/parts", vocab)
        if last != ids[len(ids) // 3]:
            continue
        jobs.refresh(spark, log.where(F.col("batch_id") <= last), f"{scratch}/third", vocab)
        for name, rebuilt in jobs.current_tables(spark, f"{scratch}/third").items():
            assert_same(release.read(name), rebuilt.toPandas())
    jobs.refresh(spark, log, f"{scratch}/whole", vocab)
    for name, rebuilt in jobs.current_tables(spark, f"{scratch}/whole").items():
        assert_same(release.read(name), rebuilt.toPandas())


def test_a_stopped_update_changes_nothing_and_can_be_repeated(spark, sf0001, scratch, monkeypatch):
    log = tables.event_log(spark, sf0001)
    incremental.apply_deliveries(spark, log.where("batch_id <= 20240630"), scratch)
    before = Release(spark, scratch).parts
    with monkeypatch.context() as m:
        m.setattr(incremental.churn, "user_last_activity", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.apply_deliveries(spark, log, scratch)
    assert Release(spark, scratch).parts == before
    done = incremental.apply_deliveries(spark, log, scratch)
    assert done.read("stg_events").count() == jobs.build_staging_events(spark, sf0001).count()
    assert incremental.apply_deliveries(spark, log, scratch).parts == done.parts


def test_a_small_delivery_touches_few_buckets(spark, sf0001, scratch):
    log = tables.event_log(spark, sf0001)
    before = incremental.apply_deliveries(spark, log, scratch)
    new = log.where("event_name = 'login'").limit(1).withColumns({"batch_id": F.lit(20990101), "event_timestamp": F.to_timestamp_ntz(F.lit("2100-01-01 00:00:00"))})
    after = incremental.apply_deliveries(spark, new, scratch)
    report = {r.table_name: r for r in incremental.changes(spark, before, after).collect()}
    assert report["stg_events"].added_rows == report["daily_activity"].added_rows == 1
    assert report["user_last_activity"].added_rows == 0 and report["user_last_activity"].changed_rows == 1
    assert sum(before.parts["dim_users"][b] != v for b, v in after.parts["dim_users"].items()) == 1


def test_report_of_the_second_delivery(spark, sf0001):
    first = duck(sf0001, jobs.REFRESH_WAREHOUSE_SQL.replace("FROM event_log", "FROM (SELECT * FROM event_log WHERE batch_id <= 20240930) l"))
    whole = duck(sf0001, jobs.REFRESH_WAREHOUSE_SQL)
    got = {r.table_name: r for r in incremental.incremental_warehouse_refresh(spark, sf0001).collect()}
    assert {n: r.rows_before for n, r in got.items()} == dict(zip(first["table_name"], first["row_count"], strict=True))
    assert {n: r.row_count for n, r in got.items()} == dict(zip(whole["table_name"], whole["row_count"], strict=True))
    assert all(r.rows_before + r.added_rows == r.row_count for r in got.values())
    assert got["daily_activity"].changed_rows == got["stg_events"].changed_rows == 0 < got["user_last_activity"].changed_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_period_estimates_are_close_and_small_ones_exact(spark, request, which):
    root = request.getfixturevalue(which)
    key = lambda r: (r.period_type, str(r.period_start)[:10], None if r.country != r.country else r.country)
    exact = {key(r): r.users for r in duck(root, incremental.EXACT_ACTIVE_USERS_SQL).itertuples()}
    got = {key(r): r.users_approx for r in incremental.active_users_by_period(spark, root).collect()}
    assert got.keys() == exact.keys() and max(exact.values()) > 100
    for k, n in exact.items():
        assert got[k] == n if n <= 20 else abs(got[k] - n) <= 0.05 * n
    stored = warehouse.read_current(spark, warehouse.job_folder(spark, "activity", root), "daily_user_sketches")
    assert stored.agg(F.max(F.length("users"))).first()[0] < 40_000

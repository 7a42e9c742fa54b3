"""Tables that are published together, and the jobs that build on them."""

from __future__ import annotations

import os

import pytest

from cohortkit import config
from cohortkit.operators import revenue as reports
from cohortkit.plans import revenue
from cohortkit.sources import tables, warehouse
from cohortkit.sources.release import Release
from tests.compare import assert_same, duck


def test_changes_are_seen_together_or_not_at_all(spark, scratch):
    first = Release(spark, scratch)
    first.replace("a", spark.range(3))
    first.append("b", spark.range(2))
    assert Release(spark, scratch).parts == {}
    first.publish()
    second = Release(spark, scratch)
    second.replace("a", spark.range(0))
    second.append("b", spark.range(5, 6))
    old = Release(spark, scratch)
    assert old.read("a").count() == 3 and old.read("b").count() == 2
    second.publish()
    new = Release(spark, scratch)
    assert new.read("a").columns == ["id"] and new.read("a").count() == 0 and new.read("b").count() == 3


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_revenue_tables_match_their_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(revenue.revenue_report_job(spark, root), duck(root, revenue.REVENUE_REPORT_JOB_SQL))
    stored = Release(spark, warehouse.job_folder(spark, "revenue_report_job", root))
    for name in revenue.REVENUE_TABLES:
        sql = revenue.SETTLED_PAYMENTS_SQL if name == "settled_payments" else getattr(revenue, f"{name.upper()}_SQL")
        assert_same(stored.read(name), duck(root, sql))


def test_a_stopped_revenue_job_leaves_the_old_tables(spark, sf0001, scratch, monkeypatch):
    notices = tables.read_table(spark, sf0001, "subscription_payments")
    cohort = spark.createDataFrame([], "user_id long, signup_date date")
    old = {n: revenue.revenue_reports(spark, notices, cohort, scratch).read(n).count() for n in revenue.REVENUE_TABLES}
    with monkeypatch.context() as m:
        m.setattr(reports, "cohort_lifetime_value", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            revenue.revenue_reports(spark, notices.limit(10), cohort, scratch)
    assert {n: Release(spark, scratch).read(n).count() for n in revenue.REVENUE_TABLES} == old

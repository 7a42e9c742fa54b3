"""Jobs that write tables return the row counts, and save the rows, that their reference SQL predicts."""

from __future__ import annotations

import pytest

from cohortkit.plans import churn, funnel, jobs, retention
from cohortkit.sources import warehouse
from tests.compare import assert_same, duck


SAVED = [
    (jobs.funnel_report_job, funnel, "funnel_counts funnel_conversion funnel_dropoff median_step_hours conversion_by_country conversion_by_device cohort_conversion engagement_gap kpi_summary"),
    (jobs.retention_report_job, retention, "daily_activity signup_cohort retention_matrix retention_by_device"),
    (jobs.churn_report_job, churn, "user_last_activity churn_flags churn_by_cohort churn_by_device"),
]


@pytest.mark.parametrize("job,reports,names", SAVED, ids=[c[0].__name__ for c in SAVED])
def test_saved_reports_match_reference_sql(spark, sf0001, job, reports, names):
    job(spark, sf0001)
    root = warehouse.job_folder(spark, job.__name__, sf0001)
    for name in names.split():
        assert_same(warehouse.read_current(spark, root, name), duck(sf0001, getattr(reports, f"{name.upper()}_SQL")))

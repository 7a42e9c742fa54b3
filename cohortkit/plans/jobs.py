"""Jobs that write tables: staging, the star schema, report sets and the warehouse refresh.

Every table is written as a new version under an output root (see
``sources.warehouse``), and each later layer reads the stored layer before it,
so a long lineage is cut at every layer and a rerun or a restart after a
stop ends with the same tables. The ``(spark, data_dir)`` functions put their
output under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import churn, cleaning, funnel, modeling, retention
from cohortkit.plans import inputs
from cohortkit.sources import tables, warehouse
from cohortkit.sources.catalog import EventVocabulary

log = logging.getLogger("cohortkit.jobs")


def _counts(stored: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in stored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _show(name: str, df: DataFrame, rows: int = 5) -> None:
    """Log a few rows of a small report (bounded by ``rows``)."""
    for r in df.limit(rows).collect():
        log.info("%s: %s", name, r.asDict())


# Staging and star schema ------------------------------------------------------------------


def build_staging(spark: SparkSession, raw: DataFrame, root: str, vocab: EventVocabulary = EventVocabulary()) -> DataFrame:
    """Write ``stg_events`` (cleaned raw events) as a new version and return it as stored.

    Also reports the staged row and user counts and the event names.
    """
    stg = warehouse.publish(spark, cleaning.clean_events(raw, vocab.known), root, "stg_events")
    _show("event_profile", cleaning.event_profile(stg))
    _show("event_vocabulary", cleaning.event_vocabulary(stg), rows=len(vocab.known) + 1)
    return stg


def build_star(spark: SparkSession, stg: DataFrame, root: str) -> DataFrame:
    """Write ``dim_users`` and ``fact_events`` from staged events; return their row counts.

    Shows five rows of each stored table in a fixed order.
    """
    fact = warehouse.publish(spark, modeling.fact_events(stg), root, "fact_events")
    dim = warehouse.publish(spark, modeling.dim_users(fact), root, "dim_users")
    _show("dim_users", modeling.table_preview(dim, ["user_id", "country", "device_type"]))
    _show("fact_events", modeling.table_preview(fact, modeling.FACT_PREVIEW_ORDER))
    return _counts({"dim_users": dim, "fact_events": fact})


def build_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table of ``data_dir`` under the shared folder; returns it."""
    vocab = inputs.vocabulary(spark, data_dir)
    root = warehouse.job_folder(spark, "warehouse", data_dir)
    return build_staging(spark, tables.event_log(spark, data_dir), root, vocab)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension and event fact of ``data_dir``; returns their row counts."""
    stg, _ = inputs.staged(spark, data_dir)
    return build_star(spark, stg, warehouse.job_folder(spark, "warehouse", data_dir))


# Report sets ------------------------------------------------------------------------------


def _save_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> DataFrame:
    stored = {name: warehouse.publish(spark, df, root, name) for name, df in reports.items()}
    return _counts(stored, "report_name")


def funnel_reports(spark: SparkSession, fact: DataFrame, dim: DataFrame, root: str, vocab: EventVocabulary = EventVocabulary()) -> DataFrame:
    """Compute and save the nine funnel reports; returns ``report_name, row_count``.

    The per-user step times are written once and every report reads them.
    """
    fst = warehouse.publish(spark, funnel.first_step_times(fact, vocab.steps), root, "first_step_times")
    reports = {
        "funnel_counts": funnel.funnel_counts(fst),
        "funnel_conversion": funnel.funnel_conversion(fst),
        "funnel_dropoff": funnel.funnel_dropoff(fst),
        "median_step_hours": funnel.median_step_hours(fst),
        "conversion_by_country": funnel.conversion_by_country(fst, dim),
        "conversion_by_device": funnel.conversion_by_device(fst, dim),
        "cohort_conversion": funnel.cohort_conversion(fst),
        "engagement_gap": funnel.engagement_gap(fact),
        "kpi_summary": funnel.kpi_summary(fst),
    }
    return _save_reports(spark, reports, root)


def retention_reports(spark: SparkSession, fact: DataFrame, dim: DataFrame, root: str, vocab: EventVocabulary = EventVocabulary()) -> DataFrame:
    """Write daily activity and signup cohorts, then the retention reports from them."""
    act = warehouse.publish(spark, retention.daily_activity(fact, vocab.engaged), root, "daily_activity")
    cohort = warehouse.publish(spark, retention.signup_cohort(fact), root, "signup_cohort")
    offsets = retention.activity_offsets(cohort, act)
    matrix = warehouse.publish(spark, retention.retention_matrix(offsets), root, "retention_matrix")
    by_device = warehouse.publish(spark, retention.retention_by(offsets, dim, "device_type"), root, "retention_by_device")
    return _counts({"daily_activity": act, "signup_cohort": cohort, "retention_matrix": matrix, "retention_by_device": by_device})


def churn_reports(spark: SparkSession, fact: DataFrame, dim: DataFrame, root: str, vocab: EventVocabulary = EventVocabulary()) -> DataFrame:
    """Write each user's last active date, then the churn flags and churn rates."""
    last = warehouse.publish(spark, churn.user_last_activity(fact, vocab.engaged), root, "user_last_activity")
    flags = warehouse.publish(spark, churn.churn_flags(last), root, "churn_flags")
    by_cohort = warehouse.publish(spark, churn.churn_by_cohort(retention.signup_cohort(fact), last), root, "churn_by_cohort")
    by_device = warehouse.publish(spark, churn.churn_by(last, dim, "device_type"), root, "churn_by_device")
    return _counts({"user_last_activity": last, "churn_flags": flags, "churn_by_cohort": by_cohort, "churn_by_device": by_device})


def _report_job(job: Callable, name: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        fact, vocab = inputs.fact(spark, data_dir)
        return job(spark, fact, modeling.dim_users(fact), warehouse.job_folder(spark, name, data_dir), vocab)

    run.__name__ = name
    return run


def funnel_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and save every funnel report over the event fact of ``data_dir``."""
    return _report_job(funnel_reports, "funnel_report_job")(spark, data_dir)


def retention_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the retention inputs of ``data_dir`` and save the daily-cohort reports."""
    return _report_job(retention_reports, "retention_report_job")(spark, data_dir)


def churn_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise last activity of ``data_dir`` and save the churn reports."""
    return _report_job(churn_reports, "churn_report_job")(spark, data_dir)


# Whole warehouse --------------------------------------------------------------------------

WAREHOUSE_TABLES = ("stg_events", "fact_events", "dim_users", "daily_activity", "signup_cohort", "user_last_activity")


def refresh(spark: SparkSession, raw: DataFrame, root: str, vocab: EventVocabulary = EventVocabulary()) -> DataFrame:
    """Rebuild the six derived tables under ``root`` in layer order.

    Each layer is written as a new version and the next layer reads that
    stored version. Safe to rerun, and a restart after a stop at any point
    ends with the same tables: an interrupted write is never current.
    """
    stg = warehouse.publish(spark, cleaning.clean_events(raw, vocab.known), root, "stg_events")
    fact = warehouse.publish(spark, modeling.fact_events(stg), root, "fact_events")
    dim = warehouse.publish(spark, modeling.dim_users(stg), root, "dim_users")
    act = warehouse.publish(spark, retention.daily_activity(fact, vocab.engaged), root, "daily_activity")
    cohort = warehouse.publish(spark, retention.signup_cohort(fact), root, "signup_cohort")
    last = warehouse.publish(spark, churn.user_last_activity(fact, vocab.engaged), root, "user_last_activity")
    return _counts(
        {"stg_events": stg, "fact_events": fact, "dim_users": dim, "daily_activity": act, "signup_cohort": cohort, "user_last_activity": last}
    )


def current_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current version of each warehouse table under ``root`` (missing ones left out)."""
    out = {}
    for name in WAREHOUSE_TABLES:
        df = warehouse.read_current(spark, root, name)
        if df is not None:
            out[name] = df
    return out


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every derived table of ``data_dir`` under the shared folder."""
    vocab = inputs.vocabulary(spark, data_dir)
    return refresh(spark, tables.event_log(spark, data_dir), warehouse.job_folder(spark, "warehouse", data_dir), vocab)


# Reference SQL (DuckDB) of the row counts the jobs return, used by the tests.

def _count_rows_sql(label: str, parts: dict[str, str]) -> str:
    return "\nUNION ALL ".join(f"SELECT '{name}' AS {label}, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) t" for name, sql in parts.items())


def _warehouse_sql() -> dict[str, str]:
    from cohortkit.plans.churn import USER_LAST_ACTIVITY_SQL
    from cohortkit.plans.retention import DAILY_ACTIVITY_SQL, SIGNUP_COHORT_SQL
    from cohortkit.plans.sql_common import CLEAN_EVENTS_SQL, DIM_USERS_SQL

    return {
        "stg_events": CLEAN_EVENTS_SQL,
        "fact_events": CLEAN_EVENTS_SQL,
        "dim_users": DIM_USERS_SQL,
        "daily_activity": DAILY_ACTIVITY_SQL,
        "signup_cohort": SIGNUP_COHORT_SQL,
        "user_last_activity": USER_LAST_ACTIVITY_SQL,
    }


REFRESH_WAREHOUSE_SQL = _count_rows_sql("table_name", _warehouse_sql())
BUILD_STAR_SCHEMA_SQL = _count_rows_sql("table_name", {k: v for k, v in _warehouse_sql().items() if k in ("dim_users", "fact_events")})


def _report_counts_sql() -> tuple[str, str, str]:
    from cohortkit.plans import churn as churn_sql
    from cohortkit.plans import funnel as funnel_sql
    from cohortkit.plans import retention as retention_sql

    funnel_parts = {
        "funnel_counts": funnel_sql.FUNNEL_COUNTS_SQL,
        "funnel_conversion": funnel_sql.FUNNEL_CONVERSION_SQL,
        "funnel_dropoff": funnel_sql.FUNNEL_DROPOFF_SQL,
        "median_step_hours": funnel_sql.MEDIAN_STEP_HOURS_SQL,
        "conversion_by_country": funnel_sql.CONVERSION_BY_COUNTRY_SQL,
        "conversion_by_device": funnel_sql.CONVERSION_BY_DEVICE_SQL,
        "cohort_conversion": funnel_sql.COHORT_CONVERSION_SQL,
        "engagement_gap": funnel_sql.ENGAGEMENT_GAP_SQL,
        "kpi_summary": funnel_sql.KPI_SUMMARY_SQL,
    }
    retention_parts = {
        "daily_activity": retention_sql.DAILY_ACTIVITY_SQL,
        "signup_cohort": retention_sql.SIGNUP_COHORT_SQL,
        "retention_matrix": retention_sql.RETENTION_MATRIX_SQL,
        "retention_by_device": retention_sql.RETENTION_BY_DEVICE_SQL,
    }
    churn_parts = {
        "user_last_activity": churn_sql.USER_LAST_ACTIVITY_SQL,
        "churn_flags": churn_sql.CHURN_FLAGS_SQL,
        "churn_by_cohort": churn_sql.CHURN_BY_COHORT_SQL,
        "churn_by_device": churn_sql.CHURN_BY_DEVICE_SQL,
    }
    return (
        _count_rows_sql("report_name", funnel_parts),
        _count_rows_sql("table_name", retention_parts),
        _count_rows_sql("table_name", churn_parts),
    )


FUNNEL_REPORT_JOB_SQL, RETENTION_REPORT_JOB_SQL, CHURN_REPORT_JOB_SQL = _report_counts_sql()

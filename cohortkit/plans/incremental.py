"""Keep the warehouse up to date with newly delivered batches only.

The six tables of ``plans.jobs.refresh`` are stored so that new events merge into
them: staged events and facts grow by parts, and the others hold one row per key
whose values are a smallest or largest date or time, which new rows can only lower
or raise. An update reads its own log rows and the stored rows that share a bucket
with their keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import churn, cleaning, modeling, retention
from cohortkit.plans import inputs
from cohortkit.plans.jobs import WAREHOUSE_TABLES
from cohortkit.plans.loading import pending_batches
from cohortkit.plans.sql_common import CLEAN_EVENTS_SQL
from cohortkit.sources import tables, warehouse
from cohortkit.sources.catalog import EventVocabulary
from cohortkit.sources.release import Release

#: Keys of each keyed table, and how the values of equal keys merge.
KEYED = {
    "dim_users": (["user_id", "country", "device_type"], {"first_seen_at": F.min, "last_seen_at": F.max}),
    "daily_activity": (["user_id", "activity_date"], {}),
    "signup_cohort": (["user_id"], {"signup_date": F.min}),
    "user_last_activity": (["user_id"], {"last_active_date": F.max}),
}


def _merge(rows: DataFrame, keys: list[str], values: dict) -> DataFrame:
    merged: list[Column] = [merge(c).alias(c) for c, merge in values.items()]
    return rows.groupBy(*keys).agg(*merged) if merged else rows.select(*keys).distinct()


def apply_deliveries(spark: SparkSession, log: DataFrame, root: str, vocab: EventVocabulary = EventVocabulary()) -> Release:
    """Bring the warehouse under ``root`` up to date with the batches of ``log`` it has not yet seen.

    The tables and the list of applied batches change together, so a batch counts once
    however often it is delivered, and a stopped run can simply be repeated.
    """
    release = Release(spark, root)
    pending = pending_batches(release, log)
    if not pending and release.parts:
        return release
    staged = release.append("stg_events", cleaning.clean_events(log.where(F.col("batch_id").isin(pending)), vocab.known))
    fact = release.append("fact_events", modeling.fact_events(staged))
    partial_results = {
        "dim_users": modeling.dim_users(fact),
        "daily_activity": retention.daily_activity(fact, vocab.engaged),
        "signup_cohort": retention.signup_cohort(fact),
        "user_last_activity": churn.user_last_activity(fact, vocab.engaged),
    }
    for name, rows in partial_results.items():
        keys, values = KEYED[name]
        release.upsert(name, rows, keys, partial(_merge, keys=keys, values=values))
    release.append("applied_batches", spark.createDataFrame([(b,) for b in pending], "batch_id int"))
    release.publish()
    return release


def changes(spark: SparkSession, before: Release, after: Release) -> DataFrame:
    """What an update did to each warehouse table: rows before, added and changed, and rows now.

    Only parts that the update wrote are read; other rows are counted from file footers.
    """
    report = []
    for name in WAREHOUSE_TABLES:
        written = [p for p, version in after.parts[name].items() if before.parts[name].get(p) != version]
        n_before, n_after = before.read(name).count(), after.read(name).count()
        changed = 0
        if name in KEYED:
            changed = after.read(name, written).exceptAll(before.read(name, written)).count() - (n_after - n_before)
        report.append((name, n_before, n_after - n_before, changed, n_after))
    return spark.createDataFrame(report, "table_name string, rows_before long, added_rows long, changed_rows long, row_count long")


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str, last_batch: int = 20240930) -> DataFrame:
    """Build the warehouse of ``data_dir`` from the batches up to ``last_batch``, then bring it up to date with the later ones.

    Returns what the second delivery changed. Each call starts a new warehouse under the shared folder.
    """
    root = f"{warehouse.job_folder(spark, 'incremental', data_dir)}/{warehouse.new_version()}"
    log, vocab = tables.event_log(spark, data_dir), inputs.vocabulary(spark, data_dir)
    before = apply_deliveries(spark, log.where(F.col("batch_id") <= last_batch), root, vocab)
    return changes(spark, before, apply_deliveries(spark, log.where(F.col("batch_id") > last_batch), root, vocab))


# Active users of any period, from stored daily summaries -------------------------------------------------

#: Size of a sketch: 2**15 registers estimate within 0.6% as a rule, and few users exactly.
SKETCH_BITS = 15
PERIODS = ("month", "quarter", "year")


def daily_user_sketches(fact: DataFrame, engaged: tuple[str, ...]) -> DataFrame:
    """One summary of the engaged users per date and country, of bounded size however many they are."""
    active = fact.where(F.col("event_name").isin(list(engaged)))
    return active.groupBy(F.to_date("event_ts_utc").alias("activity_date"), "country").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def active_users(sketches: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Approximate distinct users per calendar period, by country and for ``all``, from daily summaries alone.

    A user seen on several days or in several countries counts once.
    """
    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("activity_date", p).alias("period_start")) for p in periods]))
    country = F.explode(F.array("country", F.lit("all"))).alias("country")
    each = sketches.select(period.alias("p"), "country", "users").select("p.*", country, "users")
    return each.groupBy("period_type", "period_start", "country").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_approx"))


def active_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users per month, quarter and year of ``data_dir``; the daily summaries are stored under the shared folder."""
    fact, vocab = inputs.fact(spark, data_dir)
    stored = warehouse.publish(spark, daily_user_sketches(fact, vocab.engaged), warehouse.job_folder(spark, "activity", data_dir), "daily_user_sketches")
    return active_users(stored)


# Reference SQL (DuckDB) of the exact counts, used by the tests.
EXACT_ACTIVE_USERS_SQL = f"""
SELECT period_type, CAST(date_trunc(period_type, event_ts_utc) AS DATE) AS period_start, place AS country, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period_type FROM (SELECT *, unnest([country, 'all']) AS place FROM ({CLEAN_EVENTS_SQL}) c
      WHERE event_name IN ('login', 'feature_use', 'start_trial', 'subscribe')) a) b
GROUP BY ALL
"""

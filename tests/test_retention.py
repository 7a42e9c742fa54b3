"""Approximate user counts where they must be exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.operators import retention


def test_dates_with_few_users_are_counted_exactly(spark):
    days = spark.range(3000).select(F.col("id").alias("d"), (F.col("id") % 20 + 1).alias("n"))
    users = days.select("d", "n", F.explode(F.sequence(F.lit(1), "n")).alias("u"))
    fact = users.select(F.date_add(F.lit("2000-01-01").cast("date"), F.col("d").cast("int")).cast("timestamp_ntz").alias("event_ts_utc"), F.xxhash64("d", "u").alias("user_id"), "n")
    got = retention.approx_distinct_users_daily(fact)
    expected = fact.groupBy(F.to_date("event_ts_utc").alias("event_date")).agg(F.first("n").alias("n"))
    assert got.join(expected, "event_date").where("users_approx = n").count() == 3000

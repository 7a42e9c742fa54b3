"""Exact order statistics without gathering a group into one task.

``percentile`` keeps every value of a group in one aggregation buffer, which
does not survive a group holding a large share of the rows. Here the value at
a given rank is found by narrowing a histogram instead: values are counted per
bucket of their high bits, the bucket holding the wanted rank is kept, and the
next pass counts only the values of that bucket per bucket of lower bits.
Every pass is an ordinary partial-plus-final aggregation, and each window runs
over one group's bucket counts, which are bounded by ``2**BUCKET_BITS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 21
# Bit shifts of the successive passes; the last one (0) resolves exact values.
SHIFTS = (42, 21, 0)


def values_at_ranks(values: DataFrame, key: str, value: str, targets: DataFrame) -> DataFrame:
    """The value at each requested 0-based rank within each key.

    ``values`` holds ``key`` and a non-null ``long`` column ``value``.
    ``targets`` holds ``key``, ``target`` (a label) and ``rank``
    (``0 <= rank < count`` of the key). Returns ``key, target, value``.

    The targets are broadcast, so that the values stay in place: keys must be
    few, such as the names of the measures of a report.
    """
    vals = values.select(F.col(key).alias("_k"), F.col(value).cast("long").alias("_v"))
    tgt = targets.select(
        F.col(key).alias("_k"), F.col("target").alias("_t"), F.col("rank").cast("long").alias("_off")
    )
    prev_shift = None
    for shift in SHIFTS:
        if prev_shift is None:
            # First pass: one histogram per key, shared by all its targets.
            hist = vals.groupBy("_k", F.shiftright("_v", shift).alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
            hist = hist.join(F.broadcast(tgt), "_k")
        else:
            # Plain column names on both sides: the targets derive from the values.
            narrowed = tgt.select(F.col("_k").alias("_tk"), "_t", "_off", "_prefix")
            cand = vals.join(
                F.broadcast(narrowed),
                (F.col("_k") == F.col("_tk")) & (F.shiftright(F.col("_v"), prev_shift) == F.col("_prefix")),
            ).select("_k", "_v", "_t", "_off")
            hist = cand.groupBy("_k", "_t", "_off", F.shiftright("_v", shift).alias("_b")).agg(
                F.count(F.lit(1)).alias("_n")
            )
        w = Window.partitionBy("_k", "_t").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("_upto", F.sum("_n").over(w))
        tgt = hist.where((F.col("_upto") - F.col("_n") <= F.col("_off")) & (F.col("_off") < F.col("_upto"))).select(
            "_k",
            "_t",
            (F.col("_off") - (F.col("_upto") - F.col("_n"))).alias("_off"),
            F.col("_b").alias("_prefix"),
        )
        prev_shift = shift
    return tgt.select(F.col("_k").alias(key), F.col("_t").alias("target"), F.col("_prefix").alias(value))


def twice_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, the sum of the two middle values (twice the median) and the count.

    For an odd count both middle ranks are the same value. Keys without values
    are absent. Returns ``key, twice_median, n``.
    """
    counts = values.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    targets = counts.select(
        key,
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("target"), F.floor((F.col("n") - 1) / 2).alias("rank")),
                F.struct(F.lit("hi").alias("target"), F.floor(F.col("n") / 2).alias("rank")),
            )
        ).alias("t"),
    ).select(key, "t.target", "t.rank")
    picked = values_at_ranks(values, key, value, targets)
    return picked.groupBy(key).agg(F.sum(value).alias("twice_median")).join(counts, key)

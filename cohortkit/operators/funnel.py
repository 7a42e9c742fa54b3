"""Signup-funnel reports.

Every report starts from ``first_step_times``: one row per user with the
earliest time of each step, computed in a single partial-plus-final
aggregation whatever the number of steps. The funnel is *unordered*: a user
counts at a step whether or not the earlier steps happened, so later counts
can exceed earlier ones, durations can be negative and a drop-off is not the
difference of two counts. ``ordered_funnel`` is the strict alternative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.functions import hours_between, micros_between, pct, round_hours_from_double_micros
from cohortkit.functions.metrics import MICROS_PER_HOUR
from cohortkit.operators.ordered import hour_chunk
from cohortkit.operators.ranks import twice_medians

STEPS = config.FUNNEL_STEPS
TIMES = config.STEP_TIME_COLUMNS


def first_times(fact: DataFrame, names: Sequence[str] = STEPS, labels: Sequence[str] = TIMES) -> DataFrame:
    """Per user, the earliest ``event_ts_utc`` of each named event, or null."""
    return fact.groupBy("user_id").agg(
        *[F.min(F.when(F.col("event_name") == n, F.col("event_ts_utc"))).alias(lab) for n, lab in zip(names, labels)]
    )


def first_step_times(fact: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Per user with any staged event, the first time of each of the five funnel steps."""
    return first_times(fact, steps, TIMES)


def funnel_counts(fst: DataFrame) -> DataFrame:
    """Users who ever did each step (unordered); one row of zeros on empty input."""
    names = ["landing_users", "signed_up_users", "verified_users", "trial_users", "subscribed_users"]
    return fst.agg(*[F.count(t).alias(n) for t, n in zip(TIMES, names)])


def funnel_conversion(fst: DataFrame) -> DataFrame:
    """Step counts and step-to-step rates; verify to trial is the activation rate."""
    c = fst.agg(*[F.count(t).alias(n) for t, n in zip(TIMES, ["l", "s", "v", "t", "p"])])
    return c.select(
        F.col("l").alias("landing_users"),
        F.col("s").alias("signup_users"),
        pct("s", "l").alias("landing_to_signup_pct"),
        F.col("v").alias("verify_users"),
        pct("v", "s").alias("signup_to_verify_pct"),
        F.col("t").alias("trial_users"),
        pct("t", "v").alias("activation_rate_pct"),
        F.col("p").alias("subscribed_users"),
        pct("p", "t").alias("trial_to_subscribe_pct"),
    )


def _dropped(a: str, b: str) -> Column:
    return F.when(F.col(a).isNotNull() & F.col(b).isNull(), 1).otherwise(0)


DROP_NAMES = ("dropped_after_landing", "dropped_after_signup", "dropped_after_verify", "dropped_after_trial")


def funnel_dropoff(fst: DataFrame) -> DataFrame:
    """Users with a step and without the next one; time order plays no part.

    A ``sum``, so the row holds nulls on empty input.
    """
    return fst.agg(*[F.sum(_dropped(a, b)).cast("long").alias(n) for a, b, n in zip(TIMES, TIMES[1:], DROP_NAMES)])


def funnel_dropoff_pct(fst: DataFrame) -> DataFrame:
    """Each drop-off as a percentage of the users who reached that step."""
    aggs = []
    for a, b, n in zip(TIMES, TIMES[1:], DROP_NAMES):
        aggs += [F.sum(_dropped(a, b)).alias(f"_{n}"), F.count(a).alias(f"_{n}_base")]
    return fst.agg(*aggs).select(*[pct(f"_{n}", f"_{n}_base").alias(f"{n}_pct") for n in DROP_NAMES])


DURATION_NAMES = ("hours_land_to_signup", "hours_signup_to_verify", "hours_verify_to_trial", "hours_trial_to_subscribe")
MEDIAN_NAMES = ("med_land_to_signup_hrs", "med_signup_to_verify_hrs", "med_verify_to_trial_hrs", "med_trial_to_subscribe_hrs")


def step_durations(fst: DataFrame) -> DataFrame:
    """Per user, signed unrounded hours between the first times of consecutive steps."""
    return fst.select("user_id", *[hours_between(a, b).alias(n) for a, b, n in zip(TIMES, TIMES[1:], DURATION_NAMES)])


def _stacked_micros(fst: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Long format ``(metric, micros)`` of non-null step spans."""
    spans = F.explode(
        F.array(*[F.struct(F.lit(name).alias("metric"), micros_between(a, b).alias("micros")) for a, b, name in pairs])
    )
    return fst.select(spans.alias("s")).select("s.metric", "s.micros").where(F.col("micros").isNotNull())


def median_step_hours(fst: DataFrame) -> DataFrame:
    """Exact median of each step duration at 2 decimals, half away from zero.

    The median of an even count is the mean of the two middle values; values
    are exact microseconds. Computed by histogram narrowing (see
    ``operators.ranks``), never by gathering all values into one task.
    """
    pairs = list(zip(TIMES, TIMES[1:], MEDIAN_NAMES))
    med = twice_medians(_stacked_micros(fst, pairs), "metric", "micros")
    return med.groupBy().agg(
        *[F.max(F.when(F.col("metric") == n, round_hours_from_double_micros("twice_median"))).alias(n) for n in MEDIAN_NAMES]
    )


def approx_median_step_hours(fst: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each duration, unrounded, from a mergeable quantile sketch.

    ``percentile_approx`` with ``accuracy`` a has rank error about n / a, far
    inside a 1% rank tolerance for the default, and merges map-side.
    """
    pairs = list(zip(TIMES, TIMES[1:], MEDIAN_NAMES))
    return fst.agg(
        *[
            (F.percentile_approx(micros_between(a, b), 0.5, accuracy) / F.lit(float(MICROS_PER_HOUR))).alias(n)
            for a, b, n in pairs
        ]
    )


def conversion_by(
    fst: DataFrame,
    dim: DataFrame,
    segment: str,
    start: str = "landing_time",
    goal: str = "subscribe_time",
    top: int | None = None,
    start_label: str = "landing_users",
    goal_label: str = "subscribed_users",
    rate_label: str = "landing_to_subscribe_pct",
) -> DataFrame:
    """Start-to-goal conversion per segment of the user dimension.

    Joined on user id, a user counts once per dimension row. Goal users need not
    have the start step. With ``top``, keeps the best segments by rate
    descending (null rates first), then segment ascending (null first).
    """
    joined = fst.select("user_id", start, goal).join(dim.select("user_id", segment), "user_id")
    out = joined.groupBy(segment).agg(F.count(start).alias(start_label), F.count(goal).alias(goal_label))
    out = out.select(segment, start_label, goal_label, pct(goal_label, start_label).alias(rate_label))
    if top is not None:
        out = out.orderBy(F.col(rate_label).desc_nulls_first(), F.col(segment).asc_nulls_first()).limit(top)
    return out


def conversion_by_country(fst: DataFrame, dim: DataFrame, top: int | None = 5) -> DataFrame:
    """Landing-to-subscribe conversion of the best countries."""
    return conversion_by(fst, dim, "country", top=top)


def conversion_by_device(fst: DataFrame, dim: DataFrame) -> DataFrame:
    """Landing-to-subscribe conversion of every device type."""
    return conversion_by(fst, dim, "device_type", top=None)


def within_window(start: str, goal: str, days: int) -> Column:
    """Goal at or before start plus exactly ``days`` days; no lower bound."""
    return F.col(goal) <= F.col(start) + F.make_dt_interval(F.lit(days))


def converted_within_window(fst: DataFrame, days: int = config.CONVERSION_WINDOW_DAYS) -> DataFrame:
    """Users whose first subscribe is no later than ``days`` after their first signup.

    The bound is inclusive and has no lower end, so a subscribe before signup
    qualifies; some subscribe qualifies exactly when the first one does, so no
    join is needed.
    """
    return fst.where(
        F.col("signup_time").isNotNull() & F.col("subscribe_time").isNotNull() & within_window("signup_time", "subscribe_time", days)
    ).select("user_id", "signup_time", F.col("subscribe_time").alias("first_subscribe_time"))


def month_of(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def cohort_conversion(fst: DataFrame, days: int = config.CONVERSION_WINDOW_DAYS, latest: int | None = 12) -> DataFrame:
    """Per signup month: signups, those converted within ``days`` and their share.

    Keeps the ``latest`` months that have a cohort.
    """
    ok = F.col("subscribe_time").isNotNull() & within_window("signup_time", "subscribe_time", days)
    out = (
        fst.where(F.col("signup_time").isNotNull())
        .groupBy(month_of("signup_time").alias("signup_month"))
        .agg(F.count(F.lit(1)).alias("signed_users"), F.count_if(ok).alias("subscribed_within_30d"))
        .withColumn("pct_subscribed_within_30d", pct("subscribed_within_30d", "signed_users"))
    )
    if latest is not None:
        out = out.orderBy(F.col("signup_month").desc()).limit(latest)
    return out


def engagement_gap(fact: DataFrame, did: str = "signup", never: str = "feature_use") -> DataFrame:
    """Users who did ``did`` and never ``never``, at any time (no time limit)."""
    per_user = first_times(fact, [did, never], ["_did", "_never"])
    return per_user.agg(
        F.count_if(F.col("_did").isNotNull() & F.col("_never").isNull()).alias("users_with_no_early_engagement")
    )


def kpi_summary(fst: DataFrame) -> DataFrame:
    """Activation rate (trial users over verified users) and the exact median
    hours from signup to verification, both at 2 decimals."""
    rate = fst.agg(pct(F.count("trial_time"), F.count("verify_time")).alias("v")).select(F.lit("rate").alias("metric"), "v")
    med = twice_medians(_stacked_micros(fst, [("signup_time", "verify_time", "delay")]), "metric", "micros")
    delay = med.select("metric", round_hours_from_double_micros("twice_median").alias("v"))
    both = rate.unionByName(delay)
    return both.groupBy().agg(
        F.max(F.when(F.col("metric") == "rate", F.col("v"))).alias("activation_rate_pct"),
        F.max(F.when(F.col("metric") == "delay", F.col("v"))).alias("verification_delay_hrs"),
    )


def signup_to_subscribe(fst: DataFrame) -> DataFrame:
    """Overall signup-to-subscription rate with no window and no segment."""
    c = fst.agg(F.count("signup_time").alias("signup_users"), F.count("subscribe_time").alias("subscribed_users"))
    return c.withColumn("signup_to_subscribe_pct", pct("subscribed_users", "signup_users"))


def ordered_funnel(fact: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Strict funnel: users who did the steps in order, each at or after the previous.

    Each user-hour is reduced to its moves: how many steps are done after it by a
    user who enters it with 0, 1, 2, ... done. A user's hours are then chained in
    time order, so no task holds more of a very active user's rows than an hour.
    """
    step = (F.array_position(F.array(*map(F.lit, steps)), F.col("event_name")) - 1).cast("int")
    rows = fact.where(F.col("event_name").isin(list(steps))).select(
        "user_id", hour_chunk("event_ts_utc").alias("_hour"), F.struct("event_ts_utc", step.alias("step")).alias("_did")
    )
    # Sorted by time, then step: steps done at the same time count in the funnel's order.
    hours = rows.groupBy("user_id", "_hour").agg(F.array_sort(F.collect_set("_did")).alias("_did"))
    moves = F.array(
        *[F.aggregate("_did", F.lit(k), lambda done, did: done + (did.step == done).cast("int")) for k in range(len(steps) + 1)]
    )
    users = hours.select("user_id", F.struct("_hour", moves.alias("moves")).alias("_moved")).groupBy("user_id").agg(
        F.aggregate(F.array_sort(F.collect_list("_moved")), F.lit(0), lambda done, hour: F.get(hour.moves, done)).alias("_done")
    )
    counts = users.agg(*[F.count_if(F.col("_done") >= k).alias(f"_{k}") for k in range(1, len(steps) + 1)])
    out = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("step_number"), F.lit(s).alias("event_name"), F.col(f"_{k}").alias("users"))
                    for k, s in enumerate(steps, start=1)
                ]
            )
        )
    )
    # Five rows: the running comparisons need no partitioning.
    w = Window.partitionBy(F.lit(0)).orderBy("step_number")
    return out.select(
        F.col("step_number").cast("int"),
        "event_name",
        "users",
        pct("users", F.lag("users").over(w)).alias("pct_of_previous"),
        pct("users", F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("pct_of_first"),
    )


def funnel_by_segment_month(fact: DataFrame) -> DataFrame:
    """Funnel counts by landing month, country and device, each user once.

    A user's segment is the country and device of their landing row at the
    first landing time (ties: smallest event id, then country, then device,
    nulls first), found with a struct minimum in the same per-user
    aggregation as the step times.
    """
    name = F.col("event_name")
    landing = F.when(name == "landing_page", F.struct("event_ts_utc", "event_id", "country", "device_type"))
    per_user = fact.groupBy("user_id").agg(
        F.min(landing).alias("_land"),
        F.min(F.when(name == "signup", F.col("event_ts_utc"))).alias("_signup"),
        F.min(F.when(name == "subscribe", F.col("event_ts_utc"))).alias("_sub"),
    )
    return (
        per_user.where(F.col("_land").isNotNull())
        .groupBy(
            F.trunc(F.to_date("_land.event_ts_utc"), "month").alias("landing_month"),
            F.col("_land.country").alias("country"),
            F.col("_land.device_type").alias("device_type"),
        )
        .agg(F.count(F.lit(1)).alias("landing_users"), F.count("_signup").alias("signup_users"), F.count("_sub").alias("subscribed_users"))
        .withColumn("landing_to_subscribe_pct", pct("subscribed_users", "landing_users"))
    )


def step_conversion_windows(fst: DataFrame, windows: Sequence[int] = (1, 7, 30), steps: Sequence[str] = STEPS) -> DataFrame:
    """Share of users converting between consecutive steps within each window.

    Converted means the next step's first time is at or after this step's and
    at most ``window`` days later, both ends inclusive.
    """
    aggs, specs = [], []
    for i, (a, b) in enumerate(zip(TIMES, TIMES[1:])):
        aggs.append(F.count(a).alias(f"_base{i}"))
        for wd in windows:
            ok = (F.col(b) >= F.col(a)) & (F.col(b) <= F.col(a) + F.make_dt_interval(F.lit(wd)))
            aggs.append(F.count_if(ok).alias(f"_c{i}_{wd}"))
            specs.append((steps[i], steps[i + 1], wd, f"_base{i}", f"_c{i}_{wd}"))
    one = fst.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("from_step"), F.lit(t).alias("to_step"), F.lit(wd).alias("window_days"),
                    F.col(base).alias("base_users"), F.col(conv).alias("converted_users"),
                )
                for f, t, wd, base, conv in specs
            ]
        )
    )
    return one.select(rows.alias("r")).select(
        "r.from_step", "r.to_step", "r.window_days", "r.base_users", "r.converted_users",
        pct("r.converted_users", "r.base_users").alias("conversion_pct"),
    )


HISTOGRAM_BUCKETS = (
    ("negative", None, 0),
    ("under_1h", 0, 1),
    ("1h_to_1d", 1, 24),
    ("1d_to_7d", 24, 168),
    ("7d_to_30d", 168, 720),
    ("over_30d", 720, None),
)


def time_to_convert_histogram(fst: DataFrame) -> DataFrame:
    """Users by hours from first signup to first subscribe, in six fixed buckets."""
    d = micros_between("signup_time", "subscribe_time")
    both = fst.where(F.col("signup_time").isNotNull() & F.col("subscribe_time").isNotNull()).select(d.alias("d"))
    conds = []
    for label, lo, hi in HISTOGRAM_BUCKETS:
        c = F.lit(True)
        if lo is not None:
            c = c & (F.col("d") >= F.lit(lo * MICROS_PER_HOUR))
        if hi is not None:
            c = c & (F.col("d") < F.lit(hi * MICROS_PER_HOUR))
        conds.append(F.count_if(c).alias(label))
    one = both.agg(F.count(F.lit(1)).alias("_all"), *conds)
    rows = F.explode(
        F.array(*[F.struct(F.lit(lab).alias("bucket"), F.lit(i + 1).alias("bucket_order"), F.col(lab).alias("users")) for i, (lab, _, _) in enumerate(HISTOGRAM_BUCKETS)])
    )
    return one.select("_all", rows.alias("r")).select("r.bucket", "r.bucket_order", "r.users", pct("r.users", "_all").alias("pct_of_users"))


def cohort_funnel_matrix(fact: DataFrame, steps: Sequence[str] = STEPS, cancel: str = "cancel") -> DataFrame:
    """Per signup month, how many of the month's signups reached each later step or cancelled."""
    fst = first_times(fact, list(steps) + [cancel], list(TIMES) + ["_cancel"])
    return (
        fst.where(F.col("signup_time").isNotNull())
        .groupBy(month_of("signup_time").alias("signup_month"))
        .agg(
            F.count(F.lit(1)).alias("signed_users"),
            F.count("verify_time").alias("verified_users"),
            F.count("trial_time").alias("trial_users"),
            F.count("subscribe_time").alias("subscribed_users"),
            F.count("_cancel").alias("cancelled_users"),
        )
        .withColumn("subscribe_pct", pct("subscribed_users", "signed_users"))
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_time_to_convert_quantiles(fst: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of hours from first signup to first subscribe.

    One mergeable ``percentile_approx`` sketch; each answer is an observed
    value. Always one row per quantile, null when no user has both steps.
    """
    d = micros_between("signup_time", "subscribe_time")
    one = fst.where(F.col("signup_time").isNotNull() & F.col("subscribe_time").isNotNull()).agg(
        F.percentile_approx(d, list(quantiles), accuracy).alias("_q")
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(q).alias("quantile"), (F.element_at("_q", i + 1) / F.lit(float(MICROS_PER_HOUR))).alias("hours_approx"))
                for i, q in enumerate(quantiles)
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.quantile", "r.hours_approx")

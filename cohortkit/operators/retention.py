"""Retention and activity reports.

Activity is an engagement event (login, feature use, trial start, subscribe
by default); a signup is not activity. Daily retention divides by the users
active on day 0, not by the cohort size, so rates can exceed 100% or be null,
and "day N" means active on exactly that calendar day. Dates are the calendar
dates of the zone-less timestamps as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.functions import pct

OFFSETS = config.RETENTION_OFFSETS


def daily_activity(fact: DataFrame, engaged: Sequence[str] = config.ENGAGEMENT_EVENTS) -> DataFrame:
    """Distinct (user, calendar date) pairs with an engagement event."""
    return (
        fact.where(F.col("event_name").isin(list(engaged)))
        .select("user_id", F.to_date("event_ts_utc").alias("activity_date"))
        .distinct()
    )


def signup_cohort(fact: DataFrame, anchor: str = "signup") -> DataFrame:
    """Each user's signup date (the date of their first signup); others omitted."""
    return (
        fact.where(F.col("event_name") == anchor)
        .groupBy("user_id")
        .agg(F.to_date(F.min("event_ts_utc")).alias("signup_date"))
    )


def activity_offsets(cohort: DataFrame, activity: DataFrame) -> DataFrame:
    """Signed calendar days from signup to each active date of signed-up users."""
    return cohort.join(activity, "user_id").select(
        "user_id", "signup_date", "activity_date", F.datediff("activity_date", "signup_date").alias("day_number")
    )


def _on_day(n: int) -> Column:
    return F.col("day_number") == n


def retention_matrix(offsets: DataFrame, days: Sequence[int] = OFFSETS, latest: int | None = 30) -> DataFrame:
    """Per signup date: users active on day 0 and on each day N, and rates against day 0.

    ``activity_offsets`` is unique per (user, date), so counting rows with a
    given day number counts distinct users, with no ``Expand``. A cohort
    none of whose users was ever active is absent. Keeps the ``latest`` dates.
    """
    out = offsets.groupBy("signup_date").agg(
        F.count_if(_on_day(0)).alias("d0_users"), *[F.count_if(_on_day(n)).alias(f"d{n}_retained") for n in days]
    )
    out = out.select(
        "signup_date",
        "d0_users",
        *[f"d{n}_retained" for n in days],
        *[pct(f"d{n}_retained", "d0_users").alias(f"d{n}_retention_pct") for n in days],
    )
    if latest is not None:
        out = out.orderBy(F.col("signup_date").desc()).limit(latest)
    return out


def retention_by(offsets: DataFrame, dim: DataFrame, segment: str, days: Sequence[int] = OFFSETS, with_base: bool = False) -> DataFrame:
    """Day-N retention per segment of the user dimension, pooled over cohorts.

    A user counts once in each segment value they were seen with: the
    distinct (user, segment) pairs are joined, and ``(user, date)`` rows stay
    unique within a segment.
    """
    pairs = dim.select("user_id", segment).distinct()
    joined = offsets.select("user_id", "day_number").join(pairs, "user_id")
    out = joined.groupBy(segment).agg(
        F.count_if(_on_day(0)).alias("d0_users"), *[F.count_if(_on_day(n)).alias(f"_d{n}") for n in days]
    )
    base = ["d0_users"] if with_base else []
    return out.select(segment, *base, *[pct(f"_d{n}", "d0_users").alias(f"d{n}_retention_pct") for n in days])


def retention_curve(offsets: DataFrame, cohort: DataFrame, max_day: int = 30) -> DataFrame:
    """Pooled retention for each day 0..max_day, against day-0 actives and the cohort.

    Always ``max_day + 1`` rows: the day numbers come from a generated
    sequence, and the counts from one pass over the offsets.
    """
    counts = (
        offsets.where((F.col("day_number") >= 0) & (F.col("day_number") <= max_day))
        .groupBy("day_number")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohort_size = cohort.agg(F.count(F.lit(1)).alias("_cohort"))
    days = cohort_size.select("_cohort", F.explode(F.sequence(F.lit(0), F.lit(max_day))).alias("day_number"))
    curve = days.join(counts, "day_number", "left").withColumn("active_users", F.coalesce("active_users", F.lit(0)))
    day0 = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("_cohort"))
    return curve.select(
        F.col("day_number").cast("int").alias("day_number"),
        F.col("active_users").cast("long").alias("active_users"),
        pct("active_users", day0).alias("pct_of_day0"),
        pct("active_users", "_cohort").alias("pct_of_cohort"),
    )


def weekly_cohort_retention(offsets: DataFrame, cohort: DataFrame) -> DataFrame:
    """Weekly signup cohorts (Monday on or before signup) by week since signup.

    Only non-negative day numbers count; ``week_number = day_number // 7``.
    """
    week = F.next_day(F.date_sub("signup_date", 7), "Mon")
    sizes = cohort.groupBy(week.alias("signup_week")).agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        offsets.where(F.col("day_number") >= 0)
        .select("user_id", week.alias("signup_week"), F.floor(F.col("day_number") / 7).cast("int").alias("week_number"))
        .groupBy("signup_week", "week_number")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return active.join(sizes, "signup_week").select(
        "signup_week", "week_number", "cohort_users", "active_users", pct("active_users", "cohort_users").alias("retention_pct")
    )


def rolling_retention(offsets: DataFrame, cohort: DataFrame, days: Sequence[int] = OFFSETS) -> DataFrame:
    """Per daily cohort, users active on day N or any later day, for each N.

    Uses each user's last day number, so every cohort user is counted once
    without distinct counts; cohorts never active show zeros.
    """
    last = offsets.groupBy("user_id").agg(F.max("day_number").alias("_last"))
    users = cohort.join(last, "user_id", "left")
    out = users.groupBy("signup_date").agg(
        F.count(F.lit(1)).alias("cohort_users"), *[F.count_if(F.col("_last") >= n).alias(f"d{n}_rolling") for n in days]
    )
    return out.select(
        "signup_date",
        "cohort_users",
        *[f"d{n}_rolling" for n in days],
        *[pct(f"d{n}_rolling", "cohort_users").alias(f"d{n}_rolling_pct") for n in days],
    )


def active_users_daily(activity: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """DAU, WAU (7 dates ending at the date), MAU (30 dates) and stickiness.

    Per user, runs of active dates closer than the window merge into one
    covered span; each span adds one user from its first date until the
    window has passed its last date. Summing these +1/-1 steps by date and
    taking a running total over dates gives the exact distinct count, with no
    per-date fan-out. The per-user window is bounded by the number of
    calendar dates, and the final running total runs over dates only.
    """
    w_user = Window.partitionBy("user_id").orderBy("activity_date")

    def steps(width: int, label: str) -> DataFrame:
        prev = F.lag("activity_date").over(w_user)
        nxt = F.lead("activity_date").over(w_user)
        marked = activity.select(
            "activity_date",
            (prev.isNull() | (F.datediff("activity_date", prev) >= width)).alias("_opens"),
            (nxt.isNull() | (F.datediff(nxt, "activity_date") >= width)).alias("_closes"),
        )
        opens = marked.where("_opens").select(F.col("activity_date").alias("d"), F.lit(1).alias("step"))
        closes = marked.where("_closes").select(F.date_add("activity_date", width).alias("d"), F.lit(-1).alias("step"))
        return opens.unionByName(closes).groupBy("d").agg(F.sum("step").alias(label))

    dau = activity.groupBy("activity_date").agg(F.count(F.lit(1)).alias("dau"))
    # Every active date gets a row, so the running totals are defined on all of them.
    zero = dau.select(F.col("activity_date").alias("d"), F.lit(0).cast("long").alias("_w"), F.lit(0).cast("long").alias("_m"))
    deltas = (
        steps(week, "_w").select("d", "_w", F.lit(0).cast("long").alias("_m"))
        .unionByName(steps(month, "_m").select("d", F.lit(0).cast("long").alias("_w"), "_m"))
        .unionByName(zero)
        .groupBy("d")
        .agg(F.sum("_w").alias("_w"), F.sum("_m").alias("_m"))
    )
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = deltas.select(
        F.col("d").alias("activity_date"),
        F.sum(F.coalesce("_w", F.lit(0))).over(running).alias("wau"),
        F.sum(F.coalesce("_m", F.lit(0))).over(running).alias("mau"),
    )
    return dau.join(totals, "activity_date").select(
        "activity_date", "dau", F.col("wau").cast("long"), F.col("mau").cast("long"), pct("dau", "mau").alias("stickiness_pct")
    )


def approx_distinct_users_daily(fact: DataFrame, rsd: float = 0.01, exact_to: int = 20) -> DataFrame:
    """Distinct users per event date, estimated by a HyperLogLog++ sketch.

    Sketches merge map-side, so no (date, user) pairs are shuffled. At the
    default relative standard deviation of 1% estimates stay well within a 5%
    error. Dates whose estimate is at most twice ``exact_to`` are counted
    exactly instead; only their few rows are shuffled.
    """
    events = fact.select(F.to_date("event_ts_utc").alias("event_date"), "user_id")
    sketched = events.groupBy("event_date").agg(F.approx_count_distinct("user_id", rsd).alias("users_approx"))
    few = sketched.where(F.col("users_approx") <= 2 * exact_to).select("event_date")
    exact = events.join(few, "event_date", "left_semi").groupBy("event_date").agg(F.count_distinct("user_id").alias("_exact"))
    return sketched.join(exact, "event_date", "left").select("event_date", F.coalesce("_exact", "users_approx").alias("users_approx"))


def weekly_active_users_by_segment(fact: DataFrame, engaged: Sequence[str]) -> DataFrame:
    """Active users per week, country and device, beside those of the week before.

    A segment that was active in the week before but not in this one shows with
    zero users. Weeks begin on Monday; null is a country or device like any other.
    """
    segment = ["week_start", "country", "device_type"]
    active = fact.where(F.col("event_name").isin(*engaged)).withColumn("week_start", F.trunc(F.to_date("event_ts_utc"), "week"))
    users = active.select(*segment, "user_id").distinct().groupBy(*segment).agg(F.count("*").alias("users"))
    none = F.lit(0).cast("long")
    both = users.select(*segment, F.col("users").alias("now"), none.alias("before")).unionByName(
        users.select(F.date_add("week_start", 7).alias("week_start"), "country", "device_type", none.alias("now"), F.col("users").alias("before"))
    )
    both = both.groupBy(*segment).agg(F.sum("now").alias("active_users"), F.sum("before").alias("previous_users"))
    change = F.col("active_users") - F.col("previous_users")
    rate = pct(F.abs(change), "previous_users")
    return both.select(*segment, "active_users", "previous_users", change.alias("change"), F.when((change < 0) & (rate > 0), -rate).otherwise(rate).alias("change_pct"))

"""Revenue and subscription reports from settled payments.

Periods are swept, not spelled out: a paid period is a rise in the month or on
the day it starts and a fall when it ends. What a user pays is added up per
month or day first, so a user with very many payments is no larger than the
calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import config


def monthly_recurring_revenue(payments: DataFrame) -> DataFrame:
    """Recurring revenue per calendar month, and what moved it since the month before.

    A payment counts with its amount per month, in whole cents, in each month of
    its period. ``new`` is what users pay who paid nothing the month before,
    ``expansion`` and ``contraction`` are the rises and falls of the others, and
    ``churned`` is what users paid who pay nothing now. One row per month from the
    first to the last charge; no payments, no rows.
    """
    start = F.trunc("charged_at", "month")
    amount = F.floor(F.col("amount_cents") / F.col("period_months")).cast("long")
    turns = F.array(F.struct(start.alias("month"), amount.alias("change")), F.struct(F.add_months(start, F.col("period_months")).alias("month"), (-amount).alias("change")))
    changes = payments.select("user_id", F.explode(turns).alias("t")).groupBy("user_id", "t.month").agg(F.sum("t.change").alias("change")).where("change <> 0")
    now = F.sum("change").over(Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    levels = changes.withColumn("now", now).withColumn("before", F.col("now") - F.col("change"))
    total = lambda condition, value: F.sum(F.when(F.expr(condition), F.expr(value)).otherwise(0))
    moves = levels.groupBy("month").agg(
        total("before = 0", "1").alias("joined"),
        total("now = 0", "1").alias("left"),
        total("before = 0", "now").alias("new_cents"),
        total("before > 0 and now > before", "change").alias("expansion_cents"),
        total("now > 0 and now < before", "-change").alias("contraction_cents"),
        total("now = 0", "before").alias("churned_cents"),
    )
    months = payments.agg(F.min(start).alias("first"), F.max(start).alias("last")).select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    parts = ["new_cents", "expansion_cents", "contraction_cents", "churned_cents"]
    filled = months.join(moves, "month", "left").na.fill(0)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    return filled.select(
        "month",
        F.sum(F.col("joined") - F.col("left")).over(so_far).alias("subscribers"),
        F.sum(F.expr("new_cents + expansion_cents - contraction_cents - churned_cents")).over(so_far).alias("mrr_cents"),
        *parts,
    )


def cohort_lifetime_value(payments: DataFrame, cohort: DataFrame) -> DataFrame:
    """Revenue to date of each signup month's users, for each month since signup.

    ``cohort`` has each user's ``signup_date``. Cohorts run from their signup month to
    the month of the last charge, months without payments included. Payments from
    before the signup month count from month 0 on. Users without a signup are left out.
    """
    signup, charged = F.trunc("signup_date", "month"), F.trunc("charged_at", "month")
    last = payments.agg(F.max(charged)).scalar()
    members = cohort.select("user_id", signup.alias("signup_month"))
    sizes = members.groupBy("signup_month").agg(F.count("*").alias("cohort_users"))
    months = F.months_between(last, "signup_month").cast("int")
    grid = sizes.where(F.col("signup_month") <= last).select("signup_month", "cohort_users", F.explode(F.sequence(F.lit(0), months)).alias("month_number"))
    paid = payments.groupBy("user_id", charged.alias("month")).agg(F.sum("amount_cents").alias("cents"))
    paid = paid.withColumn("first", F.col("month") == F.min("month").over(Window.partitionBy("user_id")))
    number = F.greatest(F.lit(0), F.months_between("month", "signup_month").cast("int")).alias("month_number")
    steps = paid.join(members, "user_id").groupBy("signup_month", number).agg(F.count_if("first").alias("payers"), F.sum("cents").alias("cents"))
    to_date = Window.partitionBy("signup_month").orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    found = grid.join(steps, ["signup_month", "month_number"], "left").select(
        "signup_month",
        "month_number",
        "cohort_users",
        F.sum(F.coalesce("payers", F.lit(0))).over(to_date).alias("paying_users"),
        F.sum(F.coalesce("cents", F.lit(0))).over(to_date).alias("revenue_cents"),
    )
    return found.withColumn("value_per_user_cents", F.col("revenue_cents") / F.col("cohort_users"))


def subscription_payment_audit(fact: DataFrame, payments: DataFrame, first: dt.date = dt.date(2024, 1, 1), last: dt.date = config.CHURN_AS_OF) -> DataFrame:
    """Days from ``first`` to ``last`` that each user was subscribed, had paid for, or only one of both.

    A user is subscribed on a date if their latest subscribe or cancel up to its end is
    a subscribe; at equal times the cancel counts. A payment covers its period from the
    day of the charge. Users with neither kind of day are left out.
    """
    name, day = F.col("event_name"), F.to_date("event_ts_utc").alias("day")
    turns = fact.where(name.isin("subscribe", "cancel")).groupBy("user_id", day).agg(F.max(F.struct("event_ts_utc", (name == "cancel").alias("cancel"))).alias("latest"))
    states = turns.select("user_id", "day", (~F.col("latest.cancel")).alias("subscribed"), F.lit(0).alias("change"))
    start = F.to_date("charged_at")
    edges = F.array(F.struct(start.alias("day"), F.lit(1).alias("change")), F.struct(F.add_months(start, F.col("period_months")).alias("day"), F.lit(-1).alias("change")))
    covers = payments.select("user_id", F.explode(edges).alias("e")).select("user_id", "e.day", F.lit(None).cast("boolean").alias("subscribed"), "e.change")
    days = states.unionByName(covers).groupBy("user_id", "day").agg(F.max("subscribed").alias("subscribed"), F.sum("change").alias("change"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    end = F.lit(last + dt.timedelta(days=1))
    stretches = days.select(
        "user_id",
        F.coalesce(F.last("subscribed", ignorenulls=True).over(by_day), F.lit(False)).alias("subscribed"),
        (F.sum("change").over(by_day) > 0).alias("paid"),
        F.greatest(F.lit(0), F.datediff(F.least(end, F.lead("day").over(by_day)), F.greatest(F.lit(first), "day"))).cast("long").alias("days"),
    )
    total = lambda condition: F.sum(F.when(F.expr(condition), F.col("days")).otherwise(0))
    found = stretches.groupBy("user_id").agg(
        total("subscribed").alias("subscribed_days"),
        total("paid").alias("paid_days"),
        total("subscribed and not paid").alias("unpaid_days"),
        total("paid and not subscribed").alias("unsubscribed_paid_days"),
    )
    return found.where("subscribed_days > 0 or paid_days > 0")


def subscription_survival_curve(spans: DataFrame, as_of: dt.date = config.CHURN_AS_OF) -> DataFrame:
    """Share of subscriptions expected to outlast each number of days (product-limit estimate).

    ``spans`` has subscribe_time and cancel_time, null while a subscription runs; one
    that still runs on ``as_of`` counts as at risk up to its length so far. One row per
    length at which a subscription was cancelled.
    """
    length = F.datediff(F.coalesce(F.to_date("cancel_time"), F.lit(as_of)), F.to_date("subscribe_time"))
    ends = spans.groupBy(length.alias("day_number")).agg(F.count("*").alias("ended"), F.count("cancel_time").alias("cancelled"))
    longer = Window.orderBy(F.col("day_number").desc())  # one row per length
    steps = ends.withColumn("at_risk", F.sum("ended").over(longer)).where("cancelled > 0")
    outlast = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(Window.orderBy("day_number").rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("day_number", "at_risk", "cancelled", outlast.alias("survival_rate"))

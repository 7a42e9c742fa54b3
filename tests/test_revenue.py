"""Revenue and subscription reports against plain loops over small payments."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cohortkit.operators import churn, revenue
from cohortkit.plans import revenue as plans

PAYMENTS = "payment_id long, user_id long, plan_type string, amount_cents long, period_months int, charged_at timestamp_ntz"


def month_of(i):
    return dt.date(i // 12, i % 12 + 1, 1)


def made_payments(seed, n=120):
    """Payments made up for the test: yearly and monthly ones, overlaps, pauses, and one user with many."""
    rng = random.Random(seed)
    for i in range(n):
        user = 1 if rng.random() < 0.3 else rng.randrange(2, 25)
        when = dt.datetime(2024, 1, 31, 23, 59) + dt.timedelta(days=rng.randrange(400))
        yield i, user, "pro", rng.choice([7, 900, 1000, 12005]), rng.choice([1, 1, 12]), when


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_recurring_revenue_equals_a_loop_over_months(spark, seed):
    rows = list(made_payments(seed, 60 * seed))
    pays = defaultdict(Counter)
    for _, user, _, cents, period, when in rows:
        for k in range(period):
            pays[when.year * 12 + when.month - 1 + k][user] += cents // period
    charged = [r[5].year * 12 + r[5].month - 1 for r in rows]
    expected = []
    for m in range(min(charged), max(charged) + 1):
        pairs = [(pays[m][u], pays[m - 1][u]) for u in range(30)]
        expected.append((month_of(m), sum(a > 0 for a, _ in pairs), sum(a for a, _ in pairs), sum(a for a, b in pairs if not b), sum(a - b for a, b in pairs if a > b > 0), sum(b - a for a, b in pairs if b > a > 0), sum(b for a, b in pairs if not a)))
    got = revenue.monthly_recurring_revenue(spark.createDataFrame(rows, PAYMENTS)).orderBy("month").collect()
    assert [tuple(r) for r in got] == expected


def test_lifetime_value_equals_a_loop_over_cohorts(spark):
    rows = list(made_payments(5))
    signups = {u: dt.date(2023, 11, 3) + dt.timedelta(days=37 * (u % 14)) for u in range(1, 40) if u % 6} | {99: dt.date(2031, 1, 1)}
    index = lambda d: d.year * 12 + d.month - 1
    last = max(index(r[5]) for r in rows)
    expected = set()
    for m in {index(d) for d in signups.values()}:
        users = {u for u, d in signups.items() if index(d) == m}
        for n in range(last - m + 1):
            paid = [r for r in rows if r[1] in users and index(r[5]) <= m + n]
            expected.add((month_of(m), n, len(users), len({r[1] for r in paid}), sum(r[3] for r in paid), sum(r[3] for r in paid) / len(users)))
    got = revenue.cohort_lifetime_value(spark.createDataFrame(rows, PAYMENTS), spark.createDataFrame(list(signups.items()), "user_id long, signup_date date"))
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)


def test_survival_equals_a_product_over_days(spark, sf0001):
    as_of = dt.date(2024, 11, 30)
    rng = random.Random(4)
    spans = [(i, dt.datetime(2024, 1, 1, 12) + dt.timedelta(hours=rng.randrange(6000))) for i in range(80)]
    spans = [(i, a, None if i % 3 else a + dt.timedelta(hours=rng.randrange(1500))) for i, a in spans]
    length = {i: ((b or dt.datetime(2024, 11, 30)).date() - a.date()).days for i, a, b in spans}
    rate, expected = 1.0, []
    for day in sorted({length[i] for i, _, b in spans if b}):
        at_risk, ended = sum(n >= day for n in length.values()), sum(length[i] == day for i, _, b in spans if b)
        rate *= 1 - ended / at_risk
        expected.append((day, at_risk, ended, pytest.approx(rate)))
    got = revenue.subscription_survival_curve(spark.createDataFrame(spans, "user_id long, subscribe_time timestamp_ntz, cancel_time timestamp_ntz"), as_of)
    assert [tuple(r) for r in got.orderBy("day_number").collect()] == expected
    rates = [r.survival_rate for r in plans.subscription_survival_curve(spark, sf0001).orderBy("day_number").collect()]
    assert rates and all(0 <= b <= a <= 1 for a, b in zip(rates, rates[1:], strict=False))


def test_reports_without_payments(spark):
    none = spark.createDataFrame([], PAYMENTS)
    cohort = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "user_id long, signup_date date")
    assert revenue.monthly_recurring_revenue(none).count() == revenue.cohort_lifetime_value(none, cohort).count() == 0

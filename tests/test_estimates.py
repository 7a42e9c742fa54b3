"""Quantile estimates against exact ranks, and reach probabilities against repeated multiplication."""

from __future__ import annotations

import bisect
import random

import pytest

from cohortkit.operators import funnel, journeys

HOUR = 3600.0


def _step_times(spark, hours):
    """Users whose funnel steps follow each other after the given hours (None: the step never came)."""
    rows = []
    for user, gap in enumerate(hours):
        seconds = [i * HOUR * gap if gap is not None else (0.0 if i == 0 else None) for i in range(len(funnel.TIMES))]
        rows.append((user, *seconds))
    frame = spark.createDataFrame(rows, "user_id long, " + ", ".join(f"{c} double" for c in funnel.TIMES))
    return frame.selectExpr("user_id", *[f"cast(timestamp_micros(cast({c} * 1000000 as long)) as timestamp_ntz) as {c}" for c in funnel.TIMES])


def _rank_error(values, found, share):
    """How far the rank of ``found`` lies from ``share``, as a share of all values."""
    low, high = bisect.bisect_left(values, found - 1e-6), bisect.bisect_right(values, found + 1e-6)
    assert high > low, "an estimate is one of the values"
    return max(0.0, low / len(values) - share, share - high / len(values))


def test_estimated_quantiles_lie_near_their_ranks(spark):
    draw = random.Random(3)
    hours = [round(draw.expovariate(0.1), 3) for _ in range(20_000)]
    steps = _step_times(spark, hours + [None] * 500).cache()
    row = funnel.approx_median_step_hours(steps).first()
    assert all(_rank_error(sorted(hours), value, 0.5) < 0.005 for value in row)
    signup_to_subscribe = sorted(3 * h for h in hours)
    found = funnel.approx_time_to_convert_quantiles(steps).collect()
    assert [r.quantile for r in found] == list(funnel.QUANTILES)
    assert all(_rank_error(signup_to_subscribe, r.hours_approx, r.quantile) < 0.005 for r in found)
    nobody = funnel.approx_time_to_convert_quantiles(steps.limit(0)).collect()
    assert [r.hours_approx for r in nobody] == [None] * len(funnel.QUANTILES)


def test_reach_probability_equals_repeated_multiplication(spark):
    draw = random.Random(5)
    names = ["a", "b", "c", "d", "subscribe"]
    shares = {}
    for name in names:
        weights = [draw.random() for _ in range(len(names) + 1)]
        for to, weight in zip([*names, journeys.END], weights, strict=True):
            shares[name, to] = weight / sum(weights)
    # Two events that only follow each other never reach the goal.
    shares |= {("lost", "loop"): 1.0, ("loop", "lost"): 1.0}
    reach = dict.fromkeys({name for name, _ in shares} | {journeys.END}, 0.0) | {"subscribe": 1.0}
    for _ in range(2000):
        reach |= {name: sum(s * reach[to] for (start, to), s in shares.items() if start == name) for name in reach if name not in ("subscribe", journeys.END)}
    transitions = spark.createDataFrame([(*pair, s) for pair, s in shares.items()], "from_event string, to_event string, share double")
    found = {r.event_name: r.reach_subscribe_prob for r in journeys.step_reach_probability(transitions).collect()}
    assert found == pytest.approx({name: reach[name] for name, _ in shares}, abs=1e-9)

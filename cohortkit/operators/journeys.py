"""Event-to-event journeys and a Markov view of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.ordered import with_chunk, with_neighbours

END = "end"


def journey_transitions(fact: DataFrame) -> DataFrame:
    """Counts of which event follows which, per user in time order, with shares.

    Events are the distinct (user, event id, name, time) of the staged rows,
    ordered by time, event id and name; each user's last event is followed by
    ``end``. ``share`` divides by all transitions leaving the same event.
    """
    events = fact.select("user_id", "event_id", "event_name", "event_ts_utc").distinct()
    order = ["event_ts_utc", "event_id", "event_name"]
    df = with_neighbours(with_chunk(events, "event_ts_utc"), "user_id", order, ["event_name"], prev=False, nxt=True)
    steps = df.select(
        "user_id", F.col("event_name").alias("from_event"), F.coalesce("next_event_name", F.lit(END)).alias("to_event")
    )
    counts = steps.groupBy("from_event", "to_event").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("users")
    )
    # One row per (from, to) pair of event names: bounded by the vocabulary.
    leaving = F.sum("transitions").over(Window.partitionBy("from_event"))
    return counts.withColumn("share", F.col("transitions") / leaving)


def step_reach_probability(transitions: DataFrame, goal: str = "subscribe") -> DataFrame:
    """Probability of eventually reaching ``goal`` from each event, as a Markov chain.

    States are the event names and ``end``; ``goal`` and ``end`` absorb. The
    result is the least non-negative solution of ``reach(s) = sum_t share(s, t)
    reach(t)``: zero for states that cannot reach the goal, and for the others
    the solution of a linear system. The transition table has one row per pair
    of event names, so the solve runs on a small matrix in one pandas task.
    """
    import numpy as np
    import pandas as pd

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        names = sorted(set(pdf["from_event"]) | set(pdf["to_event"]))
        idx = {s: i for i, s in enumerate(names)}
        p = np.zeros((len(names), len(names)))
        for f, t, s in zip(pdf["from_event"], pdf["to_event"], pdf["share"]):
            p[idx[f], idx[t]] += s
        absorbing = {goal, END}
        # States from which the goal is reachable along positive-share edges.
        can = {goal} if goal in idx else set()
        changed = True
        while changed:
            changed = False
            for s in names:
                if s not in can and s not in absorbing and any(p[idx[s], idx[t]] > 0 for t in can):
                    can.add(s)
                    changed = True
        reach = {s: 0.0 for s in names}
        if goal in idx:
            reach[goal] = 1.0
        live = [s for s in names if s in can and s not in absorbing]
        if live:
            li = [idx[s] for s in live]
            q = p[np.ix_(li, li)]
            b = p[li, idx[goal]]
            x = np.linalg.solve(np.eye(len(li)) - q, b)
            for s, v in zip(live, x):
                reach[s] = float(min(max(v, 0.0), 1.0))
        froms = sorted(set(pdf["from_event"]))
        return pd.DataFrame({"event_name": froms, "reach_subscribe_prob": [reach[s] for s in froms]})

    return (
        transitions.select(F.lit(0).alias("_g"), "from_event", "to_event", "share")
        .groupBy("_g")
        .applyInPandas(solve, "event_name string, reach_subscribe_prob double")
    )

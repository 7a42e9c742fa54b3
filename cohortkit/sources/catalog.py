"""The event catalog as operator parameters.

The catalog is a fixed dimension of a handful of rows (one per known event
name). It is read once into plain Python lists that the operators take as
arguments, so every filter on event names stays a literal ``IN`` list that
Catalyst can fold and push down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortkit import config


@dataclass(frozen=True)
class EventVocabulary:
    known: tuple[str, ...] = config.KNOWN_EVENTS
    steps: tuple[str, ...] = config.FUNNEL_STEPS
    engaged: tuple[str, ...] = config.ENGAGEMENT_EVENTS
    plan_setters: tuple[tuple[str, str], ...] = config.PLAN_SETTERS


def vocabulary(catalog: DataFrame) -> EventVocabulary:
    """Known names, funnel steps in order, engagement names and plan setters."""
    rows = catalog.select("event_name", "funnel_step", "is_engagement", "sets_plan").collect()
    known = tuple(sorted(r.event_name for r in rows))
    steps = tuple(r.event_name for r in sorted((r for r in rows if r.funnel_step is not None), key=lambda r: r.funnel_step))
    engaged = tuple(sorted(r.event_name for r in rows if r.is_engagement))
    # Plans rank in funnel order of the events that start them (free < basic < pro).
    setting = sorted(
        (r for r in rows if r.sets_plan is not None),
        key=lambda r: (r.funnel_step is None, r.funnel_step or 0, r.event_name),
    )
    setters = tuple((r.event_name, r.sets_plan) for r in setting)
    return EventVocabulary(known=known, steps=steps, engaged=engaged, plan_setters=setters)

"""Column expressions shared by the operators: rates, rounding, time spans and text."""

from cohortkit.functions.metrics import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    hours_between,
    micros_between,
    pct,
    round_hours_from_double_micros,
)
from cohortkit.functions.text import normalise_name, trim_spaces

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "MICROS_PER_MINUTE",
    "hours_between",
    "micros_between",
    "normalise_name",
    "pct",
    "round_hours_from_double_micros",
    "trim_spaces",
]

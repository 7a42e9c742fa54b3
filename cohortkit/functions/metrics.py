"""Rates, exact rounding and exact time spans as Spark column expressions.

Spark's ``round`` works on the binary double and can round 1.005 down; the
reports need decimal rounding half away from zero. Everything here is
therefore written with integer arithmetic on counts and microseconds, which
stays exact and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pct(n: Column | str, d: Column | str) -> Column:
    """``100 * n / d`` rounded half away from zero to 2 decimals, as a double.

    Null when ``d`` is 0 or null, or when ``n`` is null. Meant for counts
    (``n >= 0``, ``d > 0``): ``floor((20000 n + d) / (2 d)) / 100`` is the
    half-up rounding of ``10000 n / d`` and is exact for any realistic count.
    """
    n, d = _c(n), _c(d)
    hundredths = F.floor(F.try_divide(n * F.lit(20000) + d, d * F.lit(2)))
    return F.when(d != 0, hundredths / F.lit(100.0))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``end`` (``end - start``).

    Works on ``timestamp_ntz`` without any time-zone conversion, so the
    session zone and daylight saving never change the result.
    """
    span = _c(end) - _c(start)
    return (span.cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed, unrounded hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def round_hours_from_double_micros(twice_micros: Column | str) -> Column:
    """Hours at 2 decimals, rounded half away from zero, from twice a microsecond value.

    Medians of an even count are the mean of two middle values; passing the sum
    of the two (or twice the single middle value) keeps the rounding exact in
    integers: hundredths of an hour are ``twice_micros / 72,000,000``.
    A zero result is always +0.0.
    """
    s = _c(twice_micros)
    half = MICROS_PER_HOUR // 100  # twice the micros of half a hundredth of an hour
    k = F.floor(F.try_divide(F.abs(s) + F.lit(half), F.lit(2 * half)))
    return F.when(s.isNull(), F.lit(None).cast("double")).when(k == 0, F.lit(0.0)).otherwise(
        F.signum(s) * k / F.lit(100.0)
    )

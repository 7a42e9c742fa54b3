"""Text normalisation used by cleaning.

Only U+0020 spaces are trimmed: names padded with tabs, no-break spaces or
zero-width spaces stay different from the known names and are dropped.
Case mapping is Spark's locale-independent Unicode mapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces, nothing else."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def normalise_name(c: Column | str) -> Column:
    """Space-trimmed and lower-cased event name, as cleaning compares it."""
    return F.lower(trim_spaces(c))

"""cohortkit: user-lifecycle analytics on Spark.

Load and validate a product event log, clean it into a staging layer and a
small star schema, and report signup-funnel conversion, cohort retention and
inactivity churn. Every report is a ``DataFrame -> DataFrame`` operator built
from Spark's own expressions, so the same code runs on a laptop or a cluster.

Layout:

* ``cohortkit.functions``  -- column expressions (rates, rounding, time spans, text).
* ``cohortkit.sources``    -- readers and writers (Parquet tables, CSV files, CSV lines).
* ``cohortkit.operators``  -- the reports and table builders, DataFrame in, DataFrame out.
* ``cohortkit.plans``      -- runnable jobs over a folder of tables, with sinks.
* ``cohortkit.streaming``  -- Structured Streaming versions of the staging and live reports.
"""

__version__ = "0.1.0"

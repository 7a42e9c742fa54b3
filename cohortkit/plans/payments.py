"""Payment jobs over the notices of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import payments
from cohortkit.sources import tables


def settled_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each payment that was finally paid, once."""
    return payments.settled_payments(tables.read_table(spark, root, "subscription_payments"))


SETTLED_PAYMENTS_SQL = """
SELECT payment_id, user_id, nullif(trim(plan_type, ' '), '') AS plan_type, amount_cents, period_months, charged_at
FROM (SELECT DISTINCT * FROM subscription_payments)
QUALIFY received_at = max(received_at) OVER (PARTITION BY payment_id)
  AND lower(trim(status, ' ')) = 'paid' AND user_id IS NOT NULL AND charged_at IS NOT NULL
  AND amount_cents > 0 AND period_months IN (1, 12)
"""

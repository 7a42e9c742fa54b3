"""Subscription payments from repeated and corrected notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def paid_notices(notices: DataFrame) -> DataFrame:
    """The latest notice of each payment that it says was paid, with ``valid``: whether its values can be used."""
    latest = Window.partitionBy("payment_id").orderBy(F.col("received_at").desc())
    last = notices.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n")
    valid = F.col("user_id").isNotNull() & F.col("charged_at").isNotNull() & (F.col("amount_cents") > 0) & F.col("period_months").isin(1, 12)
    return last.where(F.lower(F.trim("status")) == "paid").withColumn("valid", F.coalesce(valid, F.lit(False)))


def settled_payments(notices: DataFrame) -> DataFrame:
    """Each payment that was finally paid, as its latest notice states it.

    Only the latest notice of a payment counts: if it is not paid, or lacks a
    user, a charge time, a positive amount or a period of 1 or 12 months, the
    payment is left out, whatever earlier notices said.
    """
    return paid_notices(notices).where("valid").select("payment_id", "user_id", F.nullif(F.trim("plan_type"), F.lit("")).alias("plan_type"), "amount_cents", "period_months", "charged_at")


def rejected_payments(notices: DataFrame) -> DataFrame:
    """Latest notices of payments that were paid but lack a usable value, unchanged."""
    return paid_notices(notices).where("not valid").drop("valid")

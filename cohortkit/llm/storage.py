"""Intermediate tables in the folder that every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cohortkit.sources.warehouse import shared_folder


def new_folder(spark, label: str) -> str:
    """A folder name under ``spark.checkpoint.dir`` that nothing else uses."""
    return f"{shared_folder(spark)}/corpus/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return it as read back, with its lineage cut.

    Later steps read the written files, so a lost executor costs no repeated
    work, and a table used twice is computed once.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

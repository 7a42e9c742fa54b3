"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers never infer types; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def event_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw product event log, as delivered (nothing cleaned)."""
    return read_table(spark, root, "event_log")


def event_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog of known event names and their roles."""
    return read_table(spark, root, "event_catalog")


def event_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """CSV export files as they landed, one row per text line."""
    return read_table(spark, root, "event_csv_lines")

"""Tables that change together.

A release says which folders make up each table under a root. Tables are
written first and become current all at once when the release is published, so a
reader never sees tables of two runs, and what a stopped job wrote is never read.
A table may be whole, grow by parts, or be kept in buckets by key, of which an
update rewrites only those that its keys fall into.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.sources import warehouse

RELEASE = "release"
#: Buckets of a keyed table, fixed by its first write. A bucket should hold a few files' worth of rows.
BUCKETS = 64


class Release:
    """The tables under ``root`` as last published, and changes to them until ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.version = spark, root.rstrip("/"), warehouse.new_version()
        #: For each table the version that holds each part; a table has at most some thousand parts.
        self.parts: dict[str, dict[int, str]] = {}
        self.schemas: dict[str, str] = {}
        published = warehouse.read_current(spark, self.root, RELEASE)
        for row in published.collect() if published is not None else []:
            self.parts[row.table_name], self.schemas[row.table_name] = dict(row.parts), row.schema

    def read(self, table: str, parts: Iterable[int] | None = None) -> DataFrame:
        """A table, or only some of its parts; without rows where none are stored."""
        schema = StructType.fromJson(json.loads(self.schemas[table]))
        held = self.parts[table]
        paths = [f"{warehouse.version_path(self.root, table, held[p])}/_part={p}" for p in (held if parts is None else parts) if p in held]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, table: str, rows: DataFrame, part: Column) -> dict[int, str]:
        path = warehouse.version_path(self.root, table, self.version)
        rows.withColumn("_part", part).write.partitionBy("_part").parquet(path)
        self.schemas[table] = rows.schema.json()
        return {int(name.removeprefix("_part=")): self.version for name in warehouse.folders(self.spark, path) if name.startswith("_part=")}

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in place of a table; returns them as stored."""
        self.parts[table] = self._write(table, rows, F.lit(0))
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to a table as a part of their own; returns them as stored."""
        held = self.parts.get(table, {})
        added = self._write(table, rows, F.lit(max(held, default=-1) + 1))
        self.parts[table] = held | added
        return self.read(table, added)

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Merge ``rows`` into a table by ``keys``; returns the buckets rewritten.

        ``merge`` takes the stored rows of these buckets together with the new ones, and
        returns one row or more for each key.
        """
        bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")
        changes = self.spark.read.parquet(warehouse.write_version(rows, self.root, f"{table}_changes", self.version))
        touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
        stored = [self.read(table, touched)] if table in self.parts else []
        merged = merge(stored[0].unionByName(changes) if stored else changes)
        # One file for a small bucket, several for a large one.
        dealt = merged.withColumn("_part", bucket).hint("rebalance", F.col("_part"))
        self.parts[table] = self.parts.get(table, {}) | self._write(table, dealt.drop("_part"), bucket)
        return touched

    def publish(self) -> None:
        """Make all changes current at once."""
        rows = [(name, self.schemas[name], parts) for name, parts in self.parts.items()]
        warehouse.write_version(self.spark.createDataFrame(rows, "table_name string, schema string, parts map<int, string>").coalesce(1), self.root, RELEASE, self.version)
        self.version = warehouse.new_version()

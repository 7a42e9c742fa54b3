"""Versioned table storage under a shared folder.

Each write of a table goes to a new folder ``<root>/<table>/v=<version>``;
Spark's file commit protocol leaves a ``_SUCCESS`` marker in it only after
every task has committed. A table's current version is the newest folder
that has the marker, so a reader sees either the previous complete version
or the new one, never a half-written table, and a job stopped midway leaves
only an unmarked folder that nothing reads. Nothing is ever deleted here:
old versions stay until an operator of the storage removes them.

Folders are listed and markers checked with the Hadoop file system of the
session, so the same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Uses the session's setting (or the checkpoint directory already set on the
    context). Jobs never fall back to a machine-local folder.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input, inside the shared folder."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/cohortkit/{job}-{tag}"


def new_version() -> str:
    """A version label that sorts by creation time and never repeats."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]


def versions(spark: SparkSession, root: str, table: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    base = f"{root.rstrip('/')}/{table}"
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            found.append(name[2:])
    return sorted(found)


def current_version(spark: SparkSession, root: str, table: str) -> str | None:
    found = versions(spark, root, table)
    return found[-1] if found else None


def version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/v={version}"


def write_version(df: DataFrame, root: str, table: str, version: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of ``table``; returns its folder."""
    path = version_path(root, table, version)
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_current(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest complete version of ``table``, or None when there is none."""
    v = current_version(spark, root, table)
    if v is None:
        return None
    return spark.read.format(fmt).load(version_path(root, table, v))


def publish(spark: SparkSession, df: DataFrame, root: str, table: str, version: str | None = None) -> DataFrame:
    """Write a new version of ``table`` and return it as read back from storage."""
    v = version or new_version()
    path = write_version(df, root, table, v)
    return spark.read.parquet(path)

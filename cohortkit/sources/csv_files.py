"""Headed CSV files of raw events: writing an ordered export and reading it back.

The export formats each line with Spark expressions so that values are kept
exactly: text keeps its spaces, tabs and Unicode; a field holding a comma, a
quote, a line break or leading or trailing spaces is quoted with inner quotes
doubled; null is an empty field and the empty string is ``""``; timestamps are
``yyyy-MM-dd HH:mm:ss`` with six fractional digits when not whole seconds.
The rows are range-sorted, so part files in name order continue one order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit import config

HEADER = ",".join(config.RAW_COLUMNS)


def _field(c: Column) -> Column:
    needs_quotes = c.rlike('[,"\r\n]') | c.startswith(" ") | c.endswith(" ") | (c == "")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def _timestamp(c: Column) -> Column:
    # The cast keeps the wall clock whatever the session's time zone, but cuts the fraction's last zeros.
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("")).when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)


def csv_line(raw: DataFrame) -> Column:
    """The CSV text of one raw event row."""
    parts = []
    for name in config.RAW_COLUMNS:
        c = F.col(name)
        if name in ("event_id", "user_id"):
            parts.append(F.coalesce(c.cast("string"), F.lit("")))
        elif name == "event_timestamp":
            parts.append(_timestamp(c))
        else:
            parts.append(_field(c))
    return F.concat_ws(",", *parts)


def write_events_csv(raw: DataFrame, path: str) -> None:
    """Write headed CSV files ordered by user, time and event id (nulls first).

    Lines are formatted in the JVM; each range-sorted partition becomes one
    file that starts with the header, so the files in name order continue
    the order. A CSV writer would quote the preformatted line again, so the
    lines go out through the text writer.
    """
    ordered = raw.orderBy(
        F.col("user_id").asc_nulls_first(), F.col("event_timestamp").asc_nulls_first(), F.col("event_id").asc_nulls_first()
    )
    lines = ordered.select(csv_line(raw).alias("value"))
    header = HEADER

    # Defined here so that it travels to the workers by value.
    def prepend_header(batches):
        """Start a partition's text with the header line; rows pass through in order."""
        import pandas as pd

        first = True
        for pdf in batches:
            if first:
                yield pd.DataFrame({"value": [header]})
                first = False
            yield pdf

    lines.mapInPandas(prepend_header, "value string").write.mode("errorifexists").text(path)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed raw-event CSV files with the raw schema; an empty string reads as null.

    Columns are taken by the names in the header, in any order, which all files of
    ``path`` must share. Fails on another header and on a value that does not parse.
    """
    header = spark.read.option("header", True).csv(path).columns
    if sorted(header) != sorted(config.RAW_COLUMNS):
        raise ValueError(f"the header names {header}, not {list(config.RAW_COLUMNS)}")
    df = (
        spark.read.schema(StructType([config.RAW_SCHEMA[name] for name in header]))
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
    strings = {"event_name", "device_type", "country", "plan_type"}
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in strings else F.col(c) for c in config.RAW_COLUMNS])

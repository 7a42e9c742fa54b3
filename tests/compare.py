"""Compare a Spark result with the same report computed by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("event_log", "event_catalog", "subscription_payments", "event_csv_lines")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT or x is pd.NA or (isinstance(x, float) and math.isnan(x))) else _norm(x) for x in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _date_like(x):
    import datetime as dt

    if isinstance(x, dt.datetime):
        return x
    if isinstance(x, dt.date):
        return dt.datetime(x.year, x.month, x.day)
    return x


def same_value(a, b, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    a, b = _date_like(a), _date_like(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-9) -> None:
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected.columns), (list(got_pdf.columns), list(expected.columns))
    got, exp = rows_of(got_pdf), rows_of(expected)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key(tuple(_date_like(x) for x in r)))
        exp = sorted(exp, key=lambda r: _key(tuple(_date_like(x) for x in r)))
    for i, (g, e) in enumerate(zip(got, exp)):
        ok = len(g) == len(e) and all(same_value(x, y, tol) for x, y in zip(g, e))
        assert ok, f"row {i}: got {g}, expected {e}"

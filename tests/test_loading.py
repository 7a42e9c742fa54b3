"""Loading, export and batch merges: round trips, brute-force parses and reruns."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest

from cohortkit import config
from cohortkit.plans import jobs, staging
from cohortkit.sources import tables, warehouse
from tests.compare import assert_same

TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def _split_strict(text: str):
    """Fields of one CSV line scanned character by character; None when the quoting is broken.

    A quoted field keeps its text (doubled quotes undone); an unquoted empty field is None.
    """
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = text.find(",", i)
            seg = text[i:] if j < 0 else text[i:j]
            if '"' in seg:
                return None
            fields.append(seg if seg != "" else None)
            if j < 0:
                return fields
            i = j + 1


def _python_parse(root: str):
    """Brute-force reading of the landed lines with Python's csv module."""
    con = duckdb.connect()
    lines = con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{os.path.join(root, 'event_csv_lines.parquet')}') ORDER BY 1, 2"
    ).fetchall()
    headers, good, bad = {}, [], []
    for name, no, line in lines:
        text = line[1:] if line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        if no == 1:
            headers[name] = text.split(",")
            continue
        if text == "":
            continue
        fields = _split_strict(text)
        if fields is None or len(fields) != 7:
            bad.append((name, no, line, "field_count"))
            continue
        rec = dict(zip(headers[name], fields))

        def bad_int(v):
            return v is not None and (re.fullmatch(r"-?\d+", v) is None or not -(2**63) <= int(v) < 2**63)

        def bad_ts(v):
            if v is None:
                return False
            if not TS.match(v):
                return True
            try:
                dt.datetime.fromisoformat(v.replace("T", " "))
                return False
            except ValueError:
                return True

        reason = (
            "bad_event_id" if bad_int(rec["event_id"]) else
            "bad_user_id" if bad_int(rec["user_id"]) else
            "bad_timestamp" if bad_ts(rec["event_timestamp"]) else None
        )
        if reason:
            bad.append((name, no, line, reason))
            continue
        ts = rec["event_timestamp"]
        good.append((
            None if rec["event_id"] is None else int(rec["event_id"]),
            None if rec["user_id"] is None else int(rec["user_id"]),
            rec["event_name"],
            None if ts is None else dt.datetime.fromisoformat(ts.replace("T", " ")),
            rec["device_type"], rec["country"], rec["plan_type"],
        ))
    return good, bad


def _plain(x):
    return int(x) if isinstance(x, float) and x.is_integer() else x


def _key(r):
    return tuple((x is None, str(_plain(x))) for x in r)


def test_refresh_twice_gives_the_same_tables(spark, sf0001, scratch):
    raw = tables.event_log(spark, sf0001)
    first = {r.table_name: r.row_count for r in jobs.refresh(spark, raw, scratch).collect()}
    second = {r.table_name: r.row_count for r in jobs.refresh(spark, raw, scratch).collect()}
    assert first == second and set(first) == set(jobs.WAREHOUSE_TABLES)
    stored = jobs.current_tables(spark, scratch)
    assert_same(stored["stg_events"], staging.clean_events(spark, sf0001).toPandas())
    assert len(warehouse.versions(spark, scratch, "stg_events")) == 2


def test_interrupted_write_is_never_current(spark, sf0001, scratch):
    raw = tables.event_log(spark, sf0001)
    jobs.refresh(spark, raw, scratch)
    current = warehouse.current_version(spark, scratch, "fact_events")
    # A folder without the commit marker, as a stopped write leaves it.
    os.makedirs(os.path.join(scratch, "fact_events", "v=99999999999999999999-deadbeef"))
    assert warehouse.current_version(spark, scratch, "fact_events") == current

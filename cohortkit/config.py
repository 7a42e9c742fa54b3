"""Defaults, schemas and names shared by every operator.

Operators take these as default arguments, so a caller can change the event
vocabulary, the funnel or the report dates without touching the code.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The eight event names that cleaning keeps, as the event catalog lists them.
KNOWN_EVENTS: tuple[str, ...] = (
    "landing_page",
    "signup",
    "verify_email",
    "login",
    "start_trial",
    "feature_use",
    "subscribe",
    "cancel",
)

# The signup funnel, in step order (login is not a step).
FUNNEL_STEPS: tuple[str, ...] = (
    "landing_page",
    "signup",
    "verify_email",
    "start_trial",
    "subscribe",
)

# Column labels of the per-user first time of each funnel step.
STEP_TIME_COLUMNS: tuple[str, ...] = (
    "landing_time",
    "signup_time",
    "verify_time",
    "trial_time",
    "subscribe_time",
)

# Events that count as activity for retention and churn.
ENGAGEMENT_EVENTS: tuple[str, ...] = ("login", "feature_use", "start_trial", "subscribe")

# Plan that each plan-setting event starts, in rank order free < basic < pro.
PLAN_SETTERS: tuple[tuple[str, str], ...] = (
    ("signup", "free"),
    ("start_trial", "basic"),
    ("subscribe", "pro"),
)

# Retention day offsets reported against the day-0 base.
RETENTION_OFFSETS: tuple[int, ...] = (1, 7, 30)

CONVERSION_WINDOW_DAYS = 30
CHURN_AS_OF = _dt.date(2024, 11, 30)
CHURN_IDLE_DAYS = 30
SESSION_GAP_MINUTES = 30

RAW_COLUMNS: tuple[str, ...] = (
    "event_id",
    "user_id",
    "event_name",
    "event_timestamp",
    "device_type",
    "country",
    "plan_type",
)

CLEAN_COLUMNS: tuple[str, ...] = (
    "event_id",
    "user_id",
    "event_name",
    "event_ts_utc",
    "device_type",
    "country",
    "plan_type",
)

# Typed raw event table: the seven columns of a CSV export.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("plan_type", T.StringType()),
    ]
)

# The event log as delivered: the raw columns plus delivery bookkeeping.
EVENT_LOG_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_ts_utc", T.TimestampNTZType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("plan_type", T.StringType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("funnel_step", T.IntegerType()),
        T.StructField("is_engagement", T.BooleanType()),
        T.StructField("sets_plan", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

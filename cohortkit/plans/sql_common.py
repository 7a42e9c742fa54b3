"""DuckDB SQL of the staging layer, shared by the reference SQL of every report.

These statements restate each report's definition in plain SQL over the same
tables (registered as views named ``event_log``, ``event_catalog`` and
``event_csv_lines``). Tests run them in DuckDB and compare with the Spark
results. DuckDB's ``lower`` maps U+0130 to a plain ``i`` while Spark (like
Unicode's full mapping) gives ``i`` plus U+0307, so the SQL spells that out.
"""

NORMALISED_NAME_SQL = "lower(replace(trim(event_name, ' '), 'İ', 'i' || chr(775)))"

CLEAN_EVENTS_SQL = f"""
SELECT event_id, user_id,
       {NORMALISED_NAME_SQL} AS event_name,
       event_timestamp AS event_ts_utc,
       lower(replace(trim(device_type, ' '), 'İ', 'i' || chr(775))) AS device_type,
       upper(trim(country, ' ')) AS country,
       nullif(trim(plan_type, ' '), '') AS plan_type
FROM event_log
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND {NORMALISED_NAME_SQL} IN (SELECT event_name FROM event_catalog)
"""

FIRST_STEP_TIMES_SQL = f"""
SELECT user_id,
  min(CASE WHEN event_name = 'landing_page' THEN event_ts_utc END) AS landing_time,
  min(CASE WHEN event_name = 'signup' THEN event_ts_utc END) AS signup_time,
  min(CASE WHEN event_name = 'verify_email' THEN event_ts_utc END) AS verify_time,
  min(CASE WHEN event_name = 'start_trial' THEN event_ts_utc END) AS trial_time,
  min(CASE WHEN event_name = 'subscribe' THEN event_ts_utc END) AS subscribe_time
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY user_id
"""

DIM_USERS_SQL = f"""
SELECT user_id, country, device_type, min(event_ts_utc) AS first_seen_at, max(event_ts_utc) AS last_seen_at
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY user_id, country, device_type
"""


def pct_sql(n: str, d: str) -> str:
    """``100 n / d`` rounded half away from zero to 2 decimals, null when d is 0."""
    return f"(CAST((20000 * ({n}) + ({d})) // NULLIF(2 * ({d}), 0) AS DOUBLE) / 100)"


def micros_sql(a: str, b: str) -> str:
    """Signed microseconds from a to b."""
    return f"(epoch_us({b}) - epoch_us({a}))"


def round_hours_twice_sql(s: str) -> str:
    """Hours at 2 decimals, half away from zero, from twice a microsecond value."""
    return f"(CASE WHEN {s} IS NULL THEN NULL WHEN (abs({s}) + 36000000) // 72000000 = 0 THEN 0.0 ELSE sign({s}) * ((abs({s}) + 36000000) // 72000000) / 100.0 END)"

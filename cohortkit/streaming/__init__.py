"""Structured Streaming versions of the staging layer and the live reports.

Each ``start_*`` function takes a streaming DataFrame of raw event-log rows
(the ``event_log`` columns, arriving in order of receipt), starts a query
with its own checkpoint folder, and returns the ``StreamingQuery``. Results
go to Parquet: hourly counts use Spark's exactly-once file sink; staged events
and session parts are logs of one folder per micro-batch (``queries.read_log``,
``queries.read_sessions``); keyed tables are change logs, one folder per
micro-batch named by its batch id and holding only that batch's changed rows
(see ``queries.upsert_keyed``), and small snapshots are one folder per batch. Replaying a batch after a restart
changes nothing, and readers never see a half-written folder.
"""

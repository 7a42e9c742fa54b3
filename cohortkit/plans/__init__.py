"""Runnable jobs over a data folder.

Each function takes a ``SparkSession`` and the folder that holds the input
tables (``event_log``, ``event_catalog``, ``event_csv_lines``, one Parquet
dataset each) and returns the report as a lazy DataFrame. Jobs that write
tables take or derive an output root, and return what they wrote.
"""

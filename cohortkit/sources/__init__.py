"""Readers and writers: Parquet tables, the event catalog, CSV files and CSV lines."""

"""Readers and writers: Parquet tables, staged CSV, the session catalog."""

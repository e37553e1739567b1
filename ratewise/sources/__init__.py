"""Readers and writers: parquet tables, tolerant CSV, JSON lines, landing."""

"""Readers and writers: Parquet tables, CSV exports, plain text and delimited records."""

"""Readers and writers: Parquet tables, CSV and text files, JSON lines, the warehouse table."""

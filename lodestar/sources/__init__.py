"""Readers and writers: Parquet tables, raw text lines, CSV and ordered one-column files."""

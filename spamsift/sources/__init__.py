"""Readers and writers: Parquet tables, workbooks, CSV and JSON exports."""

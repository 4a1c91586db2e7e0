"""Readers and writers: declared schemas, parquet tables, CSV, workbooks, map layouts."""

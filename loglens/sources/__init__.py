"""Readers and writers: delivered tables, CLF files, reports, Parquet copies and SQL views."""

"""Readers for the Parquet tables a log collector delivers alongside the raw files.

* ``log_lines``: one row per physical line of a delivered file (file_name, line_no, value);
* ``log_files``: one row per delivered file (file_name, period, modified_ts, size_bytes);
* ``site_lines``: lines of one site's servers, each in its own time zone, with the same columns;
* ``access_records``: a typed copy of another server's log with the eight CLF fields
  and the ``period`` folder it is stored under.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.functions.parsing import with_event_time
from loglens.session import join_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def access_records(spark: SparkSession, root: str, with_ts: bool = True) -> DataFrame:
    """The typed access log, with the event time ``ts`` (wall clock read as UTC)."""
    log = read_table(spark, root, "access_records")
    return with_event_time(log) if with_ts else log


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def log_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_files")


def site_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_lines")

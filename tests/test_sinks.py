"""Report, Parquet and SQL-view sinks round-trip values exactly."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.utils import AnalysisException

from loglens.sources.sinks import (
    read_parquet_copy,
    read_report,
    register_view,
    write_parquet_copy,
    write_report,
)

SCHEMA = "host string, total_bytes bigint, ts timestamp"
# Made-up rows: NULLs, an all-NULL row, Unicode, spaces, quotes, a long text, big numbers.
ROWS = [
    ("a.example", 1, dt.datetime(2024, 7, 1, 0, 0)),
    (None, None, None),
    ("ünï.example", 3_000_000_000, dt.datetime(2024, 8, 31, 23, 59, 59)),
    ('has space "and quote"', -5, None),
    ("x" * 8000, None, dt.datetime(2024, 7, 16, 13, 0)),
    ("\\N-looking", 0, None),
]


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "r")
    write_report(df, path)
    back = read_report(spark, path, SCHEMA)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    with pytest.raises(AnalysisException):
        write_report(df, path)


def test_parquet_copy_overwrites_by_partition(spark, tmp_path):
    df = spark.createDataFrame(
        [(r[0], r[1], "2024-07" if i % 2 else "2024-08") for i, r in enumerate(ROWS)],
        "host string, total_bytes bigint, period string",
    )
    path = str(tmp_path / "copy")
    write_parquet_copy(df, path, partition_by=("period",))
    write_parquet_copy(df, path, partition_by=("period",))
    back = read_parquet_copy(spark, path).select(*df.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert sorted(p.name for p in (tmp_path / "copy").iterdir() if p.is_dir()) == ["period=2024-07", "period=2024-08"]


def test_sql_view(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    view = register_view(df)
    assert spark.sql(f"SELECT count(host) AS n FROM {view}").first().n == 5

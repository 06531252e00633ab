"""Streaming jobs on invented arriving files: late rows, closing windows, restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loglens.operators import lateness
from loglens.sources.sinks import read_parquet_copy

T = dt.datetime
BOUNDED = {"availableNow": True}


def line(host: str, day: int, hour: int, size: int, path: str = "/a.html") -> str:
    """A made-up CLF line in March 2024."""
    return f'{host} - - [{day:02d}/Mar/2024:{hour:02d}:00:00 -0400] "GET {path} HTTP/1.0" 200 {size}'


# Made-up arrivals: (file, lines). f3 carries a late row for day 1.
ARRIVALS = [
    ("f0.log", [line("a.example", 1, 10, 10)]),
    ("f1.log", [line("b.example", 2, 12, 20, "/b.html")]),
    ("f2.log", [line("a.example", 3, 12, 40)]),
    ("f3.log", [line("c.example", 1, 11, 5), line("a.example", 3, 11, 2, "/b.html")]),
]
LATER = ("f4.log", [line("d.example", 4, 12, 80)])


def deliver(folder, name: str, lines: list[str], order: int) -> None:
    path = folder / "2024-03" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(v + "\n" for v in lines), encoding="utf-8")
    stamp = 1_700_000_000 + order * 10
    os.utime(path, (stamp, stamp))


def setup(tmp_path):
    src = tmp_path / "logs"
    for i, (name, lines) in enumerate(ARRIVALS):
        deliver(src, name, lines, i)
    return src, f"{src}/*/*.log"


def test_late_lines_are_the_rows_the_stream_drops(spark, tmp_path):
    files = spark.createDataFrame(
        [(name, "2024-03", T(2024, 3, 5, 0, i), 0) for i, (name, _) in enumerate(ARRIVALS)],
        "file_name string, period string, modified_ts timestamp, size_bytes long",
    )
    lines = spark.createDataFrame(
        [(name, j + 1, v) for name, vs in ARRIVALS for j, v in enumerate(vs)],
        "file_name string, line_no long, value string",
    )
    got = [tuple(r) for r in lateness.late_lines(files, lines).collect()]
    assert got == [("f3.log", 1, T(2024, 3, 1, 11), T(2024, 3, 3, 11))]


def _rows(spark, path):
    """Everything a stream has written, read back as text or rows."""
    found = [p for p in path.rglob("part-*") if "_spark_metadata" not in str(p)]
    if all(p.suffix == ".csv" for p in found):
        return {str(p.parent.name): sorted(p.read_text().splitlines()) for p in found}
    return sorted(map(repr, read_parquet_copy(spark, str(path)).collect()))


def test_files_of_one_minute_are_spread_over_tasks(spark):
    names = [f"f{i:03d}.log" for i in range(400)]
    files = spark.createDataFrame(
        [(n, "2024-03", T(2024, 3, 5), 0) for n in names],
        "file_name string, period string, modified_ts timestamp, size_bytes long",
    )
    kept = spark.createDataFrame([(n, T(2024, 3, 1, i % 24, i // 24)) for i, n in enumerate(names)], "file_name string, ts timestamp")
    got = {r.file_name: r.watermark for r in lateness.file_watermarks(files, kept, 3600).collect()}
    largest = None
    for i, n in enumerate(names):
        assert got[n] == (largest - dt.timedelta(hours=1) if largest else None)
        largest = max(largest or T(2024, 3, 1), T(2024, 3, 1, i % 24, i // 24))

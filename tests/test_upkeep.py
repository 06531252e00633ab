"""Jobs that keep stored tables up to date: erased visitors and revised reports."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from loglens.functions.parsing import parse_lines
from loglens.plans import erasure
from loglens.plans.erasure import erase_visitors
from loglens.plans.revisions import file_days, revise_reports, revisions
from loglens.session import use_utc
from loglens.sources import tables
from loglens.sources.sinks import write_parquet_copy

DAY = dt.timedelta(days=1)


def stored_files(folder) -> dict:
    return {str(p): os.stat(p).st_mtime_ns for p in folder.rglob("*.parquet")}


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


# Made-up visitors: one in two periods, one alone in its period.
VISITS = [("a.example", 1, "p1"), ("A.Example", 2, "p1"), ("aa.example", 3, "p1"), (None, 4, "p1"), (None, 4, "p1"),
          ("a.example", 5, "p2"), ("b.example", 6, "p3"), ("a.example", 7, None), ("b.example", 8, None)]


@pytest.fixture
def stored(spark, tmp_path):
    log = spark.createDataFrame(VISITS, "host string, bytes long, period string")
    write_parquet_copy(log, str(tmp_path / "log"), partition_by=("period",))
    return tmp_path / "log"


LEFT = Counter(v for v in VISITS if (v[0] or "").lower() != "a.example")


def test_erases_whole_names_only(spark, stored, tmp_path):
    before = stored_files(stored / "period=p3")
    args = (spark, ["A.example"], str(stored), str(tmp_path / "standby"))
    account = {r[0]: tuple(r[1:]) for r in erase_visitors(*args).collect()}
    assert account == {"p1": (5, 2, 3), "p2": (1, 1, 0), "p3": (1, 0, 1), None: (2, 1, 1)}
    table = spark.read.parquet(str(stored))
    assert counted(table) == LEFT and table.columns == ["host", "bytes", "period"]
    assert stored_files(stored / "period=p3") == before
    assert all(r.erased_rows == 0 for r in erase_visitors(*args).collect())
    assert spark.read.parquet(str(tmp_path / "standby")).count() == 0
    with pytest.raises(ValueError):
        erase_visitors(spark, ["a"], str(stored), str(stored / "standby"))


@pytest.mark.parametrize("writes", range(6))
def test_a_rerun_completes_a_stopped_erasure(spark, stored, tmp_path, monkeypatch, writes):
    """The job stops at each of its writes, after the folder to be replaced is gone."""
    args = (spark, ["a.example"], str(stored), str(tmp_path / "standby"))
    real, done = erasure.write_parquet_copy, []

    def stopping(df, path, **options):
        if len(done) == writes:
            real(df.limit(0), path, **options)
            if os.path.exists(f"{path}/_SUCCESS"):
                os.remove(f"{path}/_SUCCESS")
            raise KeyboardInterrupt
        done.append(path)
        real(df, path, **options)

    monkeypatch.setattr(erasure, "write_parquet_copy", stopping)
    if writes < 5:
        with pytest.raises(KeyboardInterrupt):
            erase_visitors(*args)
    else:
        erase_visitors(*args)
    monkeypatch.setattr(erasure, "write_parquet_copy", real)
    erase_visitors(*args)
    assert counted(spark.read.parquet(str(stored))) == LEFT


def plain_reports(rows: list, modified: dict) -> dict:
    """Figures of each day in the report of each midnight, each computed from all its files."""
    by_file = defaultdict(list)
    for name, ts, size in rows:
        by_file[name].append((ts.date(), size))
    start = min(modified.values()).replace(hour=0, minute=0, second=0, microsecond=0)
    found, before = {}, {}
    while start <= max(modified.values()) + DAY:
        here = {n: m for n, m in modified.items() if m < start}
        days = defaultdict(list)
        for name, at in here.items():
            again, first = name.replace(".log", "-r1.log"), name.replace("-r1.log", ".log")
            if again in here and here[again] >= at or first != name and first in here and here[first] > at:
                continue
            for day, size in by_file[name]:
                days[day].append(size)
        for day in days.keys() | before.keys():
            sizes = [s for s in days[day] if s is not None]
            figures = (len(days[day]), sum(sizes) if sizes else None)
            if before.get(day) != figures:
                found[day, start] = before[day] = figures
        start += DAY
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_match_reports_made_anew_each_midnight(spark, data_dir, folder):
    use_utc(spark)
    files = tables.log_files(spark, f"{data_dir}/{folder}").where("file_name IS NOT NULL AND modified_ts IS NOT NULL")
    files = files.groupBy("file_name").agg({"modified_ts": "max"}).toDF("file_name", "modified_ts")
    log = parse_lines(tables.log_lines(spark, f"{data_dir}/{folder}"), keep=("file_name",))
    rows = log.where("request IS NOT NULL AND ts IS NOT NULL").select("file_name", "ts", "bytes").collect()
    want = plain_reports([tuple(r) for r in rows], {r[0]: r[1] for r in files.collect()})
    got = {(r.day, r.published_at): (r.requests, r.total_bytes) for r in revisions(file_days(log), files).collect()}
    assert got == want and len({day for day, _ in want}) < len(want)


def test_later_runs_extend_the_revisions(spark, tmp_path):
    # Made-up files: a day that is corrected by a re-delivery without usable lines, and a late line.
    line = 'h - - [0{}/Jul/2024:10:00:00 -0400] "GET / HTTP/1.0" 200 {}\n'
    texts = {"p/a.log": line.format(1, 5) + line.format(2, "-"), "p/a-r1.log": line.format(2, "-") + "cut", "p/b.log": line.format(2, 3)}
    arrived = {"p/a.log": dt.datetime(2024, 7, 2), "p/a-r1.log": dt.datetime(2024, 7, 4, 1), "p/b.log": dt.datetime(2024, 7, 4, 2)}
    (tmp_path / "p").mkdir()
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    files = spark.createDataFrame(list(arrived.items()), "file_name string, modified_ts timestamp")
    run = lambda until=None: sorted(
        (r.day.day, r.published_at.day, r.requests, r.total_bytes)
        for r in revise_reports(spark, str(tmp_path), files, str(tmp_path / "out"), until).collect()
    )
    assert run(dt.datetime(2024, 7, 2, 23)) == []
    first = [(1, 3, 1, 5), (2, 3, 1, None)]
    assert run(dt.datetime(2024, 7, 4, 12)) == first
    (tmp_path / "p" / "a.log").write_text("read once only\n")
    assert run() == run() == sorted([*first, (1, 5, 0, None), (2, 5, 2, 3)])

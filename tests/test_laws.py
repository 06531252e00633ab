"""Invariants between reports, and approximate reports against exact ones."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.functions.request import url_tokens
from loglens.operators import reports, sketches, timeseries
from loglens.plans import runs
from loglens.sources import tables

FOLDERS = ["sf0.01", "odd"]


def _total(df, col="total_bytes"):
    return df.agg(F.sum(col)).first()[0] or 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_laws(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    log = tables.access_records(spark, root)
    kept = log.where(F.col("request").isNotNull() & F.col("ts").isNotNull())
    kept_bytes = _total(kept, "bytes")
    assert _total(timeseries.window_totals(log, "1 day")) == kept_bytes
    assert _total(timeseries.sliding_window_bytes(log, by=())) == 2 * kept_bytes
    assert _total(timeseries.window_request_counts(log, "10 minutes", "5 minutes"), "hits") == 2 * kept.count()
    by_size = timeseries.window_bytes_by_size(log).groupBy("window_start").agg(F.sum("total_bytes").alias("t"))
    per_day = timeseries.window_totals(log, "1 day").select("window_start", F.col("total_bytes").alias("d"))
    assert by_size.join(per_day, "window_start").where(~F.col("t").eqNullSafe(F.col("d"))).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_counting_laws(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    log = tables.access_records(spark, root)
    n = log.count()
    assert _total(reports.requests_per_host(log), "requests") == n
    assert _total(reports.status_counts(log), "requests") == n
    assert _total(reports.status_class_bytes(log), "requests") == n
    assert _total(reports.bytes_per_host(log)) == _total(log, "bytes")
    assert runs.parse_log_strict(spark, root).count() <= runs.parse_log(spark, root).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_offset_law(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    wall = runs.parse_log(spark, root).where(F.col("tz_raw") == "+0000]").select("ts")
    true = runs.parse_log_offset(spark, root).where(F.col("tz_raw") == "+0000]").select("ts")
    assert wall.exceptAll(true).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_reports_within_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    log = tables.access_records(spark, root)
    exact = {r.day_start: r.hosts for r in timeseries.daily_distinct_hosts(log).collect()}
    for r in sketches.approx_distinct_hosts_per_day(log).collect():
        assert abs(r.hosts - exact[r.day_start]) <= 0.05 * exact[r.day_start]

    occ = reports.url_occurrences(log, "period").groupBy("period").agg(F.count_distinct("url").alias("u"))
    exact_urls = {r.period: r.u for r in occ.collect()}
    for r in sketches.approx_distinct_urls_per_period(log).collect():
        assert abs(r.urls - exact_urls.get(r.period, 0)) <= 0.05 * exact_urls.get(r.period, 0)

    values = Counter()
    for r in log.select(F.explode(url_tokens(F.col("request"))).alias("u")).where(F.col("u").startswith("/")).collect():
        values[r.u] += 1
    total = sum(values.values())
    got = {r.url: r.hits for r in sketches.approx_top_urls(log).collect()}
    for url, c in values.items():
        if c >= 0.01 * total:
            assert url in got
    for url, h in got.items():
        assert values[url] >= 0.005 * total
        assert abs(h - values[url]) <= 0.001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_bounds(spark, data_dir, folder):
    log = tables.access_records(spark, f"{data_dir}/{folder}")
    sizes = {}
    for r in log.where(F.col("ts").isNotNull() & F.col("bytes").isNotNull()).select(
        timeseries.tp.day_start(F.col("ts")).alias("d"), "bytes"
    ).collect():
        sizes.setdefault(r.d, []).append(r.bytes)
    for r in sketches.approx_bytes_quantiles_per_day(log).collect():
        xs = sizes[r.day_start]
        n = len(xs)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            assert sum(x < v for x in xs) <= q * n + 0.01 * n
            assert sum(x <= v for x in xs) >= q * n - 0.01 * n


def test_heavy_hitters_on_a_skewed_partitioned_input(spark):
    """Misra-Gries summaries per task merge to the same heavy hitters as exact counts."""
    rows = [("/hot",)] * 3000 + [("/warm",)] * 400 + [(f"/cold/{i}",) for i in range(20000)]
    df = spark.createDataFrame(rows, "url string").repartition(7)
    log = df.select(F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.0")).alias("request"))
    got = {r.url: r.hits for r in sketches.approx_top_urls(log, support=0.01, error=0.0005).collect()}
    total = len(rows)
    assert set(got) == {"/hot", "/warm"}
    assert abs(got["/hot"] - 3000) <= 0.0005 * total and abs(got["/warm"] - 400) <= 0.0005 * total


def test_visits_cross_bucket_edges(spark):
    import datetime as dt

    from loglens.operators.sessions import host_sessions

    T = dt.datetime
    # Made-up rows: a chain every 20 minutes over three hours, a row exactly 30
    # minutes later (same visit), then one 31 minutes after that (new visit).
    chain = [T(2024, 7, 1, 10, 50) + dt.timedelta(minutes=20 * i) for i in range(10)]
    rows = [("h", t, 1) for t in chain]
    rows += [("h", chain[-1] + dt.timedelta(minutes=30), 2), ("h", chain[-1] + dt.timedelta(minutes=61), None)]
    rows += [("h", chain[0], None)]
    log = spark.createDataFrame(rows, "host string, ts timestamp, bytes long")
    got = sorted(tuple(r) for r in host_sessions(log).collect())
    assert got == [
        ("h", chain[0], chain[-1] + dt.timedelta(minutes=30), 12, 12),
        ("h", chain[-1] + dt.timedelta(minutes=61), chain[-1] + dt.timedelta(minutes=61), 1, None),
    ]


@pytest.mark.parametrize("folder", FOLDERS)
def test_redelivered_files_against_direct_comparison(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    contents = {}
    for r in tables.log_lines(spark, root).orderBy("file_name", "line_no").collect():
        contents.setdefault(r.file_name, []).append(r.value)
    names = [r.file_name for r in tables.log_files(spark, root).collect()]
    expected = set()
    for name in names:
        if name.endswith("-r1.log"):
            original = name[: -len("-r1.log")] + ".log"
            found = original in names
            expected.add((name, original if found else None, len(contents.get(name, [])),
                           len(contents.get(original, [])) if found else None,
                           found and contents.get(name, []) == contents.get(original, [])))
    got = {tuple(r) for r in runs.redelivered_files(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_strict_rows_are_rows_of_the_full_parse(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    strict = runs.parse_log_strict(spark, root)
    full = runs.parse_log(spark, root)
    assert strict.exceptAll(full).count() == 0
    assert strict.where(F.col("status").isNull() | F.col("bytes").isNull()).count() == 0
    assert full.exceptAll(strict).where(F.col("status").isNotNull() & F.col("bytes").isNotNull()).count() == 0

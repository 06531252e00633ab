"""Reports for planning a site's servers, against plain Python on the same rows."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import Counter, OrderedDict

import numpy as np
import pytest

from loglens.operators import caching, incidents, traffic
from loglens.plans import jobs, runs
from loglens.sources import tables
from loglens.sources.sinks import read_report

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def plain_outages(rows: list, least: float) -> dict:
    every, found = sorted(ts for _, ts in rows), {}
    for server in {s for s, _ in rows}:
        own = [ts for s, ts in rows if s == server]
        moments = sorted(set(own))
        for a, b in zip(moments, moments[1:]):
            others = bisect_left(every, b) - bisect_right(every, a)
            expected = others * len(own) / max(len(every) - len(own), 1)
            if others and expected >= least:
                found[server, a, b] = others, expected
    return found


def test_a_log_of_one_server_has_no_outages(spark):
    rows = [("a", dt.datetime(2024, 3, day)) for day in (1, 2, 9)] + [(None, dt.datetime(2024, 3, 4)), ("b", None)]
    log = spark.createDataFrame(rows, "server string, ts timestamp")
    assert incidents.server_outages(log, 0).count() == 0
    assert incidents.server_outages(log.where("false")).count() == 0


def test_forecast_beats_last_week(spark, root):
    counts = Counter(
        r.ts.replace(minute=0, second=0)
        for r in tables.access_records(spark, root).where("request IS NOT NULL AND ts IS NOT NULL").select("ts").collect()
    )
    midnight = max(counts).replace(hour=0)
    rows = {r.window_start: (r.actual, r.forecast) for r in runs.traffic_forecast(spark, root).collect()}
    assert sorted(rows) == [midnight + i * HOUR for i in range(-168, 168)]
    past = [h for h in rows if h < midnight]
    assert all(rows[h][0] == counts[h] for h in past)
    assert all(rows[h][0] is None for h in rows if h >= midnight)
    assert all(forecast >= 0 for _, forecast in rows.values())
    error = sum(abs(rows[h][1] - counts[h]) for h in past)
    assert error <= sum(abs(counts[h - 168 * HOUR] - counts[h]) for h in past)


def test_forecasts_use_no_rows_of_their_own_week(spark):
    # Made-up traffic: one request an hour for three weeks, then a flood.
    begin = dt.datetime(2024, 3, 4)
    calm = [("x", begin + i * HOUR) for i in range(21 * 24)]
    flood = [("x", begin + (21 * 24 + i // 9) * HOUR) for i in range(7 * 24 * 9 + 1)]
    log = spark.createDataFrame(calm + flood, "request string, ts timestamp")
    midnight = begin + dt.timedelta(days=28)
    rows = traffic.traffic_forecast(log).collect()
    assert {r.forecast for r in rows if r.window_start < midnight} == {1.0}
    assert traffic.traffic_forecast(log.where("false")).count() == 0
    assert {r.forecast for r in traffic.traffic_forecast(log.limit(1)).collect()} == {0.0}


def plain_cache(requests: list, size: int) -> tuple[int, int]:
    """Hits and their bytes of a cache that drops the page not asked for the longest."""
    kept, hits, volume = OrderedDict(), 0, 0
    for url, n in requests:
        if url in kept:
            hits, volume = hits + 1, volume + (n or 0)
            kept.move_to_end(url)
        else:
            kept[url] = True
            if len(kept) > size:
                kept.popitem(last=False)
    return hits, volume


def expected_sizes(requests: list) -> list:
    urls, size, rows = len({u for u, _ in requests}), 1, []
    while requests:
        hits, volume = plain_cache(requests, size)
        rows.append((size, len(requests), hits, pytest.approx(hits / len(requests)), volume))
        if size >= urls:
            break
        size *= 2
    return rows


def test_earlier_smaller():
    rng = random.Random(5)
    for size in (0, 1, 2, 3, 64, 257):
        values = [rng.randrange(size // 2 + 1) for _ in range(size)]
        want = [sum(w < v for w in values[:i]) for i, v in enumerate(values)]
        assert caching.earlier_smaller(np.array(values, dtype=np.int64)).tolist() == want


@pytest.mark.parametrize("count, pages, least_block", [(900, 60, 1), (900, 1, 7), (500, 5000, 100), (300, 40, 1000), (1, 1, 1), (0, 1, 1)])
def test_cache_of_each_size(spark, count, pages, least_block):
    rng = random.Random(count + pages)
    # A few pages get most requests.
    requests = [(f"/{int(pages * rng.random() ** 3)}", rng.choice([None, 5, 1 << 40])) for _ in range(count)]
    rows = [(url, n, i) for i, (url, n) in enumerate(requests)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "url string, bytes long, at long")
    got = caching.cache_sizing(table, ["at"], least_block).orderBy("cache_urls").collect()
    assert [tuple(r) for r in got] == expected_sizes(requests)


def test_cache_job_reads_servers_in_true_time_order(spark, tmp_path):
    # Made-up lines of two servers; /b of the second server comes between the two /a of the first.
    line = 'h - - [01/Jul/2024:{} {}] "{}" {} {}\n'
    (tmp_path / "e").mkdir()
    (tmp_path / "w").mkdir()
    (tmp_path / "w" / "1.log").write_text(
        line.format("10:00:00", "-0400", "GET /a HTTP/1.0", 200, 7) + "\n" + line.format("10:00:02", "-0400", "GET /a", 200, 8)
        + line.format("10:00:02", "-0400", "GET /a?x HTTP/1.0", 404, 9) + line.format("10:00:02", "-0400", "get /a", 200, 9)
        + line.format("10:00:02", "-0400", "GET /a", 200, "-")
    )
    (tmp_path / "e" / "1.log").write_text(line.format("19:30:01", "+0530", "GET /b HTTP/1.0", 200, 1))
    out = str(tmp_path / "report")
    jobs.cache_sizing_job(spark, [str(tmp_path / "e"), str(tmp_path / "w")], out)
    report = jobs.ordered_report(read_report(spark, out, jobs.CACHE_REPORT_SCHEMA), "cache_sizing")
    assert [tuple(r) for r in report.collect()] == [(1, 4, 1, 0.25, 0), (2, 4, 2, 0.5, 8)]
    with pytest.raises(Exception, match="(?i)exist"):
        jobs.cache_sizing_job(spark, [str(tmp_path / "e")], out)

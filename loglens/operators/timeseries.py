"""Time projections and event-time window reports.

Windows are Spark's ``window`` buckets on the event time ``ts``: half-open
``[start, end)``, aligned to the epoch in UTC, empty windows not emitted, rows with a
NULL ``ts`` dropped. A tumbling window is a projection; a sliding one is an
``Expand`` that copies each row into duration / slide windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import timeparse as tp
from loglens.functions.request import status_class
from loglens.operators.ranking import top_k, top_k_per_group
from loglens.operators.reports import EVENT_TIME_SQL, url_occurrences


def _kept(log: DataFrame) -> DataFrame:
    """Rows that enter the time reports: a request and a readable time."""
    return log.where(F.col("request").isNotNull() & F.col("ts").isNotNull())


def _flatten(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *cols
    )


def response_series(log: DataFrame) -> DataFrame:
    """Event-time series of response sizes over rows with a request. Columns: ts, bytes."""
    return log.where(F.col("request").isNotNull()).select("ts", "bytes")


def request_dates(log: DataFrame) -> DataFrame:
    """Each request's date text, time text, epoch second of its UTC day and size.
    Columns: day_epoch, date, time, bytes."""
    dated = log.where(F.col("request").isNotNull()).select(
        F.substring("ts_raw", 2, 11).alias("date"),
        F.substring("ts_raw", 14, 8).alias("time"),
        "bytes",
    )
    return dated.select(tp.day_epoch(F.col("date")).alias("day_epoch"), "date", "time", "bytes")


def window_totals(log: DataFrame, duration: str, slide: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Sum of bytes per window (and per ``by`` columns). Columns: window_start,
    window_end, *by, total_bytes."""
    win = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    agg = _kept(log).groupBy(win.alias("window"), *by).agg(F.sum("bytes").alias("total_bytes"))
    return _flatten(agg, *by, "total_bytes")


def top_windows_by_bytes(log: DataFrame, duration: str = "1 day", k: int | None = 30) -> DataFrame:
    """Heaviest windows by bytes, NULL totals last. Columns: window_start,
    window_end, total_bytes."""
    return top_k(window_totals(log, duration), [F.desc_nulls_last("total_bytes"), F.asc("window_start")], k)


def window_bytes_by_size(log: DataFrame, duration: str = "24 hours") -> DataFrame:
    """Bytes per window and response size, largest totals first, no limit. Each total
    is the size times its row count. Columns: window_start, window_end, bytes,
    total_bytes."""
    totals = window_totals(log, duration, by=("bytes",))
    return totals.orderBy(F.desc_nulls_last("total_bytes"), F.asc("window_start"), F.asc_nulls_first("bytes"))


def sliding_window_bytes(
    log: DataFrame, duration: str = "10 minutes", slide: str = "5 minutes", by: Sequence[str] = ("bytes",)
) -> DataFrame:
    """Bytes per sliding window and ``by`` columns; every row is in duration / slide
    windows. Columns: window_start, window_end, *by, total_bytes."""
    return window_totals(log, duration, slide, by)


def window_request_counts(log: DataFrame, duration: str = "24 hours", slide: str | None = None) -> DataFrame:
    """Requests per window in time order. Columns: window_start, window_end, hits."""
    win = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    agg = _kept(log).groupBy(win.alias("window")).agg(F.count(F.lit(1)).alias("hits"))
    return _flatten(agg, "hits").orderBy("window_start")


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Requests, bytes and distinct hosts per UTC hour over rows with a time.
    Columns: window_start, window_end, requests, total_bytes, hosts."""
    agg = (
        log.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", "1 hour").alias("window"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("bytes").alias("total_bytes"),
            F.count_distinct("host").alias("hosts"),
        )
    )
    return _flatten(agg, "requests", "total_bytes", "hosts")


def _with_day(log: DataFrame) -> DataFrame:
    return log.where(F.col("ts").isNotNull()).withColumn("day_start", tp.day_start(F.col("ts")))


def daily_status_counts(log: DataFrame) -> DataFrame:
    """Requests per UTC day and status. Columns: day_start, status, requests."""
    return _with_day(log).groupBy("day_start", "status").agg(F.count(F.lit(1)).alias("requests"))


def daily_error_share(log: DataFrame, ok: int = 200) -> DataFrame:
    """Share of a day's requests whose status is set and not ``ok``. Columns:
    day_start, requests, non_ok, share."""
    agg = _with_day(log).groupBy("day_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") != ok, F.lit(1))).alias("non_ok"),
    )
    return agg.withColumn("share", F.col("non_ok").cast("double") / F.col("requests"))


def daily_distinct_hosts(log: DataFrame) -> DataFrame:
    """Exact distinct hosts and requests per UTC day. Columns: day_start, hosts, requests."""
    return _with_day(log).groupBy("day_start").agg(
        F.count_distinct("host").alias("hosts"), F.count(F.lit(1)).alias("requests")
    )


def daily_distinct_urls(log: DataFrame) -> DataFrame:
    """Exact distinct URLs and URL occurrences per UTC day. Columns: day_start, urls, hits."""
    occ = url_occurrences(_kept(log).withColumn("day_start", tp.day_start(F.col("ts"))), "day_start")
    return occ.groupBy("day_start").agg(F.count_distinct("url").alias("urls"), F.count(F.lit(1)).alias("hits"))


def bytes_per_host_per_day(log: DataFrame) -> DataFrame:
    """Requests and bytes per host and UTC day. Columns: host, day_start, requests, total_bytes."""
    return (
        _with_day(log.where(F.col("host").isNotNull()))
        .groupBy("host", "day_start")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
    )


def host_first_last_seen(log: DataFrame) -> DataFrame:
    """First and last time, rows and distinct UTC days per host. Columns: host,
    first_ts, last_ts, requests, days."""
    return (
        _with_day(log.where(F.col("host").isNotNull()))
        .groupBy("host")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("day_start").alias("days"),
        )
    )


def peak_minute_per_day(log: DataFrame) -> DataFrame:
    """Busiest minute of each UTC day, the earliest on ties. Two aggregations and no
    window: the per-day pick is a max over (requests, -minute). Columns: day_start,
    minute_start, requests."""
    per_minute = (
        _with_day(log)
        .withColumn("minute_start", tp.minute_start(F.col("ts")))
        .groupBy("day_start", "minute_start")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    best = per_minute.groupBy("day_start").agg(
        F.max(F.struct(F.col("requests"), (-F.unix_micros("minute_start")).alias("neg_minute"))).alias("best")
    )
    return best.select(
        "day_start",
        F.timestamp_micros(-F.col("best.neg_minute")).alias("minute_start"),
        F.col("best.requests").alias("requests"),
    )


def top_urls_per_day(log: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested URLs of each UTC day. Columns: day_start, url, hits, rank."""
    occ = url_occurrences(_kept(log).withColumn("day_start", tp.day_start(F.col("ts"))), "day_start")
    counts = occ.groupBy("day_start", "url").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_k_per_group(counts, ["day_start"], [F.desc("hits"), F.asc("url")], k)
    return ranked.select("day_start", "url", "hits", "rank")


def daily_totals(log: DataFrame) -> DataFrame:
    """Requests and bytes per UTC day of rows with a request and a time. Columns:
    window_start, window_end, requests, total_bytes."""
    agg = _kept(log).groupBy(F.window("ts", "1 day").alias("window")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes")
    )
    return _flatten(agg, "requests", "total_bytes")


def hourly_status_mix(log: DataFrame) -> DataFrame:
    """Requests and bytes per UTC hour and status class (2xx, 4xx, ...; NULL for a
    NULL status), over rows with a readable time. Columns: window_start, window_end,
    status_class, requests, total_bytes."""
    agg = (
        log.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", "1 hour").alias("window"), status_class(F.col("status")).alias("status_class"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
    )
    return _flatten(agg, "status_class", "requests", "total_bytes")

# Reference SQL (DuckDB) for the time reports above, over ``access_records``.
# ``EVENT_TIME_SQL`` is the UTC wall-clock time of a row.

TIMED_SQL = f"SELECT *, {EVENT_TIME_SQL} AS ts FROM access_records"
KEPT_SQL = f"SELECT * FROM ({TIMED_SQL}) WHERE request IS NOT NULL AND ts IS NOT NULL"

RESPONSE_SERIES_SQL = f"SELECT ts, bytes FROM ({TIMED_SQL}) WHERE request IS NOT NULL"

REQUEST_DATES_SQL = """
SELECT CAST(epoch(try_strptime(date, '%d/%b/%Y')) AS BIGINT) AS day_epoch, date, time, bytes
FROM (SELECT substr(ts_raw, 2, 11) AS date, substr(ts_raw, 14, 8) AS time, bytes
      FROM access_records WHERE request IS NOT NULL)
"""

HEAVIEST_DAYS_SQL = f"""
SELECT date_trunc('day', ts) AS window_start, date_trunc('day', ts) + INTERVAL 1 day AS window_end,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({KEPT_SQL}) GROUP BY 1, 2 ORDER BY total_bytes DESC NULLS LAST, window_start ASC LIMIT 30
"""

DAY_SIZE_BYTES_SQL = f"""
SELECT date_trunc('day', ts) AS window_start, date_trunc('day', ts) + INTERVAL 1 day AS window_end,
       bytes, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({KEPT_SQL}) GROUP BY 1, 2, 3
ORDER BY total_bytes DESC NULLS LAST, window_start ASC, bytes ASC NULLS FIRST
"""

# Every kept row in its two 10-minute windows that slide by 5 minutes.
SLIDING_ROWS_SQL = f"""
SELECT *, s AS window_start, s + INTERVAL 10 minutes AS window_end
FROM (SELECT *, unnest([time_bucket(INTERVAL 5 minutes, ts) - INTERVAL 5 minutes,
                        time_bucket(INTERVAL 5 minutes, ts)]) AS s FROM ({KEPT_SQL}))
"""

SLIDING_BYTES_BY_SIZE_SQL = f"""
SELECT window_start, window_end, bytes, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({SLIDING_ROWS_SQL}) GROUP BY 1, 2, 3
"""

SLIDING_TOTALS_SQL = f"""
SELECT window_start, window_end, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({SLIDING_ROWS_SQL}) GROUP BY 1, 2
"""

SLIDING_REQUEST_COUNTS_SQL = f"""
SELECT window_start, window_end, count(*) AS hits FROM ({SLIDING_ROWS_SQL})
GROUP BY 1, 2 ORDER BY window_start
"""

DAILY_REQUEST_COUNTS_SQL = f"""
SELECT date_trunc('day', ts) AS window_start, date_trunc('day', ts) + INTERVAL 1 day AS window_end,
       count(*) AS hits
FROM ({KEPT_SQL}) GROUP BY 1, 2 ORDER BY window_start
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 hour AS window_end,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT host) AS hosts
FROM ({TIMED_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_STATUS_COUNTS_SQL = f"""
SELECT date_trunc('day', ts) AS day_start, status, count(*) AS requests
FROM ({TIMED_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_ERROR_SHARE_SQL = f"""
SELECT day_start, requests, non_ok, CAST(non_ok AS DOUBLE) / requests AS share FROM (
  SELECT date_trunc('day', ts) AS day_start, count(*) AS requests,
         count(*) FILTER (WHERE status <> 200) AS non_ok
  FROM ({TIMED_SQL}) WHERE ts IS NOT NULL GROUP BY 1)
"""

DAILY_DISTINCT_HOSTS_SQL = f"""
SELECT date_trunc('day', ts) AS day_start, count(DISTINCT host) AS hosts, count(*) AS requests
FROM ({TIMED_SQL}) WHERE ts IS NOT NULL GROUP BY 1
"""

DAILY_DISTINCT_URLS_SQL = f"""
SELECT day_start, count(DISTINCT url) AS urls, count(*) AS hits FROM (
  SELECT date_trunc('day', ts) AS day_start, unnest(string_split(request, ' ')) AS url FROM ({KEPT_SQL})
) WHERE starts_with(url, '/') GROUP BY 1
"""

HOST_DAY_BYTES_SQL = f"""
SELECT host, date_trunc('day', ts) AS day_start, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({TIMED_SQL}) WHERE ts IS NOT NULL AND host IS NOT NULL GROUP BY 1, 2
"""

HOST_FIRST_LAST_SEEN_SQL = f"""
SELECT host, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
       count(DISTINCT date_trunc('day', ts)) AS days
FROM ({TIMED_SQL}) WHERE ts IS NOT NULL AND host IS NOT NULL GROUP BY 1
"""

PEAK_MINUTE_SQL = f"""
SELECT day_start, minute_start, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day_start ORDER BY requests DESC, minute_start ASC) AS r
  FROM (SELECT date_trunc('day', ts) AS day_start, date_trunc('minute', ts) AS minute_start, count(*) AS requests
        FROM ({TIMED_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2)
) WHERE r = 1
"""

TOP_URLS_PER_DAY_SQL = f"""
SELECT day_start, url, hits, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day_start ORDER BY hits DESC, url ASC) AS rank
  FROM (SELECT day_start, url, count(*) AS hits FROM (
          SELECT date_trunc('day', ts) AS day_start, unnest(string_split(request, ' ')) AS url
          FROM ({KEPT_SQL})) WHERE starts_with(url, '/') GROUP BY 1, 2)
) WHERE rank <= 10
"""


HOURLY_STATUS_MIX_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 hour AS window_end,
       CAST(floor(status / 100) AS BIGINT) || 'xx' AS status_class, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({TIMED_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

"""Host, URL, status and byte reports over the typed log table.

Every report is a lazy DataFrame built from Spark's own operators. Aggregations are
hash aggregations with a partial (map-side) step, so a hot host or URL is combined in
each task before the shuffle and never lands whole in one task. Rankings order by
the metric and then by the group key, so the cut at k is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import request as rq
from loglens.operators.ranking import top_k, top_k_per_group


def url_occurrences(log: DataFrame, *carry: str) -> DataFrame:
    """One row per URL occurrence (``url`` plus the ``carry`` columns): request tokens
    split at single spaces that start with ``/``, over rows with a request."""
    return log.where(F.col("request").isNotNull()).select(
        *carry, F.explode(rq.url_tokens(F.col("request"))).alias("url")
    )


def top_hosts(log: DataFrame, contains: str = "GET", k: int | None = 10) -> DataFrame:
    """Hosts with the most requests whose text contains ``contains`` (case-sensitive
    substring, so ``POST /WIDGET`` counts for GET). NULL host is a group of its own.
    Columns: host, requests."""
    counts = (
        log.where(F.col("request").isNotNull() & F.col("request").contains(contains))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return top_k(counts, [F.desc("requests"), F.asc_nulls_first("host")], k)


def top_urls(log: DataFrame, k: int | None = 10) -> DataFrame:
    """The most requested URLs. Columns: url, hits."""
    counts = url_occurrences(log).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(counts, [F.desc("hits"), F.asc("url")], k)


def total_bytes(log: DataFrame) -> DataFrame:
    """Total response bytes of each period over rows that have a host; NULL when no
    such row has bytes. Columns: period, total_bytes."""
    return log.groupBy("period").agg(
        F.sum(F.when(F.col("host").isNotNull(), F.col("bytes"))).alias("total_bytes")
    )


def total_bytes_of_inputs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row per separately read input: period, total_bytes over its rows
    with a host. Each input is aggregated before the union, so an empty input still
    gives its row (with NULL)."""
    parts = [
        log.where(F.col("host").isNotNull())
        .agg(F.sum("bytes").alias("total_bytes"))
        .select(F.lit(period).alias("period"), "total_bytes")
        for period, log in logs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def non_ok_requests(log: DataFrame, ok: int = 200) -> DataFrame:
    """Every row whose status is set and differs from ``ok``. Columns: host, status."""
    return log.where(F.col("status") != ok).select("host", "status")


def requests_per_host(log: DataFrame) -> DataFrame:
    """Rows per host, NULL host included, unfiltered. Columns: host, requests."""
    return log.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


# Ranking of every host through SQL; ``{view}`` is the registered log view. A NULL
# host is its own group and scores 0 because count(host) skips it.
HOST_RANKING_SQL = """
SELECT host, count(host) AS requests
FROM {view}
GROUP BY host
ORDER BY requests DESC, host ASC NULLS FIRST
"""

# Total response bytes per host through SQL; ``{view}`` is the registered log view.
BYTES_PER_HOST_SQL = """
SELECT host, sum(bytes) AS total_bytes
FROM {view}
GROUP BY host
"""


def bytes_per_host(log: DataFrame) -> DataFrame:
    """Sum of bytes per host, NULL host included. Columns: host, total_bytes."""
    return log.groupBy("host").agg(F.sum("bytes").alias("total_bytes"))


def top_hosts_by_bytes(log: DataFrame, k: int | None = 10) -> DataFrame:
    """Hosts that received the most bytes. Columns: host, total_bytes, requests."""
    per_host = log.groupBy("host").agg(
        F.sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("requests")
    )
    return top_k(per_host, [F.desc_nulls_last("total_bytes"), F.asc_nulls_first("host")], k)


def status_counts(log: DataFrame) -> DataFrame:
    """Requests and bytes per status, NULL status included. Columns: status,
    requests, total_bytes."""
    return log.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes")
    )


def status_class_bytes(log: DataFrame) -> DataFrame:
    """Requests and bytes per status class (2xx, 4xx, ...). Columns: status_class,
    requests, total_bytes."""
    return (
        log.select(rq.status_class(F.col("status")).alias("status_class"), "bytes")
        .groupBy("status_class")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
    )


def request_parts(log: DataFrame) -> DataFrame:
    """Each row's request split into method, page and protocol. Columns: host,
    request, method, page, protocol."""
    pieces = log.select("host", "request", rq.request_pieces(F.col("request")).alias("_p"))
    return pieces.select(
        "host",
        "request",
        F.try_element_at("_p", F.lit(1)).alias("method"),
        F.try_element_at("_p", F.lit(2)).alias("page"),
        F.try_element_at("_p", F.lit(3)).alias("protocol"),
    )


def method_counts(log: DataFrame) -> DataFrame:
    """Requests and bytes per request method (case kept). Columns: method,
    requests, total_bytes."""
    return (
        log.where(F.col("request").isNotNull())
        .select(rq.method(F.col("request")).alias("method"), "bytes")
        .groupBy("method")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
    )


def protocol_counts(log: DataFrame) -> DataFrame:
    """Requests per protocol, NULL for requests with fewer than three pieces.
    Columns: protocol, requests."""
    return (
        log.where(F.col("request").isNotNull())
        .select(rq.protocol(F.col("request")).alias("protocol"))
        .groupBy("protocol")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def url_extension_mix(log: DataFrame) -> DataFrame:
    """Requests and bytes per file type of the requested page. Columns: extension,
    requests, total_bytes."""
    pages = log.where(F.col("request").isNotNull()).select(
        rq.page(F.col("request")).alias("page"), "bytes"
    )
    return (
        pages.where(F.col("page").startswith("/"))
        .select(rq.extension(F.col("page")).alias("extension"), "bytes")
        .groupBy("extension")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
    )


def not_found_urls(log: DataFrame, status: int = 404) -> DataFrame:
    """Every URL answered with ``status``, most frequent first. Columns: url, hits."""
    counts = (
        url_occurrences(log.where(F.col("status") == status))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return counts.orderBy(F.desc("hits"), F.asc("url"))


def top_urls_by_bytes(log: DataFrame, k: int | None = 10) -> DataFrame:
    """URLs that served the most bytes; a request with two URL tokens adds its bytes
    to both. Columns: url, total_bytes, hits."""
    per_url = (
        url_occurrences(log, "bytes")
        .groupBy("url")
        .agg(F.sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("hits"))
    )
    return top_k(per_url, [F.desc_nulls_last("total_bytes"), F.asc("url")], k)


def top_hosts_per_period(log: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with most rows in each period. Columns: period, host, requests, rank."""
    counts = (
        log.where(F.col("host").isNotNull())
        .groupBy("period", "host")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    ranked = top_k_per_group(counts, ["period"], [F.desc("requests"), F.asc("host")], k)
    return ranked.select("period", "host", "requests", "rank")


def host_period_comparison(log: DataFrame, first: str = "2024-07", second: str = "2024-08",
                           names: tuple[str, str] = ("july_requests", "august_requests")) -> DataFrame:
    """Rows per host in two periods side by side, 0 where a host has none. One
    aggregation with conditional counts instead of a pivot or a join. Columns: host,
    july_requests, august_requests."""
    in_first = F.col("period") == first
    in_second = F.col("period") == second
    return (
        log.where(F.col("host").isNotNull() & (in_first | in_second))
        .groupBy("host")
        .agg(
            F.count(F.when(in_first, F.lit(1))).alias(names[0]),
            F.count(F.when(in_second, F.lit(1))).alias(names[1]),
        )
    )


def period_summary(log: DataFrame) -> DataFrame:
    """One row per period: requests, distinct hosts, bytes of rows with a host,
    non-200 responses and rows with an unreadable time. Needs ``ts``."""
    return log.groupBy("period").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.sum(F.when(F.col("host").isNotNull(), F.col("bytes"))).alias("total_bytes"),
        F.count(F.when(F.col("status") != 200, F.lit(1))).alias("non_ok"),
        F.count(F.when(F.col("ts").isNull(), F.lit(1))).alias("bad_time"),
    )


# Reference SQL (DuckDB) for the reports above, over the table ``access_records``.
# Used by the tests to check each report independently of Spark.

# Event time in DuckDB: ts_raw without its leading '[' read as UTC wall clock.
EVENT_TIME_SQL = (
    "try_strptime(CASE WHEN starts_with(ts_raw, '[') THEN substr(ts_raw, 2) ELSE ts_raw END, "
    "'%d/%b/%Y:%H:%M:%S')"
)

# URL occurrences: request tokens split at single spaces that start with '/'.
URL_OCCURRENCES_SQL = """
SELECT * FROM (
  SELECT *, unnest(string_split(request, ' ')) AS url FROM access_records WHERE request IS NOT NULL
) WHERE starts_with(url, '/')
"""

TOP_GET_HOSTS_SQL = """
SELECT host, count(*) AS requests FROM access_records
WHERE request IS NOT NULL AND contains(request, 'GET')
GROUP BY host ORDER BY requests DESC, host ASC NULLS FIRST LIMIT 10
"""

TOP_URL_TOKENS_SQL = f"""
SELECT url, count(*) AS hits FROM ({URL_OCCURRENCES_SQL})
GROUP BY url ORDER BY hits DESC, url ASC LIMIT 10
"""

PERIOD_BYTES_SQL = """
SELECT period, CAST(sum(CASE WHEN host IS NOT NULL THEN bytes END) AS BIGINT) AS total_bytes
FROM access_records GROUP BY period
"""

NON_OK_REQUESTS_SQL = "SELECT host, status FROM access_records WHERE status <> 200"

REQUESTS_PER_HOST_SQL = "SELECT host, count(*) AS requests FROM access_records GROUP BY host"

HOST_RANKING_CHECK_SQL = """
SELECT host, count(host) AS requests FROM access_records
GROUP BY host ORDER BY requests DESC, host ASC NULLS FIRST
"""

HOST_BYTES_SQL = "SELECT host, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM access_records GROUP BY host"

TOP_HOSTS_BY_BYTES_SQL = """
SELECT host, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS requests FROM access_records
GROUP BY host ORDER BY total_bytes DESC NULLS LAST, host ASC NULLS FIRST LIMIT 10
"""

STATUS_COUNTS_SQL = """
SELECT status, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM access_records GROUP BY status
"""

STATUS_CLASS_BYTES_SQL = """
SELECT CAST(floor(status / 100) AS BIGINT) || 'xx' AS status_class, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM access_records GROUP BY 1
"""

REQUEST_PIECES_SQL = """
SELECT host, request, p[1] AS method, p[2] AS page, p[3] AS protocol
FROM (SELECT host, request, regexp_extract_all(request, '[^ ]+') AS p FROM access_records)
"""

METHOD_COUNTS_SQL = """
SELECT regexp_extract_all(request, '[^ ]+')[1] AS method, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM access_records WHERE request IS NOT NULL GROUP BY 1
"""

PROTOCOL_COUNTS_SQL = """
SELECT regexp_extract_all(request, '[^ ]+')[3] AS protocol, count(*) AS requests
FROM access_records WHERE request IS NOT NULL GROUP BY 1
"""

EXTENSION_MIX_SQL = """
SELECT lower(regexp_extract(regexp_extract(split_part(page, '?', 1), '[^/]*$'), '\\.([^.]*)$', 1)) AS extension,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM (SELECT regexp_extract_all(request, '[^ ]+')[2] AS page, bytes FROM access_records
      WHERE request IS NOT NULL)
WHERE starts_with(page, '/') GROUP BY 1
"""

NOT_FOUND_URLS_SQL = """
SELECT url, count(*) AS hits FROM (
  SELECT unnest(string_split(request, ' ')) AS url FROM access_records
  WHERE status = 404 AND request IS NOT NULL
) WHERE starts_with(url, '/') GROUP BY url ORDER BY hits DESC, url ASC
"""

TOP_URLS_BY_BYTES_SQL = f"""
SELECT url, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS hits FROM ({URL_OCCURRENCES_SQL})
GROUP BY url ORDER BY total_bytes DESC NULLS LAST, url ASC LIMIT 10
"""

TOP_HOSTS_PER_PERIOD_SQL = """
SELECT period, host, requests, CAST(rank AS INTEGER) AS rank FROM (
  SELECT period, host, requests,
         row_number() OVER (PARTITION BY period ORDER BY requests DESC, host ASC) AS rank
  FROM (SELECT period, host, count(*) AS requests FROM access_records
        WHERE host IS NOT NULL GROUP BY period, host)
) WHERE rank <= 10
"""

HOST_PERIOD_COMPARISON_SQL = """
SELECT host, count(*) FILTER (WHERE period = '2024-07') AS july_requests,
       count(*) FILTER (WHERE period = '2024-08') AS august_requests
FROM access_records WHERE host IS NOT NULL AND period IN ('2024-07', '2024-08') GROUP BY host
"""

PERIOD_SUMMARY_SQL = f"""
SELECT period, count(*) AS requests, count(DISTINCT host) AS hosts,
       CAST(sum(CASE WHEN host IS NOT NULL THEN bytes END) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE status <> 200) AS non_ok,
       count(*) FILTER (WHERE {EVENT_TIME_SQL} IS NULL) AS bad_time
FROM access_records GROUP BY period
"""

ACCESS_RECORDS_SQL = "SELECT * FROM access_records"

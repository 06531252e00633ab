"""Approximate reports for very large logs: distinct counts, quantiles and heavy
hitters, each with a stated error bound and bounded memory per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import timeparse as tp
from loglens.functions.request import url_tokens
from loglens.operators.reports import url_occurrences


def approx_distinct_hosts_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per UTC day (relative standard
    deviation ``rsd``) and the exact row count. Columns: day_start, hosts, requests."""
    return (
        log.where(F.col("ts").isNotNull())
        .groupBy(tp.day_start(F.col("ts")).alias("day_start"))
        .agg(F.approx_count_distinct("host", rsd).alias("hosts"), F.count(F.lit(1)).alias("requests"))
    )


# Sketches of 2^14 registers: at most 16 KB a day, and a standard error of 0.8 percent.
DAILY_SKETCH_SIZE = 14


def daily_host_sketches(log: DataFrame) -> DataFrame:
    """A mergeable summary of each day's hosts, of bounded size. Columns: day, hosts_sketch."""
    return (
        log.where(F.col("host").isNotNull() & F.col("ts").isNotNull())
        .groupBy(tp.day_start(F.col("ts")).cast("date").alias("day"))
        .agg(F.hll_sketch_agg("host", F.lit(DAILY_SKETCH_SIZE)).alias("hosts_sketch"))
    )


def distinct_hosts_of_spans(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Estimated distinct hosts of each span (first_day, last_day), both days included, from the
    days' summaries alone; a host seen on several days counts once. A span without any summarised
    day gives no row. Columns: first_day, last_day, hosts."""
    days = spans.distinct().select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return days.join(sketches, "day").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("hosts_sketch")).alias("hosts")
    )


def every_span(sketches: DataFrame) -> DataFrame:
    """All spans that begin and end on a summarised day. Columns: first_day, last_day."""
    days = F.sort_array(F.collect_set("day"))  # one short array of the log's days
    first = sketches.agg(days.alias("days")).select("days", F.explode("days").alias("first_day"))
    return first.select("first_day", F.explode(F.filter("days", lambda day: day >= F.col("first_day"))).alias("last_day"))


def approx_distinct_urls_per_period(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct URLs and exact URL occurrences per period; a period with no
    URL gives 0 and 0. Columns: period, urls, hits."""
    occ = log.select(
        "period",
        F.explode_outer(F.when(F.col("request").isNotNull(), url_tokens(F.col("request")))).alias("url"),
    )
    return occ.groupBy("period").agg(
        F.approx_count_distinct("url", rsd).alias("urls"), F.count("url").alias("hits")
    )


def approx_bytes_quantiles_per_day(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of response size per UTC day. Each is a
    value that occurs that day, with rank error at most n / ``accuracy``. Columns:
    day_start, n, p50, p90, p99."""
    agg = (
        log.where(F.col("ts").isNotNull() & F.col("bytes").isNotNull())
        .groupBy(tp.day_start(F.col("ts")).alias("day_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    return agg.select(
        "day_start",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_urls(log: DataFrame, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Heavy-hitter URLs: every URL with at least ``support`` of all occurrences, found with
    Spark's frequent-items sketch instead of an exact count of every distinct URL.

    Each task keeps a bounded number of counters, so estimated hits are off by at most
    ``error`` * N: every URL with ``support`` * N occurrences is reported, and none with fewer
    than (``support`` - 2 * ``error``) * N. Columns: url, hits.
    """
    # At most this many URLs can have half the support.
    most = math.ceil(2 / support)
    tracked = max(most, math.ceil(5 / error))
    found = url_occurrences(log).agg(
        F.expr(f"approx_top_k(url, {most}, {tracked})").alias("top"), F.count("url").alias("total")
    )
    return (
        found.select("total", F.explode("top").alias("top"))
        .where(F.col("top.count") >= F.col("total") * F.lit(support - error))
        .select(F.col("top.item").alias("url"), F.col("top.count").alias("hits"))
    )

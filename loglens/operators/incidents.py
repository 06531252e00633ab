"""Reports on trouble: how long a page stays broken, and when a server fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import timeparse as tp
from loglens.functions.request import page
from loglens.operators.reports import EVENT_TIME_SQL
from loglens.session import materialize


def error_recovery_time(log: DataFrame) -> DataFrame:
    """One row per server error (status 5xx) with the next later success (2xx or 3xx) of the same
    URL, from any host. Columns: url, failed_at, status, recovered_at, recovery_seconds; the last
    two are NULL if no success follows.

    Equal rows are counted first, so a URL has at most a few rows per second. Each day of a URL is
    searched on its own; the first success of its next day with one stands in for all later
    days, which spreads a URL that gets a large part of all requests."""
    url, status = page(F.col("request")), F.col("status")
    events = (
        log.select(url.alias("url"), "ts", "status")
        .where(F.col("url").startswith("/") & F.col("ts").isNotNull())
        .where(status.between(500, 599) | status.between(200, 399))
        .groupBy("url", "ts", F.when(status >= 500, status).alias("status"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("success", F.when(F.col("status").isNull(), F.col("ts")))
        .withColumn("day", tp.day_start(F.col("ts")))
    )
    # Latest first, so that a row's successors come before it.
    later_days = Window.partitionBy("url").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = events.groupBy("url", "day").agg(F.min("success").alias("first")).select(
        "url", F.lit(None).cast("int").alias("status"), F.lit(0).cast("long").alias("n"),
        F.last("first", ignorenulls=True).over(later_days).alias("success"), "day",
    )
    within = later.where("success IS NOT NULL").withColumn("ts", F.col("success")).unionByName(events)
    after = (
        Window.partitionBy("url", "day").orderBy(F.desc(F.unix_micros("ts"))).rangeBetween(Window.unboundedPreceding, -1)
    )
    errors = within.withColumn("recovered_at", F.min("success").over(after)).where("status IS NOT NULL")
    return errors.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(
        "url", F.col("ts").alias("failed_at"), "status", "recovered_at",
        (F.unix_seconds("recovered_at") - F.unix_seconds("ts")).alias("recovery_seconds"),
    )


def server_outages(log: DataFrame, least: float = 8) -> DataFrame:
    """Times when one of a site's servers had no request although the others were busy. Needs
    ``server`` and ``ts``. A stretch between two successive requests of a server counts if it
    would have had ``least`` requests in it by its usual share of the traffic.

    Requests are counted per server and second first. Stretches are then found within each hour,
    and only the first and last second of each hour meet those of other hours. A log of one
    server has no outages. Columns: server, silent_from, silent_until, other_requests,
    expected_requests."""
    seconds = materialize(
        log.where("server IS NOT NULL AND ts IS NOT NULL").groupBy("server", "ts").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("hour", tp.hour_start(F.col("ts"))),
        "server-seconds",
    )
    n = F.sum("n")
    up_to_now = n.over(Window.partitionBy("hour").orderBy("ts"))  # servers of one second included
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("hour").agg(n.alias("n")).select("hour", F.coalesce(n.over(earlier_hours), F.lit(0)).alias("earlier"))
    counted = seconds.withColumn("through", up_to_now).withColumn(
        "before", F.col("through") - n.over(Window.partitionBy("hour", "ts"))
    ).join(hours, "hour")
    second = F.struct(
        "ts", (F.col("earlier") + F.col("before")).alias("before"), (F.col("earlier") + F.col("through")).alias("through")
    )
    within = counted.select("server", second.alias("to"), F.lag(second).over(Window.partitionBy("server", "hour").orderBy("ts")).alias("from"))
    edges = counted.groupBy("server", "hour").agg(F.min(second).alias("first"), F.max(second).alias("last"))
    across = edges.select("server", F.col("first").alias("to"), F.lag("last").over(Window.partitionBy("server").orderBy("hour")).alias("from"))
    # The server itself has no request in between, so all that is counted there went to others.
    stretches = within.unionByName(across).where(F.col("from").isNotNull()).select(
        "server", F.col("from.ts").alias("silent_from"), F.col("to.ts").alias("silent_until"),
        (F.col("to.before") - F.col("from.through")).alias("other_requests"),
    ).where("other_requests > 0")
    shares = seconds.groupBy("server").agg(n.alias("own")).withColumn("others", F.sum("own").over(Window.partitionBy()) - F.col("own"))
    expected = F.col("other_requests") * F.col("own") / F.col("others")
    return stretches.join(shares, "server").withColumn("expected_requests", expected).where(
        F.col("expected_requests") >= least
    ).select("server", "silent_from", "silent_until", "other_requests", "expected_requests")


# Reference SQL (DuckDB) over ``access_records``.

ERROR_RECOVERY_SQL = f"""
WITH hits AS (
  SELECT regexp_extract_all(request, '[^ ]+')[2] AS url, {EVENT_TIME_SQL} AS ts, status FROM access_records
),
pages AS (SELECT * FROM hits WHERE url LIKE '/%' AND ts IS NOT NULL),
errors AS (SELECT url, ts, status FROM pages WHERE status BETWEEN 500 AND 599),
successes AS (SELECT DISTINCT url, ts FROM pages WHERE status BETWEEN 200 AND 399)
SELECT errors.url, errors.ts AS failed_at, errors.status, successes.ts AS recovered_at,
       date_diff('second', errors.ts, successes.ts) AS recovery_seconds
FROM errors ASOF LEFT JOIN successes ON errors.url = successes.url AND errors.ts < successes.ts
"""

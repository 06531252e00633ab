"""Reports for running a site: bandwidth to be billed, traffic spikes and forecasts, returning
hosts and referring pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import timeparse as tp
from loglens.functions.request import method, status_class
from loglens.operators.reports import EVENT_TIME_SQL
from loglens.session import materialize

BILLING_SECONDS = 300
# One interval in so many is dropped before billing: the busiest five percent.
DROPPED_ONE_IN = 20

# A well-formed line in combined format that ends after its agent. Group: 1 = referrer.
COMBINED_PATTERN = (
    r'^[^ ]+ [^ ]+ [^ ]+ \[[^ ]+ [^ ]+\] "[^"]*" [0-9]{1,3} (?:[0-9]+|-) "([^"]*)" "[^"]*"\z'
)


def _timed(log: DataFrame) -> DataFrame:
    return log.where(F.col("request").isNotNull() & F.col("ts").isNotNull())


def monthly_bandwidth_bill(log: DataFrame) -> DataFrame:
    """95th-percentile billing: the largest five-minute volume of each calendar month (UTC)
    once the busiest five percent of its intervals are dropped. Intervals without traffic
    count with volume 0. Columns: month_start, intervals, billed_bytes, billed_mbps."""
    start = tp.floor_to(F.col("ts"), BILLING_SECONDS)
    volumes = _timed(log).groupBy(start.alias("start")).agg(F.sum(F.coalesce("bytes", F.lit(0))).alias("volume"))
    month = F.date_trunc("month", "start")
    every = F.expr(f"sequence(month_start, add_months(month_start, 1) - INTERVAL {BILLING_SECONDS} SECONDS, "
                   f"INTERVAL {BILLING_SECONDS} SECONDS)")
    months = volumes.select(month.alias("month_start")).distinct()
    intervals = months.select("month_start", F.explode(every).alias("start")).join(volumes, "start", "left")
    # A month has at most 8,928 intervals, so sorting its volumes as one array is cheap.
    sorted_volumes = F.sort_array(F.collect_list(F.coalesce("volume", F.lit(0))), asc=False)
    billed = F.expr(f"volumes[CAST(size(volumes) DIV {DROPPED_ONE_IN} AS INT)]")
    return (
        intervals.groupBy("month_start").agg(sorted_volumes.alias("volumes"))
        .select("month_start", F.size("volumes").cast("long").alias("intervals"), billed.alias("billed_bytes"))
        .withColumn("billed_mbps", F.col("billed_bytes") * 8 / BILLING_SECONDS / 1_000_000)
    )


def traffic_spikes(log: DataFrame, factor: float = 3, least: int = 10) -> DataFrame:
    """Hours with at least ``least`` requests and more than ``factor`` times the median of the
    same hour of the day over all days of the log, and the host that sent most of them.
    Columns: window_start, requests, usual_requests, top_host, top_host_requests."""
    per_host = _timed(log).groupBy(tp.hour_start(F.col("ts")).alias("window_start"), "host").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The smallest (-requests, host) is the busiest host, the smallest text at a tie.
    busiest = F.min(F.when(F.col("host").isNotNull(), F.struct((-F.col("n")).alias("minus"), "host")))
    hours = per_host.groupBy("window_start").agg(F.sum("n").alias("requests"), busiest.alias("busiest"))
    day = tp.day_start(F.col("window_start"))
    calendar = hours.agg(F.min(day).alias("first"), F.max(day).alias("last")).select(
        F.explode(F.expr("sequence(first, last + INTERVAL 23 HOURS, INTERVAL 1 HOUR)")).alias("window_start")
    )
    usual = (
        calendar.join(hours, "window_start", "left")
        .groupBy(F.hour("window_start").alias("hour"))
        .agg(F.median(F.coalesce("requests", F.lit(0))).alias("usual_requests"))
    )
    return (
        hours.where(F.col("requests") >= least)
        .withColumn("hour", F.hour("window_start"))
        .join(usual, "hour")
        .where(F.col("requests") > factor * F.col("usual_requests"))
        .select("window_start", "requests", "usual_requests", F.col("busiest.host").alias("top_host"),
                (-F.col("busiest.minus")).alias("top_host_requests"))
    )


def weekly_host_retention(log: DataFrame) -> DataFrame:
    """Of the hosts first seen in each week (Monday to Sunday, UTC), how many were seen in each
    week from then to the last of the log. Columns: cohort_week, weeks_later, cohort_hosts,
    active_hosts, share."""
    week = F.date_trunc("week", "ts").cast("date")
    seen = log.where("host IS NOT NULL AND ts IS NOT NULL").select("host", week.alias("week")).distinct()
    # One row per host with its weeks: no more than the log has weeks.
    hosts = seen.groupBy("host").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    active = (
        hosts.select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_hosts"))
    )
    span = active.agg(F.max("week").alias("last"), F.collect_set("cohort_week").alias("cohorts"))
    grid = span.select("last", F.explode("cohorts").alias("cohort_week")).select(
        "cohort_week", F.explode(F.expr("sequence(cohort_week, last, INTERVAL 7 DAYS)")).alias("week")
    )
    sizes = active.where("week = cohort_week").select("cohort_week", F.col("active_hosts").alias("cohort_hosts"))
    found = F.coalesce("active_hosts", F.lit(0))
    return (
        grid.join(active, ["cohort_week", "week"], "left").join(sizes, "cohort_week")
        .select("cohort_week", F.expr("CAST(datediff(week, cohort_week) DIV 7 AS INT)").alias("weeks_later"),
                "cohort_hosts", found.alias("active_hosts"), (found / F.col("cohort_hosts")).alias("share"))
    )


def traffic_cube(log: DataFrame) -> DataFrame:
    """Requests, distinct hosts and bytes by period, status class and request method, with every
    subtotal and the grand total. ``all_periods``, ``all_statuses`` and ``all_methods`` tell a
    subtotal from a missing value. Columns: period, status_class, method, these three, requests,
    hosts, total_bytes.

    Rows are first summed per host, so the eight copies that a cube makes are of those sums."""
    dimensions = {"period": "all_periods", "status_class": "all_statuses", "method": "all_methods"}
    per_host = log.groupBy(
        "period", status_class(F.col("status")).alias("status_class"), method(F.col("request")).alias("method"), "host"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("host_bytes"))
    cube = per_host.cube(*dimensions).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in dimensions.items()],
        F.sum("n").alias("requests"), F.count_distinct("host").alias("hosts"), F.sum("host_bytes").alias("total_bytes"),
    )
    return cube.select(*dimensions, *dimensions.values(), "requests", "hosts", "total_bytes")


def referring_pages(lines: DataFrame) -> DataFrame:
    """Requests and distinct hosts per referring page, from raw lines in combined format. Lines
    without a referrer and an agent, or with the referrer ``-``, give nothing. Columns:
    referrer, requests, hosts."""
    referred = lines.select(
        F.regexp_extract("value", COMBINED_PATTERN, 1).alias("referrer"),
        F.substring_index("value", " ", 1).alias("host"),
    ).where(~F.col("referrer").isin("", "-"))
    # Counting per host first spreads a page that refers a large part of all requests.
    per_host = referred.groupBy("referrer", "host").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("referrer").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("hosts"))


def traffic_forecast(log: DataFrame, weeks: int = 6) -> DataFrame:
    """Expected requests of each hour of the week after the log's last midnight, and of the week
    before it, forecast from older rows only, next to what came (``actual``, NULL from that
    midnight on).

    The forecast is the median of the same hour of the week and its two neighbours over the
    ``weeks`` before, so one spike or outage does not change it. Hours before the log begins don't
    count; a log that is too short for any gives 0. Columns: window_start, actual, forecast."""
    hours = materialize(_timed(log).groupBy(tp.hour_start(F.col("ts")).alias("hour")).agg(F.count(F.lit(1)).alias("n")), "hourly-requests")
    span = hours.agg(F.min("hour").alias("begin"), tp.day_start(F.max("hour")).alias("midnight")).where("midnight IS NOT NULL")
    windows = span.select("*", F.explode(F.expr(
        "sequence(midnight - INTERVAL 7 DAYS, midnight + INTERVAL 167 HOURS, INTERVAL 1 HOUR)"
    )).alias("window_start"))
    alike = windows.select(
        "window_start", F.explode(F.expr(
            f"transform(sequence(1, {weeks}), week -> window_start - make_interval(0, 0, week))"
        )).alias("same"), "begin",
        F.expr("if(window_start < midnight, midnight - INTERVAL 7 DAYS, midnight)").alias("known_until"),
    ).select("window_start", "begin", "known_until", F.explode(F.expr(
        "sequence(same - INTERVAL 1 HOUR, same + INTERVAL 1 HOUR, INTERVAL 1 HOUR)"
    )).alias("hour")).where("hour >= begin AND hour < known_until")
    forecast = alike.join(hours, "hour", "left").groupBy("window_start").agg(
        F.median(F.coalesce("n", F.lit(0))).alias("forecast")
    )
    return windows.join(forecast, "window_start", "left").join(
        hours.withColumnRenamed("hour", "window_start"), "window_start", "left"
    ).select(
        "window_start", F.expr("if(window_start < midnight, coalesce(n, 0), NULL)").alias("actual"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
    )


# Reference SQL (DuckDB) over ``access_records`` and ``log_lines``.

_TIMED_SQL = f"""
SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM access_records) WHERE request IS NOT NULL AND ts IS NOT NULL
"""

BANDWIDTH_BILL_SQL = f"""
WITH timed AS ({_TIMED_SQL}),
volumes AS (
  SELECT time_bucket(INTERVAL 5 minutes, ts) AS start, sum(coalesce(bytes, 0)) AS volume FROM timed GROUP BY 1
),
months AS (SELECT DISTINCT date_trunc('month', start)::TIMESTAMP AS month_start FROM volumes),
grid AS (
  SELECT month_start, unnest(range(month_start, month_start + INTERVAL 1 month, INTERVAL 5 minutes)) AS start FROM months
),
ranked AS (
  SELECT month_start, coalesce(volume, 0) AS volume, count(*) OVER (PARTITION BY month_start) AS intervals,
         row_number() OVER (PARTITION BY month_start ORDER BY coalesce(volume, 0) DESC) AS place
  FROM grid LEFT JOIN volumes USING (start)
)
SELECT month_start, intervals, CAST(volume AS BIGINT) AS billed_bytes,
       CAST(volume AS DOUBLE) * 8 / 300 / 1000000 AS billed_mbps
FROM ranked WHERE place = floor(intervals * 5 / 100) + 1
"""

TRAFFIC_SPIKES_SQL = f"""
WITH timed AS (SELECT date_trunc('hour', ts) AS h, host FROM ({_TIMED_SQL})),
hours AS (SELECT h, count(*) AS requests FROM timed GROUP BY h),
grid AS (
  SELECT unnest(range(date_trunc('day', min(h))::TIMESTAMP, date_trunc('day', max(h))::TIMESTAMP + INTERVAL 1 day,
                      INTERVAL 1 hour)) AS h FROM hours
),
usual AS (
  SELECT hour(h) AS hour_of_day, median(coalesce(requests, 0)) AS usual_requests
  FROM grid LEFT JOIN hours USING (h) GROUP BY 1
),
top AS (
  SELECT h, host, count(*) AS n, row_number() OVER (PARTITION BY h ORDER BY count(*) DESC, host) AS place
  FROM timed WHERE host IS NOT NULL GROUP BY h, host
)
SELECT hours.h AS window_start, requests, usual_requests, top.host AS top_host, top.n AS top_host_requests
FROM hours JOIN usual ON hour(hours.h) = hour_of_day LEFT JOIN top ON top.h = hours.h AND place = 1
WHERE requests >= 10 AND requests > 3 * usual_requests
"""

HOST_RETENTION_SQL = f"""
WITH seen AS (
  SELECT DISTINCT host, CAST(date_trunc('week', ts) AS DATE) AS week
  FROM (SELECT host, {EVENT_TIME_SQL} AS ts FROM access_records) WHERE host IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (SELECT host, min(week) AS cohort_week FROM seen GROUP BY host),
sizes AS (SELECT cohort_week, count(*) AS cohort_hosts FROM cohorts GROUP BY 1),
grid AS (
  SELECT cohort_week, cohort_hosts,
         unnest(range(0, CAST(((SELECT max(week) FROM seen) - cohort_week) // 7 AS BIGINT) + 1)) AS weeks_later FROM sizes
),
active AS (
  SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS n
  FROM seen JOIN cohorts USING (host) GROUP BY 1, 2
)
SELECT cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_hosts, coalesce(n, 0) AS active_hosts,
       coalesce(n, 0) / cohort_hosts AS share
FROM grid LEFT JOIN active USING (cohort_week, weeks_later)
"""

# The text after the request and its two numbers is cut at its quotes.
REFERRING_PAGES_SQL = r"""
WITH cut AS (
  SELECT split_part(value, ' ', 1) AS host, string_split(value, '"') AS parts FROM log_lines
)
SELECT parts[4] AS referrer, count(*) AS requests, count(DISTINCT host) AS hosts
FROM cut
WHERE len(parts) = 7 AND parts[5] = ' ' AND parts[7] = '' AND parts[4] NOT IN ('', '-')
  AND regexp_full_match(parts[1], '[^ ]+ [^ ]+ [^ ]+ \[[^ ]+ [^ ]+\] ')
  AND regexp_full_match(parts[3], ' [0-9]{1,3} ([0-9]+|-) ')
GROUP BY 1
"""

TRAFFIC_CUBE_SQL = """
SELECT period, status_class, method, grouping(period) = 1 AS all_periods, grouping(status_class) = 1 AS all_statuses,
       grouping(method) = 1 AS all_methods, count(*) AS requests, count(DISTINCT host) AS hosts,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM (
  SELECT period, host, bytes, (status // 100) || 'xx' AS status_class, regexp_extract_all(request, '[^ ]+')[1] AS method
  FROM access_records
)
GROUP BY CUBE (period, status_class, method)
"""

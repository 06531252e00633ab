"""Visits (sessions) per host.

A visit is a maximal run of a host's rows in which each row is at most ``gap`` after
the previous one. It is built in two steps so that no task ever holds all rows of a
busy host:

1. Fragments: rows are grouped by host, UTC time bucket (one hour by default) and
   Spark's ``session_window``, which merges rows within ``gap`` of each other. The
   shuffle is keyed by (host, bucket), so a host that sends a third of all rows is
   spread over every bucket it is active in.
2. Visits: a host's fragments (at most a few per active bucket) are ordered by start;
   a fragment that starts more than ``gap`` after the end of the previous one starts
   a new visit, and the fragments of a visit are summed.

Buckets are disjoint in time, so two fragments of one host never overlap and the
rule in step 2 is exactly the gap rule between consecutive rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import timeparse as tp
from loglens.functions.request import page
from loglens.operators.reports import EVENT_TIME_SQL
from loglens.session import materialize


def visit_fragments(log: DataFrame, gap: str = "30 minutes", bucket_seconds: int = tp.SECONDS_PER_HOUR) -> DataFrame:
    """The parts of each host's visits that lie in one time bucket. ``visit`` numbers the host's
    visits. Columns: host, bucket, start, end, requests, total_bytes, visit."""
    fragments = (
        log.where(F.col("host").isNotNull() & F.col("ts").isNotNull())
        .withColumn("bucket", tp.floor_to(F.col("ts"), bucket_seconds))
        .groupBy("host", "bucket", F.session_window("ts", gap).alias("session"))
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.count(F.lit(1)).alias("requests"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
    by_start = Window.partitionBy("host").orderBy("start")
    starts_visit = (F.lag("end").over(by_start).isNull()) | (
        F.col("start") > F.lag("end").over(by_start) + F.expr(f"INTERVAL {gap}")
    )
    return fragments.withColumn(
        "visit", F.sum(starts_visit.cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("session")


def host_sessions(log: DataFrame, gap: str = "30 minutes", bucket_seconds: int = tp.SECONDS_PER_HOUR) -> DataFrame:
    """One row per visit of a host. Columns: host, session_start, session_end,
    requests, total_bytes."""
    return visit_fragments(log, gap, bucket_seconds).groupBy("host", "visit").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("total_bytes").alias("total_bytes"),
    ).select("host", "session_start", "session_end", "requests", "total_bytes")


def concurrent_visits(log: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """The most visits open at one moment of each day, and the first moment with so many. A visit
    is open from its first to its last request, both included, and on every day in between.

    Visits become openings and closings, which are counted per moment. The running number of open
    visits is summed within each hour, on top of what the hours before left open, so no task holds
    more than the moments of an hour or the hours of the log. Columns: day_start, peak_visits,
    reached_at."""
    moment = lambda at, opened, closed: F.struct(at.alias("moment"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    midnights = F.expr("slice(sequence(date_trunc('day', session_start), session_end, INTERVAL 1 DAY), 2, 1000000)")
    # A visit that goes on past midnight makes it a moment of the new day.
    changes = F.concat(
        F.array(moment(F.col("session_start"), 1, 0), moment(F.col("session_end"), 0, 1)),
        F.transform(midnights, lambda midnight: moment(midnight, 0, 0)),
    )
    moments = materialize(
        host_sessions(log, gap).select(F.inline(changes))
        .groupBy("moment").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("hour", tp.hour_start(F.col("moment"))),
        "visit-moments",
    )
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    change = F.sum(F.col("opened") - F.col("closed"))
    hours = moments.groupBy("hour").agg(change.alias("change"))
    left_open = hours.select("hour", F.coalesce(F.sum("change").over(before(Window.orderBy("hour"))), F.lit(0)).alias("left_open"))
    earlier = F.coalesce(change.over(before(Window.partitionBy("hour").orderBy("moment"))), F.lit(0))
    # Visits that end at a moment are still open then.
    at_once = moments.withColumn("earlier", earlier).join(left_open, "hour").select(
        "moment", (F.col("left_open") + F.col("earlier") + F.col("opened")).alias("visits")
    )
    peak = F.min(F.struct((-F.col("visits")).alias("minus"), "moment")).alias("peak")
    return at_once.groupBy(tp.day_start(F.col("moment")).alias("day_start")).agg(peak).select(
        "day_start", (-F.col("peak.minus")).alias("peak_visits"), F.col("peak.moment").alias("reached_at")
    )


def page_views(log: DataFrame) -> DataFrame:
    """Rows that open a page: the path, without its query string, names no file or an ``.html``
    one. Columns: host, ts, file_name, line_no, path."""
    path = F.substring_index(page(F.col("request")), "?", 1)
    name = F.substring_index("path", "/", -1)
    return (
        log.where("host IS NOT NULL AND ts IS NOT NULL")
        .select("host", "ts", "file_name", "line_no", path.alias("path"))
        .where(F.col("path").startswith("/") & (~name.contains(".") | F.lower(name).endswith(".html")))
    )


def page_transitions(log: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Moves between different pages that a host opened one after the other, at most ``gap``
    apart. Needs the place of each row (file_name, line_no) to order equal times.

    Views are ordered per host and hour, and only the first and last view of each hour meet
    those of other hours, so no task holds all views of a busy host. Columns: from_page,
    to_page, moves, hosts."""
    views = materialize(page_views(log).withColumn("hour", tp.hour_start(F.col("ts"))), "page-views")
    view = F.struct("ts", "file_name", "line_no", "path")
    in_hour = Window.partitionBy("host", "hour").orderBy("ts", "file_name", "line_no")
    within = views.select("host", F.lag(view).over(in_hour).alias("before"), view.alias("after"))
    edges = views.groupBy("host", "hour").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    by_hour = Window.partitionBy("host").orderBy("hour")
    across = edges.select("host", F.lag("last").over(by_hour).alias("before"), F.col("first").alias("after"))
    moves = (
        within.unionByName(across)
        .where((F.col("before.path") != F.col("after.path"))
               & (F.col("after.ts") <= F.col("before.ts") + F.expr(f"INTERVAL {gap}")))
        .groupBy(F.col("before.path").alias("from_page"), F.col("after.path").alias("to_page"), "host")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return moves.groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("hosts"))


# Reference SQL (DuckDB) for ``host_sessions`` over ``access_records``: a new visit
# starts where the gap to the host's previous row exceeds 30 minutes.

HOST_VISITS_SQL = f"""
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 minutes THEN 1 ELSE 0 END)
              OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
  FROM (SELECT host, ts, bytes, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS prev
        FROM (SELECT host, {EVENT_TIME_SQL} AS ts, bytes FROM access_records)
        WHERE host IS NOT NULL AND ts IS NOT NULL)
) GROUP BY host, visit
"""

# The number of open visits can only rise where one begins or a day does.
CONCURRENT_VISITS_SQL = f"""
WITH visits AS ({HOST_VISITS_SQL}),
moments AS (
  SELECT session_start AS moment FROM visits UNION
  SELECT unnest(range(date_trunc('day', session_start)::TIMESTAMP + INTERVAL 1 day, session_end + INTERVAL 1 second, INTERVAL 1 day))
  FROM visits
),
counted AS (
  SELECT moment, count(*) AS n FROM moments JOIN visits ON moment BETWEEN session_start AND session_end GROUP BY moment
)
SELECT date_trunc('day', moment)::TIMESTAMP AS day_start, max(n) AS peak_visits, arg_min(moment, (-n, moment)) AS reached_at
FROM counted GROUP BY 1
"""

"""Keep every published state of the daily traffic report.

A report with the figures of every day is published at each midnight. Log files arrive late and are
delivered again, so a day's figures change afterwards. Each change is kept as a row, and a
day's latest row up to some midnight is what the report said then.

Two tables grow from run to run: the totals of each file and day, so that no file is read twice,
and the revisions that follow from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import timeparse as tp
from loglens.plans.tables import current_deliveries
from loglens.session import file_system, join_path, use_utc
from loglens.sources.logfiles import read_log

FILE_DAYS_SCHEMA = "file_name string, day date, requests bigint, total_bytes bigint, sizes bigint"
REVISIONS_SCHEMA = "day date, published_at timestamp, requests bigint, total_bytes bigint"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    fs, hpath = file_system(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(hpath) else spark.createDataFrame([], schema)


def _next_midnight(ts: Column) -> Column:
    return tp.day_start(ts) + F.expr("INTERVAL 1 DAY")


def file_days(log: DataFrame) -> DataFrame:
    """Totals of each file and UTC day (:data:`FILE_DAYS_SCHEMA`); ``sizes`` counts the rows with a
    byte count. A file without usable lines has one row, without a day."""
    usable = F.col("request").isNotNull() & F.col("ts").isNotNull()
    return log.groupBy("file_name", F.when(usable, F.to_date("ts")).alias("day")).agg(
        F.count_if(usable).alias("requests"),
        F.sum(F.when(usable, F.col("bytes"))).alias("total_bytes"),
        F.count(F.when(usable, F.col("bytes"))).alias("sizes"),
    )


def revisions(totals: DataFrame, files: DataFrame) -> DataFrame:
    """Every change of a day's figures, from the totals of each file and day and the times at
    which the files arrived (file_name, modified_ts). Of a file and its re-delivery only the later
    counts once both are there. Columns: :data:`REVISIONS_SCHEMA`."""
    change = lambda at, sign: F.struct(_next_midnight(at).alias("published_at"), F.lit(sign).alias("sign"))
    listed = files.select("file_name", F.col("modified_ts").cast("timestamp").alias("modified_ts"))
    arrivals = current_deliveries(listed).select(
        "file_name", F.explode(F.array(change(F.col("modified_ts"), 1), change(F.col("superseded_ts"), -1))).alias("change")
    ).select("file_name", "change.*").where("published_at IS NOT NULL")
    changes = totals.where("day IS NOT NULL").join(arrivals, "file_name").groupBy("day", "published_at").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("requests", "total_bytes", "sizes")]
    )
    by_midnight = Window.partitionBy("day").orderBy("published_at")
    so_far = lambda c: F.coalesce(F.sum(c).over(by_midnight), F.lit(0))
    figures = changes.select(
        "day", "published_at", so_far("requests").alias("requests"), F.when(so_far("sizes") > 0, so_far("total_bytes")).alias("total_bytes")
    )
    same = F.col("requests").eqNullSafe(F.lag("requests", 1, 0).over(by_midnight)) & F.col("total_bytes").eqNullSafe(
        F.lag("total_bytes").over(by_midnight)
    )
    return figures.withColumn("same", same).where("NOT same").drop("same")


def revise_reports(
    spark: SparkSession, root: str, files: DataFrame, output: str, until: dt.datetime | None = None
) -> DataFrame:
    """Publish the reports of all midnights up to ``until`` (now, if not given) over the log files
    under ``root`` that ``files`` lists (file_name relative to ``root``, modified_ts), and return
    all revisions kept so far.

    Files that an earlier run has read are not read again, and a rerun adds nothing. A file must
    be listed by the first run after it arrived: reports once published are never changed."""
    use_utc(spark)
    last = tp.day_start(F.lit(until).cast("timestamp") if until else F.current_timestamp())
    listed = files.groupBy("file_name").agg(F.max("modified_ts").cast("timestamp").alias("modified_ts")).where(F.col("modified_ts") < last)
    read, kept = join_path(output, "file-days"), join_path(output, "revisions")
    unread = listed.join(_stored(spark, read, FILE_DAYS_SCHEMA), "file_name", "left_anti").select("file_name")
    # Spark lists the files to read on the driver anyway.
    paths = [join_path(root, r.file_name) for r in unread.collect()]
    if paths:
        # All totals of a file in one output file: either all or none are there after a stop.
        file_days(read_log(spark, paths, root=root)).repartition("file_name").write.mode("append").parquet(read)
    found = revisions(_stored(spark, read, FILE_DAYS_SCHEMA), listed)
    new = found.join(_stored(spark, kept, REVISIONS_SCHEMA), ["day", "published_at"], "left_anti")
    new.write.mode("append").parquet(kept)
    return _stored(spark, kept, REVISIONS_SCHEMA)

"""Which lines a watermark drops when files arrive one per micro-batch.

A streaming aggregation over daily windows with a one-hour watermark drops a row when
its window ends at or before the watermark in force as its batch starts: the largest
event time of all earlier batches minus the delay. This batch job finds those rows
from the line and file tables, so a stream's losses can be audited without running it.

The watermark of a file is an exclusive running maximum over files ordered by arrival.
It is computed in two levels so no task holds every file: the files are split into ranges
of arrival order with similar numbers of files, however many arrive in one minute; then a
running maximum inside each range is combined with one over the maxima of the ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import timeparse as tp
from loglens.functions.parsing import parse_lines
from loglens.session import materialize


def file_watermarks(files: DataFrame, kept: DataFrame, delay_seconds: int) -> DataFrame:
    """Watermark in force when each file's batch starts. ``kept`` holds
    (file_name, ts) of the rows that reach the stateful operator. Columns:
    file_name, watermark (NULL before the first file with rows)."""
    per_file = kept.groupBy("file_name").agg(F.max("ts").alias("max_ts"))
    arrivals = files.select("file_name", F.col("modified_ts").cast("timestamp").alias("modified_ts"))
    ranges = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = arrivals.join(per_file, "file_name").repartitionByRange(ranges, "modified_ts", "file_name")
    # Kept as a table, since the ranges come from a sample and must not change between uses.
    ordered = materialize(ordered.withColumn("bucket", F.spark_partition_id()), "files-by-arrival")
    earlier_in_bucket = (
        Window.partitionBy("bucket")
        .orderBy("modified_ts", "file_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_buckets = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_max = (
        ordered.groupBy("bucket")
        .agg(F.max("max_ts").alias("bucket_max"))
        .withColumn("before_bucket", F.max("bucket_max").over(earlier_buckets))
        .select("bucket", "before_bucket")
    )
    marks = ordered.withColumn("in_bucket", F.max("max_ts").over(earlier_in_bucket)).join(bucket_max, "bucket")
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    return marks.select("file_name", (F.greatest("in_bucket", "before_bucket") - delay).alias("watermark"))


def late_lines(
    files: DataFrame,
    lines: DataFrame,
    window_seconds: int = tp.SECONDS_PER_DAY,
    delay_seconds: int = tp.SECONDS_PER_HOUR,
) -> DataFrame:
    """Lines (with a request and a readable time) whose window ends at or before
    their file's watermark, files taken in order of (modified_ts, file_name).
    Columns: file_name, line_no, ts, watermark."""
    parsed = parse_lines(lines.select("file_name", "line_no", "value"), keep=("file_name", "line_no"))
    kept = parsed.where(F.col("request").isNotNull() & F.col("ts").isNotNull()).select("file_name", "line_no", "ts")
    # Both passes (per-file maxima, then the late test) read the parsed rows: parse
    # the raw text once and keep the three narrow columns as a table in the shared
    # folder, which also survives the loss of an executor.
    kept = materialize(kept, "kept-lines")
    marks = file_watermarks(files, kept.select("file_name", "ts"), delay_seconds)
    window_end = F.timestamp_micros(
        F.unix_micros(tp.floor_to(F.col("ts"), window_seconds)) + F.lit(window_seconds * tp.MICROS_PER_SECOND)
    )
    return (
        kept.join(marks, "file_name")
        .where(window_end <= F.col("watermark"))
        .select("file_name", "line_no", "ts", "watermark")
    )

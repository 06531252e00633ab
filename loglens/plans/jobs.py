"""Batch jobs over folders of delivered CLF files.

Each job takes its input folders and output path as arguments, reads the files with
the fixed eight-field layout, and writes its result. Reports are space-delimited CSV
with a header, and writing fails if the output path already exists. The same jobs
run from the command line: ``python -m loglens <job> --input DIR ... --output PATH``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.parsing import parse_lines
from loglens.functions.request import method, page
from loglens.operators import reports, timeseries
from loglens.operators.caching import cache_sizing
from loglens.session import file_system, join_path, materialize, use_utc
from loglens.sources.logfiles import LINE_PLACE, read_log, read_placed_lines
from loglens.sources.sinks import read_parquet_copy, register_view, write_parquet_copy, write_report

# Report schemas, for reading a written report back with declared types.
TOP_HOSTS_REPORT_SCHEMA = "host string, requests bigint"
TOP_URLS_REPORT_SCHEMA = "url string, hits bigint"
PERIOD_BYTES_REPORT_SCHEMA = "period string, total_bytes bigint"
HEAVIEST_DAYS_REPORT_SCHEMA = "window_start timestamp, window_end timestamp, total_bytes bigint"
HOST_RANKING_REPORT_SCHEMA = "host string, requests bigint"
CACHE_REPORT_SCHEMA = "cache_urls bigint, requests bigint, hits bigint, hit_share double, hit_bytes bigint"


def top_get_hosts_job(spark: SparkSession, inputs: Sequence[str], output: str,
                      contains: str = "GET", k: int = 10) -> None:
    """Write the k hosts with the most requests containing ``contains``."""
    use_utc(spark)
    write_report(reports.top_hosts(read_log(spark, inputs), contains, k), output)


def top_urls_job(spark: SparkSession, inputs: Sequence[str], output: str, k: int = 10) -> None:
    """Write the k most requested URL tokens."""
    use_utc(spark)
    write_report(reports.top_urls(read_log(spark, inputs), k), output)


def period_bytes_job(spark: SparkSession, inputs: Mapping[str, str], output: str) -> None:
    """Read each period folder as its own input and write one report per period,
    ``<output>/<period>``, with the period's total bytes over rows that have a host. Nothing is
    written if any of them exists already.
    The period is the folder's label, not taken from timestamps."""
    use_utc(spark)
    for period in inputs:
        fs, path = file_system(spark, join_path(output, period))
        if fs.exists(path):
            raise FileExistsError(f"a report exists already: {join_path(output, period)}")
    for period, folder in inputs.items():
        total = reports.total_bytes_of_inputs({period: read_log(spark, folder)})
        write_report(total, join_path(output, period))


def heaviest_days_job(spark: SparkSession, inputs: Sequence[str], output: str, k: int = 30) -> None:
    """Write the k UTC days with the most response bytes."""
    use_utc(spark)
    write_report(timeseries.top_windows_by_bytes(read_log(spark, inputs), "1 day", k), output)


def day_size_bytes_job(spark: SparkSession, inputs: Sequence[str], rows: int = 20) -> DataFrame:
    """Show bytes per 24-hour window and response size, largest totals first, and
    return the full ordered result."""
    use_utc(spark)
    # The files are read once; what is shown and returned comes from the small totals.
    totals = materialize(timeseries.window_bytes_by_size(read_log(spark, inputs), "24 hours"), "window-bytes")
    result = totals.orderBy(F.desc_nulls_last("total_bytes"), "window_start", "bytes")
    result.show(rows, truncate=False)
    return result


def parquet_copy_host_bytes_job(spark: SparkSession, inputs: Sequence[str], copy_path: str) -> DataFrame:
    """Convert the files to a Parquet copy (replacing an earlier copy), read it back,
    expose it to SQL and return total bytes per host computed in SQL."""
    use_utc(spark)
    write_parquet_copy(read_log(spark, inputs), copy_path)
    view = register_view(read_parquet_copy(spark, copy_path))
    return spark.sql(reports.BYTES_PER_HOST_SQL.format(view=view))


def host_ranking_sql_job(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    """Expose the files to SQL as a view and write every host ranked by requests."""
    use_utc(spark)
    view = register_view(read_log(spark, inputs))
    write_report(spark.sql(reports.HOST_RANKING_SQL.format(view=view)), output)


def cache_sizing_job(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    """Write how many requests and bytes one cache for all of a site's servers would answer at
    each size. Counts GET requests answered with 200, in true time order; lines of one second in
    order of file and line."""
    use_utc(spark)
    log = parse_lines(read_placed_lines(spark, inputs), use_offset=True, keep=LINE_PLACE)
    pages = log.where((F.col("status") == 200) & (method(F.col("request")) == "GET") & F.col("ts").isNotNull()).select(
        page(F.col("request")).alias("url"), "bytes", "ts", *LINE_PLACE
    ).where("url IS NOT NULL")
    write_report(cache_sizing(pages, ("ts", *LINE_PLACE)), output)


def ordered_report(df: DataFrame, name: str) -> DataFrame:
    """A report read back, in the order its job wrote it."""
    orders = {
        "top_get_hosts": [F.desc("requests"), F.asc_nulls_first("host")],
        "top_urls": [F.desc("hits"), F.asc("url")],
        "heaviest_days": [F.desc_nulls_last("total_bytes"), F.asc("window_start")],
        "host_ranking": [F.desc("requests"), F.asc_nulls_first("host")],
        "period_bytes": [F.asc("period")],
        "cache_sizing": [F.asc("cache_urls")],
    }
    return df.orderBy(*orders[name])

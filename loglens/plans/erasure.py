"""Erase visitors from a stored log table on request.

The table is a folder of Parquet files by period. Files can't be changed in place and periods
can't be exchanged in one step, so the rows that stay are first written to a second folder, the
*standby*. Only when that copy is complete are the periods replaced from it, one after the other.
If the job is stopped on the way, the next run finds a complete standby and starts by putting its
rows in place; an incomplete one is ignored, as the table is still whole then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import file_system, join_path, materialize, use_utc
from loglens.sources.sinks import read_parquet_copy, write_parquet_copy

# Spark's folder name for rows without a period.
_NO_PERIOD = "__HIVE_DEFAULT_PARTITION__"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def _folder(table: str, period: str) -> str:
    return join_path(table, f"period={period}")


def _replace_periods(spark: SparkSession, table: str, standby: str, periods: Sequence[str]) -> None:
    """Replace each period by its rows in the standby, then empty the standby."""
    kept = read_parquet_copy(spark, standby)
    period = F.coalesce("period", F.lit(_NO_PERIOD))
    for name in periods:
        write_parquet_copy(kept.where(period == name).drop("period"), _folder(table, name))
    write_parquet_copy(spark.createDataFrame([], kept.schema), standby)


def erase_visitors(spark: SparkSession, hosts: Sequence[str], table: str, standby: str) -> DataFrame:
    """Erase all rows of ``hosts`` (whole names, in any letter case) from the table. Other rows,
    those without a host included, stay as they are, and so do the files of periods without such
    rows.

    ``standby`` is a folder outside the table for this job alone, the same one in every run. Nothing
    else may write to the table until the job has succeeded. Returns one row per period that had
    rows: period, rows_before, erased_rows, rows_after. After an interrupted run, ``rows_before``
    counts the periods as far as that run had got."""
    use_utc(spark)
    if f"{standby.rstrip('/')}/".startswith(f"{table.rstrip('/')}/"):
        raise ValueError(f"the standby must lie outside the table: {standby}")
    complete = join_path(standby, "_SUCCESS")
    period = F.coalesce("period", F.lit(_NO_PERIOD))
    if _exists(spark, complete):
        left = [r[0] for r in read_parquet_copy(spark, standby).select(period).distinct().collect()]
        if left:
            _replace_periods(spark, table, standby, left)

    log = read_parquet_copy(spark, table)
    erased = F.coalesce(F.lower("host").isin([host.lower() for host in hosts]), F.lit(False))
    account = materialize(
        log.groupBy("period").agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(erased).alias("erased_rows")),
        "erasure-account",
    )
    periods = [r[0] for r in account.where("erased_rows > 0").select(period).collect()]
    if periods:
        for name in periods:
            if not _exists(spark, _folder(table, name)):
                raise ValueError(f"not a folder of the table: {_folder(table, name)}")
        # Not by period: a copy without rows must still have a file that tells its columns.
        write_parquet_copy(log.where(period.isin(periods) & ~erased), standby)
        if not _exists(spark, complete):
            raise RuntimeError("Spark must mark complete output (mapreduce.fileoutputcommitter.marksuccessfuljobs)")
        _replace_periods(spark, table, standby, periods)
    after = read_parquet_copy(spark, table).groupBy(F.col("period").alias("now")).agg(F.count(F.lit(1)).alias("rows_after"))
    return account.join(after, F.col("period").eqNullSafe(F.col("now")), "left").select(
        "period", "rows_before", "erased_rows", F.coalesce("rows_after", F.lit(0)).alias("rows_after")
    )

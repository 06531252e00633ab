"""Command-line launcher for the batch and streaming jobs.

    python -m loglens top-get-hosts --input logs/2024-07 logs/2024-08 --output out/top-hosts
    python -m loglens period-bytes --period 2024-07=logs/2024-07 --period 2024-08=logs/2024-08 --output out/bytes
    python -m loglens closed-windows --source 'logs/*/*.log' --output out/days --checkpoint ckpt/days
    python -m loglens report top_urls_per_day --tables /data/delivery --output out/urls-per-day

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
decides the master and resources.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from loglens.plans import jobs, runs
from loglens.plans.erasure import erase_visitors
from loglens.plans.revisions import revise_reports
from loglens.sources.sinks import read_parquet_copy, write_parquet_copy, write_report
from loglens.streaming import jobs as streams

BATCH = {
    "top-get-hosts": jobs.top_get_hosts_job,
    "top-urls": jobs.top_urls_job,
    "heaviest-days": jobs.heaviest_days_job,
    "host-ranking": jobs.host_ranking_sql_job,
    "cache-sizing": jobs.cache_sizing_job,
}

STREAMS = {
    "top-urls-stream": streams.stream_top_urls,
    "top-hosts-stream": streams.stream_top_hosts,
    "window-bytes-stream": streams.stream_window_bytes,
    "total-bytes-stream": streams.stream_total_bytes,
    "closed-windows": streams.stream_closed_windows,
    "hourly-counts": streams.stream_hourly_counts,
    "approx-hourly-hosts": streams.stream_approx_hourly_hosts,
    "non-ok-stream": streams.stream_non_ok_requests,
    "daily-totals-merge": streams.daily_totals_merge,
}


def report_names() -> list[str]:
    """Reports that run over a folder of delivered tables."""
    return sorted(
        name for name, f in vars(runs).items()
        if callable(f) and not name.startswith("_") and getattr(f, "__module__", "") == runs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description="Web access-log jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in BATCH:
        p = sub.add_parser(name)
        p.add_argument("--input", nargs="+", required=True, help="folders of CLF files")
        p.add_argument("--output", required=True, help="report path; must not exist")
    p = sub.add_parser("period-bytes")
    p.add_argument("--period", nargs="+", required=True, help="LABEL=FOLDER, one per input")
    p.add_argument("--output", required=True)
    p = sub.add_parser("day-size-bytes")
    p.add_argument("--input", nargs="+", required=True)
    p = sub.add_parser("parquet-copy-host-bytes")
    p.add_argument("--input", nargs="+", required=True)
    p.add_argument("--output", required=True, help="Parquet copy path; replaced")
    for name in ("ingest", "parquet-ingest-stream", "dedup-lines-stream"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder or glob of arriving files")
        p.add_argument("--root", required=True, help="log root that file names are relative to")
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint", required=True)
    for name in STREAMS:
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder or glob of arriving files")
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="take what has arrived, then stop")
        p.add_argument("--max-files", type=int, default=1, help="files per micro-batch (default 1)")
        p.add_argument("--state-partitions", type=int, help="state partitions of a new checkpoint")
    p = sub.add_parser("report", help="run a report over a folder of delivered tables")
    p.add_argument("name", choices=report_names())
    p.add_argument("--tables", required=True, help="folder with access_records/log_lines/log_files.parquet")
    p.add_argument("--output", required=True)
    p.add_argument("--format", choices=("csv", "parquet"), default="csv")
    p = sub.add_parser("erase-visitors", help="erase all rows of given hosts from a stored log table")
    p.add_argument("--host", nargs="+", required=True)
    p.add_argument("--table", required=True, help="Parquet table by period")
    p.add_argument("--standby", required=True, help="folder outside the table, the same in every run")
    p = sub.add_parser("report-revisions", help="publish the daily reports that are due and keep what changed")
    p.add_argument("--root", required=True, help="folder that file names are relative to")
    p.add_argument("--files", required=True, help="Parquet listing of the files (file_name, modified_ts)")
    p.add_argument("--output", required=True, help="folder of the tables that each run extends")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"loglens-{args.job}").getOrCreate()
    if args.job == "report":
        result = getattr(runs, args.name)(spark, args.tables)
        if args.format == "csv":
            write_report(result, args.output)
        else:
            write_parquet_copy(result, args.output)
    elif args.job in BATCH:
        BATCH[args.job](spark, args.input, args.output)
    elif args.job == "period-bytes":
        jobs.period_bytes_job(spark, dict(p.split("=", 1) for p in args.period), args.output)
    elif args.job == "day-size-bytes":
        jobs.day_size_bytes_job(spark, args.input)
    elif args.job == "parquet-copy-host-bytes":
        jobs.parquet_copy_host_bytes_job(spark, args.input, args.output).show(truncate=False)
    elif args.job == "erase-visitors":
        erase_visitors(spark, args.host, args.table, args.standby).show(truncate=False)
    elif args.job == "report-revisions":
        revise_reports(spark, args.root, read_parquet_copy(spark, args.files), args.output)
    elif args.job == "ingest":
        streams.log_to_parquet_ingest(spark, args.source, args.root, args.output, args.checkpoint)
    elif args.job == "parquet-ingest-stream":
        streams.stream_parquet_ingest(spark, args.source, args.root, args.output, args.checkpoint).awaitTermination()
    elif args.job == "dedup-lines-stream":
        streams.use_rocksdb_state(spark)
        streams.stream_dedup_lines(spark, args.source, args.root, args.output, args.checkpoint).awaitTermination()
    else:
        trigger = {"availableNow": True} if args.once else None
        partitions = args.state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        with streams.state_partitions(spark, partitions):
            query = STREAMS[args.job](
                spark, args.source, args.output, args.checkpoint, max_files=args.max_files, trigger=trigger
            )
        query.awaitTermination()


if __name__ == "__main__":
    main()

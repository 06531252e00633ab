"""Ready-to-run reports over a folder of delivered tables.

Each function takes a session and the folder that holds ``access_records.parquet``,
``log_lines.parquet`` and ``log_files.parquet``, and returns the report as a lazy
DataFrame. All reports are defined on UTC days and hours, so each run pins the
session time zone to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, StringType

from loglens.functions.parsing import parse_lines
from loglens.operators import incidents, lateness, networks, pages, quality, reports, sessions, sketches, timeseries, traffic
from loglens.plans.tables import load_log, merge_site_log, merged_site_log
from loglens.session import join_path, new_work_path, use_utc
from loglens.sources import tables
from loglens.sources.sinks import read_parquet_copy, read_report, register_view, write_parquet_copy, write_report


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.access_records(spark, root)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.log_lines(spark, root)


# Reports over the typed access log.

def top_hosts(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_hosts(_log(spark, root))


def top_urls(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_urls(_log(spark, root))


def total_bytes(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_bytes(_log(spark, root))


def non_ok_requests(spark: SparkSession, root: str) -> DataFrame:
    return reports.non_ok_requests(_log(spark, root))


def requests_per_host(spark: SparkSession, root: str) -> DataFrame:
    return reports.requests_per_host(_log(spark, root))


def host_ranking_sql(spark: SparkSession, root: str) -> DataFrame:
    view = register_view(_log(spark, root))
    return spark.sql(reports.HOST_RANKING_SQL.format(view=view))


def bytes_per_host(spark: SparkSession, root: str) -> DataFrame:
    return reports.bytes_per_host(_log(spark, root))


def top_hosts_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_hosts_by_bytes(_log(spark, root))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_counts(_log(spark, root))


def status_class_bytes(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_class_bytes(_log(spark, root))


def method_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.method_counts(_log(spark, root))


def protocol_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.protocol_counts(_log(spark, root))


def request_parts(spark: SparkSession, root: str) -> DataFrame:
    return reports.request_parts(_log(spark, root))


def url_extension_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.url_extension_mix(_log(spark, root))


def not_found_urls(spark: SparkSession, root: str) -> DataFrame:
    return reports.not_found_urls(_log(spark, root))


def top_urls_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_urls_by_bytes(_log(spark, root))


def top_hosts_per_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_hosts_per_period(_log(spark, root))


def host_period_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.host_period_comparison(_log(spark, root))


def period_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_summary(_log(spark, root))


# Time reports over the typed access log.

def response_series(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.response_series(_log(spark, root))


def request_dates(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.request_dates(_log(spark, root))


def top_windows_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.top_windows_by_bytes(_log(spark, root))


def window_bytes_by_size(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.window_bytes_by_size(_log(spark, root))


def sliding_window_bytes(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.sliding_window_bytes(_log(spark, root))


def sliding_window_totals(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.sliding_window_bytes(_log(spark, root), by=())


def window_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.window_request_counts(_log(spark, root))


def sliding_window_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.window_request_counts(_log(spark, root), "10 minutes", "5 minutes")


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.hourly_traffic(_log(spark, root))


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_status_counts(_log(spark, root))


def daily_error_share(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_error_share(_log(spark, root))


def daily_distinct_hosts(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_distinct_hosts(_log(spark, root))


def daily_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_distinct_urls(_log(spark, root))


def bytes_per_host_per_day(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.bytes_per_host_per_day(_log(spark, root))


def host_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.host_first_last_seen(_log(spark, root))


def peak_minute_per_day(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.peak_minute_per_day(_log(spark, root))


def top_urls_per_day(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.top_urls_per_day(_log(spark, root))


def hourly_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.hourly_status_mix(_log(spark, root))


def host_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.host_sessions(_log(spark, root))


def monthly_bandwidth_bill(spark: SparkSession, root: str) -> DataFrame:
    return traffic.monthly_bandwidth_bill(_log(spark, root))


def traffic_spikes(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_spikes(_log(spark, root))


def weekly_host_retention(spark: SparkSession, root: str) -> DataFrame:
    return traffic.weekly_host_retention(_log(spark, root))


# Approximate reports.

def approx_distinct_hosts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_hosts_per_day(_log(spark, root))


def approx_distinct_urls_per_period(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_urls_per_period(_log(spark, root))


def approx_bytes_quantiles_per_day(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_bytes_quantiles_per_day(_log(spark, root))


def approx_top_urls(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_urls(_log(spark, root))


# Validation of the typed log.

def field_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.field_null_counts(_log(spark, root))


def dedup_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedup_records(tables.access_records(spark, root, with_ts=False))


def csv_report_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-host byte report as a space-delimited CSV with a header to a new
    path, and read it back with a declared schema."""
    path = new_work_path(spark, "bytes-per-host-report")
    write_report(reports.bytes_per_host(_log(spark, root)), path)
    return read_report(spark, path, "host string, total_bytes bigint")


def parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed log as a Parquet copy partitioned by period (twice, to show
    the overwrite), and read it back with the original column order."""
    log = tables.access_records(spark, root, with_ts=False)
    path = new_work_path(spark, "access-records-copy")
    write_parquet_copy(log, path, partition_by=("period",))
    write_parquet_copy(log, path, partition_by=("period",))
    return read_parquet_copy(spark, path).select(*log.columns)


# Jobs over the raw line table.

def parse_log(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(_lines(spark, root))


def parse_log_strict(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(_lines(spark, root), strict=True)


def parse_log_offset(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(_lines(spark, root), use_offset=True)


# A six-field layout supplied by the caller: the first six positions of a CLF line.
SIX_FIELD_LAYOUT = StructType(
    [StructField(name, StringType(), True) for name in ("host", "ident", "auth_user", "ts_raw", "tz_raw", "request")]
)


def custom_layout_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(_lines(spark, root), schema=SIX_FIELD_LAYOUT)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_lines(_lines(spark, root))


def malformed_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Run the quarantine split: quarantined lines go to one folder, and the clean lines are
    parsed into a table next to it. Returns the quarantine as written."""
    path = new_work_path(spark, "quarantine")
    clean = quality.split_quarantine(_lines(spark, root), join_path(path, "quarantined"))
    write_parquet_copy(clean, join_path(path, "parsed"))
    return read_parquet_copy(spark, join_path(path, "quarantined"))


def file_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return quality.file_arrival_summary(tables.log_files(spark, root), tables.log_lines(spark, root))


def daily_bytes_by_offset(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_totals(parse_lines(_lines(spark, root), use_offset=True))


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return lateness.late_lines(tables.log_files(spark, root), tables.log_lines(spark, root))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    return quality.redelivered_files(tables.log_files(spark, root), tables.log_lines(spark, root))


def file_offsets(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_offsets(_lines(spark, root))


def referring_pages(spark: SparkSession, root: str) -> DataFrame:
    return traffic.referring_pages(_lines(spark, root))


def log_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered lines into a new clean table and return the account of each file."""
    return load_log(_lines(spark, root), tables.log_files(spark, root), new_work_path(spark, "log-load"))


def site_log(spark: SparkSession, root: str) -> DataFrame:
    """Merge the lines of a site's servers into a new table, returned in true time order."""
    return merge_site_log(tables.site_lines(spark, root), new_work_path(spark, "site-log"))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return sessions.page_transitions(merged_site_log(tables.site_lines(spark, root)))


def concurrent_visits(spark: SparkSession, root: str) -> DataFrame:
    return sessions.concurrent_visits(_log(spark, root))


def error_recovery_time(spark: SparkSession, root: str) -> DataFrame:
    return incidents.error_recovery_time(_log(spark, root))


def server_outages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return incidents.server_outages(merged_site_log(tables.site_lines(spark, root)))


def traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_forecast(_log(spark, root))


def pages_opened_together(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return pages.pages_opened_together(merged_site_log(tables.site_lines(spark, root)))


def page_importance(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_importance(page_transitions(spark, root))


def traffic_cube(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_cube(_log(spark, root))


def distinct_hosts_of_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Keep a summary of each day's hosts as a table, and answer every span of days from it."""
    path = new_work_path(spark, "daily-hosts")
    write_parquet_copy(sketches.daily_host_sketches(_log(spark, root)), path)
    stored = read_parquet_copy(spark, path)
    return sketches.distinct_hosts_of_spans(stored, sketches.every_span(stored))


def busy_networks(spark: SparkSession, root: str) -> DataFrame:
    return networks.busy_networks(_log(spark, root))


def url_patterns(spark: SparkSession, root: str) -> DataFrame:
    return pages.url_patterns(_log(spark, root))

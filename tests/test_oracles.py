"""Each report against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from rowcompare import as_rows, diff_rows, duck, same_rows
from loglens.operators import incidents, quality, reports, sessions, timeseries, traffic
from loglens.plans import runs

CASES = {
    "top_hosts": (runs.top_hosts, reports.TOP_GET_HOSTS_SQL),
    "top_urls": (runs.top_urls, reports.TOP_URL_TOKENS_SQL),
    "total_bytes": (runs.total_bytes, reports.PERIOD_BYTES_SQL),
    "non_ok_requests": (runs.non_ok_requests, reports.NON_OK_REQUESTS_SQL),
    "requests_per_host": (runs.requests_per_host, reports.REQUESTS_PER_HOST_SQL),
    "host_ranking_sql": (runs.host_ranking_sql, reports.HOST_RANKING_CHECK_SQL),
    "bytes_per_host": (runs.bytes_per_host, reports.HOST_BYTES_SQL),
    "top_hosts_by_bytes": (runs.top_hosts_by_bytes, reports.TOP_HOSTS_BY_BYTES_SQL),
    "status_counts": (runs.status_counts, reports.STATUS_COUNTS_SQL),
    "status_class_bytes": (runs.status_class_bytes, reports.STATUS_CLASS_BYTES_SQL),
    "method_counts": (runs.method_counts, reports.METHOD_COUNTS_SQL),
    "protocol_counts": (runs.protocol_counts, reports.PROTOCOL_COUNTS_SQL),
    "request_parts": (runs.request_parts, reports.REQUEST_PIECES_SQL),
    "url_extension_mix": (runs.url_extension_mix, reports.EXTENSION_MIX_SQL),
    "not_found_urls": (runs.not_found_urls, reports.NOT_FOUND_URLS_SQL),
    "top_urls_by_bytes": (runs.top_urls_by_bytes, reports.TOP_URLS_BY_BYTES_SQL),
    "top_hosts_per_period": (runs.top_hosts_per_period, reports.TOP_HOSTS_PER_PERIOD_SQL),
    "host_period_comparison": (runs.host_period_comparison, reports.HOST_PERIOD_COMPARISON_SQL),
    "period_summary": (runs.period_summary, reports.PERIOD_SUMMARY_SQL),
    "response_series": (runs.response_series, timeseries.RESPONSE_SERIES_SQL),
    "request_dates": (runs.request_dates, timeseries.REQUEST_DATES_SQL),
    "top_windows_by_bytes": (runs.top_windows_by_bytes, timeseries.HEAVIEST_DAYS_SQL),
    "window_bytes_by_size": (runs.window_bytes_by_size, timeseries.DAY_SIZE_BYTES_SQL),
    "sliding_window_bytes": (runs.sliding_window_bytes, timeseries.SLIDING_BYTES_BY_SIZE_SQL),
    "sliding_window_totals": (runs.sliding_window_totals, timeseries.SLIDING_TOTALS_SQL),
    "window_request_counts": (runs.window_request_counts, timeseries.DAILY_REQUEST_COUNTS_SQL),
    "sliding_window_request_counts": (runs.sliding_window_request_counts, timeseries.SLIDING_REQUEST_COUNTS_SQL),
    "hourly_traffic": (runs.hourly_traffic, timeseries.HOURLY_TRAFFIC_SQL),
    "daily_status_counts": (runs.daily_status_counts, timeseries.DAILY_STATUS_COUNTS_SQL),
    "daily_error_share": (runs.daily_error_share, timeseries.DAILY_ERROR_SHARE_SQL),
    "daily_distinct_hosts": (runs.daily_distinct_hosts, timeseries.DAILY_DISTINCT_HOSTS_SQL),
    "daily_distinct_urls": (runs.daily_distinct_urls, timeseries.DAILY_DISTINCT_URLS_SQL),
    "bytes_per_host_per_day": (runs.bytes_per_host_per_day, timeseries.HOST_DAY_BYTES_SQL),
    "host_first_last_seen": (runs.host_first_last_seen, timeseries.HOST_FIRST_LAST_SEEN_SQL),
    "peak_minute_per_day": (runs.peak_minute_per_day, timeseries.PEAK_MINUTE_SQL),
    "top_urls_per_day": (runs.top_urls_per_day, timeseries.TOP_URLS_PER_DAY_SQL),
    "host_sessions": (runs.host_sessions, sessions.HOST_VISITS_SQL),
    "hourly_status_mix": (runs.hourly_status_mix, timeseries.HOURLY_STATUS_MIX_SQL),
    "field_null_counts": (runs.field_null_counts, quality.NULL_COUNTS_SQL),
    "dedup_records": (runs.dedup_records, quality.DISTINCT_RECORDS_SQL),
    "csv_report_roundtrip": (runs.csv_report_roundtrip, reports.HOST_BYTES_SQL),
    "parquet_roundtrip": (runs.parquet_roundtrip, reports.ACCESS_RECORDS_SQL),
    "duplicate_lines": (runs.duplicate_lines, quality.REPEATED_LINES_SQL),
    "malformed_line_quarantine": (runs.malformed_line_quarantine, quality.QUARANTINED_LINES_SQL),
    "monthly_bandwidth_bill": (runs.monthly_bandwidth_bill, traffic.BANDWIDTH_BILL_SQL),
    "traffic_spikes": (runs.traffic_spikes, traffic.TRAFFIC_SPIKES_SQL),
    "weekly_host_retention": (runs.weekly_host_retention, traffic.HOST_RETENTION_SQL),
    "referring_pages": (runs.referring_pages, traffic.REFERRING_PAGES_SQL),
    "concurrent_visits": (runs.concurrent_visits, sessions.CONCURRENT_VISITS_SQL),
    "error_recovery_time": (runs.error_recovery_time, incidents.ERROR_RECOVERY_SQL),
    "traffic_cube": (runs.traffic_cube, traffic.TRAFFIC_CUBE_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {"top_hosts", "top_urls", "host_ranking_sql", "top_hosts_by_bytes", "not_found_urls",
           "top_urls_by_bytes", "top_windows_by_bytes", "window_bytes_by_size", "window_request_counts",
           "sliding_window_request_counts"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    run, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    got = run(spark, root).collect()
    want = duck(root).execute(sql).fetchall()
    assert same_rows(got, want), diff_rows(got, want)
    if name in ORDERED:
        assert as_rows(got) == as_rows(want)

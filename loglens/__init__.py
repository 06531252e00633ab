"""loglens: web access-log analytics on Spark.

Turns Common Log Format files, as batches or as a stream of arriving files, into
typed DataFrames and reports busiest hosts, most requested URLs, non-200 responses
and bytes served per period, host and time window, with SQL access, CSV and Parquet
output and restartable Structured Streaming jobs.
"""

from loglens.functions.parsing import LOG_SCHEMA, RAW_SCHEMA, parse_lines
from loglens.sources.logfiles import read_log, read_log_stream

__all__ = ["LOG_SCHEMA", "RAW_SCHEMA", "parse_lines", "read_log", "read_log_stream"]

"""Data-quality jobs over raw lines and the typed log: validation, quarantine,
duplicates, missing values and per-file summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import timeparse as tp
from loglens.functions.parsing import LOG_COLUMNS, WELL_FORMED_PATTERN, is_blank, parse_lines
from loglens.operators.reports import EVENT_TIME_SQL
from loglens.session import materialize

REASON_MALFORMED = "malformed"
REASON_BAD_TIME = "bad_time"
REASON_BLANK = "blank"


def line_verdict(value: Column) -> Column:
    """Quarantine reason of a raw line: ``malformed`` when it is not a well-formed
    CLF line, ``bad_time`` when it is but its date is not a valid time, else NULL."""
    # The date group is never empty in a well-formed line, so one match decides both.
    date = F.regexp_extract(value, WELL_FORMED_PATTERN, 1)
    well_formed = date != ""
    bad_time = tp.parse_utc(date, tp.CLF_TIME_FORMAT).isNull()
    return (
        F.when(~well_formed, F.lit(REASON_MALFORMED))
        .when(bad_time, F.lit(REASON_BAD_TIME))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their quarantine ``reason`` (NULL for clean lines)."""
    return lines.where(~is_blank(F.col("value"))).withColumn("reason", line_verdict(F.col("value")))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are malformed or have an unreadable time. Columns:
    file_name, line_no, value, reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def judge_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), drop_blank: bool = True) -> DataFrame:
    """Parsed lines with their quarantine ``reason``, NULL for clean lines, from one parse. The
    text (``value``) is kept for the others only. With ``drop_blank=False``, blank lines stay with
    ``blank`` as their reason."""
    parsed = parse_lines(lines, keep=(*keep, "value"), drop_blank=drop_blank, well_formed="well_formed")
    reason = F.when(~F.col("well_formed"), REASON_MALFORMED).when(F.col("ts").isNull(), REASON_BAD_TIME)
    if not drop_blank:
        reason = F.when(is_blank(F.col("value")), REASON_BLANK).otherwise(reason)
    judged = parsed.withColumn("reason", reason)
    return judged.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).drop("well_formed")


def split_quarantine(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the quarantined lines (with file and line number) as Parquet to
    ``quarantine_path`` and return the remaining non-blank lines, parsed. The raw text is
    read and parsed once; both results come from the parsed rows."""
    judged = materialize(judge_lines(lines), "judged-lines")
    (
        judged.where("reason IS NOT NULL").select("file_name", "line_no", "value", "reason")
        .write.mode("errorifexists").parquet(quarantine_path)
    )
    return judged.where("reason IS NULL").drop("value", "reason")


def _repeated_values(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("file_name").alias("files"))
        .where(F.col("occurrences") >= 2)
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts that occur in two or more rows, counted in one pass whose tasks
    combine equal lines before the shuffle. Columns: value, occurrences, files."""
    return _repeated_values(lines.where(~is_blank(F.col("value"))))


def dedup_records(log: DataFrame) -> DataFrame:
    """Distinct rows, comparing every column (NULLs equal NULLs)."""
    return log.distinct()


def field_null_counts(log: DataFrame, columns: tuple[str, ...] = tuple(LOG_COLUMNS)) -> DataFrame:
    """Missing values per period and column, from one aggregation and an unpivot.
    Needs ``ts``. Columns: period, column_name, null_rows, total_rows."""
    wide = log.groupBy("period").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}") for c in columns],
    )
    pairs = ", ".join(f"'{c}', n_{c}" for c in columns)
    return wide.select(
        "period",
        F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)"),
        "total_rows",
    ).select("period", "column_name", "null_rows", "total_rows")


def file_arrival_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delivered file, empty files included: arrival time, lines, blank
    lines and the time range of its content (wall clock read as UTC). The lines are
    reduced to one row per file before they meet the file listing."""
    parsed = parse_lines(
        lines.select("file_name", "value", is_blank(F.col("value")).alias("blank")),
        keep=("file_name", "blank"),
        drop_blank=False,
    )
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), F.lit(1))).alias("blank_lines"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    return (
        files.join(per_file, "file_name", "left")
        .select(
            "file_name",
            "period",
            F.col("modified_ts").cast("timestamp").alias("modified_ts"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("blank_lines", F.lit(0)).cast("long").alias("blank_lines"),
            "min_ts",
            "max_ts",
        )
    )



# Reference SQL (DuckDB) for the validation jobs above, over the tables
# ``access_records`` and ``log_lines``.

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT period, '{c}' AS column_name, "
    + (
        f"count(*) FILTER (WHERE {EVENT_TIME_SQL} IS NULL)"
        if c == "ts"
        else f"count(*) FILTER (WHERE {c} IS NULL)"
    )
    + " AS null_rows, count(*) AS total_rows FROM access_records GROUP BY period"
    for c in LOG_COLUMNS
)

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM access_records"

REPEATED_LINES_SQL = """
SELECT value, count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM log_lines WHERE regexp_matches(value, '[^ ]') GROUP BY value HAVING count(*) >= 2
"""

QUARANTINED_LINES_SQL = r"""
SELECT file_name, line_no, value, CASE WHEN well_formed THEN 'bad_time' ELSE 'malformed' END AS reason
FROM (
    SELECT *, regexp_full_match(
        value, '[^ ]+( [^ ]+){2} \[[^ ]+ [^ ]+\] "[^"]*" [0-9][0-9]?[0-9]? ([0-9]+|-)( .*)?', 's'
    ) AS well_formed
    FROM log_lines WHERE replace(value, ' ', '') <> ''
)
WHERE NOT well_formed OR try_strptime(substr(split_part(value, ' ', 4), 2), '%d/%b/%Y:%H:%M:%S') IS NULL
"""


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per file: line count and an order-sensitive content fingerprint (the
    XOR of a 64-bit hash of every (line_no, value) pair). Columns: file_name, lines,
    fingerprint."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "value")).alias("fingerprint"),
    )


def redelivered_files(files: DataFrame, lines: DataFrame, suffix: str = "-r1.log") -> DataFrame:
    """Each re-delivered file (its name ends in ``suffix``) next to the original it
    repeats (the same name without the re-delivery mark): line counts of both and
    whether their contents are equal, compared by fingerprint. Empty files count as
    0 lines. One aggregation over the per-file table groups each original with its
    copy by their shared name, so the lines are read once and no join pairs them.
    Columns: file_name, original, lines, original_lines, same_content."""
    listed = files.select("file_name").join(file_fingerprints(lines), "file_name", "left")
    is_copy = F.col("file_name").endswith(suffix)
    family = F.when(
        is_copy, F.concat(F.expr(f"substring(file_name, 1, length(file_name) - {len(suffix)})"), F.lit(".log"))
    ).otherwise(F.col("file_name"))
    lines_or_zero = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    grouped = listed.groupBy(family.alias("family")).agg(
        F.max(F.when(is_copy, F.col("file_name"))).alias("file_name"),
        F.max(F.when(~is_copy, F.col("file_name"))).alias("original"),
        F.max(F.when(is_copy, lines_or_zero)).alias("lines"),
        F.max(F.when(~is_copy, lines_or_zero)).alias("original_lines"),
        F.max(F.when(is_copy, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(~is_copy, F.col("fingerprint"))).alias("original_fingerprint"),
    )
    same = (F.col("lines") == F.col("original_lines")) & F.col("fingerprint").eqNullSafe(F.col("original_fingerprint"))
    return grouped.where(F.col("file_name").isNotNull()).select(
        "file_name",
        "original",
        "lines",
        "original_lines",
        F.coalesce(same, F.lit(False)).alias("same_content"),
    )


def file_offsets(lines: DataFrame) -> DataFrame:
    """Time-zone offsets per delivered file, to check that each collector writes one
    offset per file. One row per file with at least one line whose zone is a sign and
    four digits: file_name, collector (the file name before ``-x``), offset (the most
    frequent zone, the smallest text on ties), offsets (distinct zones), lines (lines
    with a valid zone)."""
    zones = (
        parse_lines(lines.select("file_name", "value"), keep=("file_name",))
        .where(F.col("tz_raw").rlike(r"^[+-][0-9]{4}\]\z"))
        .select("file_name", F.regexp_replace("tz_raw", r"\]$", "").alias("zone"))
    )
    per_zone = zones.groupBy("file_name", "zone").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_zone.groupBy("file_name").agg(
        F.min(F.struct((-F.col("n")).alias("m"), F.col("zone").alias("zone"))).alias("top"),
        F.count(F.lit(1)).alias("offsets"),
        F.sum("n").alias("lines"),
    )
    collector = F.regexp_extract(F.regexp_extract("file_name", r"([^/]+)$", 1), r"^(.*?)-x", 1)
    return per_file.select(
        "file_name",
        collector.alias("collector"),
        F.col("top.zone").alias("offset"),
        F.col("offsets").cast("long").alias("offsets"),
        F.col("lines").cast("long").alias("lines"),
    )

"""Report sinks: space-delimited CSV reports, Parquet copies and SQL views."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamps in reports: ISO 8601 with the offset, so a report reads back exactly.
REPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# NULL in reports. An empty field would turn a row whose values are all NULL into a
# blank line, which CSV readers skip; an explicit marker keeps every row.
REPORT_NULL = "\\N"


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV text with one space as delimiter and a header line.

    Fails if ``path`` already exists (the default mode), so a report is never
    silently replaced. A NULL value is written as ``\\N``.
    """
    (
        df.write.mode(mode)
        .option("sep", " ")
        .option("header", "true")
        .option("nullValue", REPORT_NULL)
        .option("timestampFormat", REPORT_TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by :func:`write_report` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("sep", " ")
        .option("header", "true")
        .option("nullValue", REPORT_NULL)
        .option("timestampFormat", REPORT_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_parquet_copy(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet copy, replacing whatever was at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet_copy(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def register_view(df: DataFrame, name: str | None = None) -> str:
    """Expose ``df`` to SQL as a temporary view and return the view's name."""
    view = name or f"log_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    return view

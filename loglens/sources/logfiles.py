"""Read delivered CLF text files, as a batch or as a stream of arriving files.

Files are read with Spark's line-splitting text source (splittable, one row per line)
and every line is parsed into the fixed eight-field schema by
:func:`loglens.functions.parsing.parse_lines`. The source file of each row is taken
from the hidden ``_metadata.file_path`` column, so no driver-side listing is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.functions.parsing import parse_lines


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority), as Spark reports
    ``_metadata.file_path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def source_file() -> Column:
    """Path of the file that a row was read from. Spark gives it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path")


# Lines end at a newline only; by default Spark would also end one at a carriage return.
NEWLINE = "\n"


def relative_file(file_path: Column, root: str) -> Column:
    """Path of a source file relative to ``root`` (a qualified folder)."""
    prefix = root.rstrip("/") + "/"
    return F.when(file_path.startswith(prefix), file_path.substr(len(prefix) + 1, 1 << 30)).otherwise(file_path)


def folder_of(file_path: Column) -> Column:
    """Name of the folder that holds a file: the period of a delivered log file."""
    return F.regexp_extract(file_path, r"([^/]+)/[^/]+$", 1)


def folder_name(folder: str) -> str:
    """Last part of a folder's path."""
    return folder.rstrip("/").rsplit("/", 1)[-1]


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of the files under ``paths`` with the path of their file."""
    return spark.read.format("text").option("lineSep", NEWLINE).load(_as_list(paths)).select(source_file(), "value")


# Columns that order the lines of files as they stand there.
LINE_PLACE = ("file_path", "block_start", "row")


def read_placed_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of the files under ``paths`` with their place (:data:`LINE_PLACE`). A large file is
    read in blocks by several tasks: a line comes after those of earlier blocks, and after
    those that its task read before it."""
    return spark.read.format("text").option("lineSep", NEWLINE).load(_as_list(paths)).select(
        source_file(), F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row"), "value",
    )


def read_log(
    spark: SparkSession,
    paths: str | Sequence[str],
    strict: bool = False,
    use_offset: bool = False,
    schema: StructType | None = None,
    root: str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Read CLF files into the typed log table (eight fields plus ``ts``).

    With ``root``, each row also carries ``file_name`` (its file's path relative to
    ``root``) and ``period`` (the folder of its file). ``observation`` receives the
    parse metrics (see :func:`loglens.functions.parsing.parse_lines`).
    """
    lines = read_lines(spark, paths)
    keep: tuple[str, ...] = ()
    if root is not None:
        base = qualified(spark, root)
        lines = lines.select(
            relative_file(F.col("file_path"), base).alias("file_name"),
            folder_of(F.col("file_path")).alias("period"),
            "value",
        )
        keep = ("file_name", "period")
    return parse_lines(lines, strict=strict, use_offset=use_offset, keep=keep, schema=schema, observation=observation)


def read_log_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = 1,
    root: str | None = None,
    use_offset: bool = False,
) -> DataFrame:
    """Arriving CLF files under ``path`` (a folder or glob) as a streaming log table.

    Files are taken in order of modification time, ``max_files_per_trigger`` per
    micro-batch. With ``root``, rows carry ``file_name`` and ``period`` as in
    :func:`read_log`.
    """
    reader = spark.readStream.format("text").option("lineSep", NEWLINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(path).select(source_file(), "value")
    keep: tuple[str, ...] = ()
    if root is not None:
        base = qualified(spark, root)
        lines = lines.select(
            relative_file(F.col("file_path"), base).alias("file_name"),
            folder_of(F.col("file_path")).alias("period"),
            "value",
        )
        keep = ("file_name", "period")
    return parse_lines(lines, use_offset=use_offset, keep=keep)


def read_files_whole(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Arriving files as one row per file (``file_path``, ``text``), for jobs that need
    each line's position within its file."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(source_file(), F.col("value").alias("text"))

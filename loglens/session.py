"""Session settings the reports rely on, and the shared work folder for job output."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Reports are defined on UTC days and hours; render timestamps in UTC too."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting for what runs inside the block. Streams started there copy it."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local session, whose tasks run in the driver's own process, may do without: there a
    fresh local folder is made and registered as the checkpoint directory. On a cluster
    each executor would write to its own disk, so a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that the driver and all executors share; "
            f"intermediate tables cannot be kept on one machine under master {sc.master}"
        )
    local = tempfile.mkdtemp(prefix="loglens-")
    sc.setCheckpointDir(local)
    return local


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as that system's object."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


# Work folder of each application and shared folder, made on first use.
_work_folders: dict[tuple[str, str], str] = {}


def work_folder(spark: SparkSession) -> str:
    """This application's own folder for intermediate tables. Hadoop deletes it when the
    driver's JVM ends, so nothing is left in the shared folder after a normal end."""
    key = (spark.sparkContext.applicationId, shared_dir(spark))
    if key not in _work_folders:
        folder = f"{key[1]}/loglens-work/{uuid.uuid4().hex[:12]}"
        fs, path = file_system(spark, folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _work_folders[key] = folder
    return _work_folders[key]


def new_work_path(spark: SparkSession, label: str) -> str:
    """A path in this application's work folder that nothing has used before."""
    return f"{work_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that is no longer read. Only paths made by
    :func:`new_work_path` in this application are accepted."""
    if not path.startswith(work_folder(spark) + "/"):
        raise ValueError(f"not an intermediate table of this application: {path}")
    fs, hpath = file_system(spark, path)
    fs.delete(hpath, True)


def discard_sources(df: DataFrame) -> None:
    """Delete the intermediate tables of this application that ``df`` reads, once its result is
    kept elsewhere. Other tables that it reads stay."""
    spark = df.sparkSession
    folder = work_folder(spark)
    inside = f"/{folder.rsplit('/', 1)[-1]}/"
    for name in {file.split(inside, 1)[1].split("/", 1)[0] for file in df.inputFiles() if inside in file}:
        discard(spark, f"{folder}/{name}")


def join_path(root: str, *parts: str) -> str:
    """Join path parts with ``/`` so that URIs such as ``s3a://`` stay intact."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and read it back,
    cutting the lineage. Unlike an eager ``checkpoint()``, which computes its input
    once to count it and again to save it, the table is computed once; it survives the
    loss of an executor because it lives on the shared file system. The shuffle files behind it
    are deleted at once, since nothing reads them again."""
    path = new_work_path(df.sparkSession, label)
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

"""Turn a table of raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns a
DataFrame; all but the last return the columns of ``docs``. :func:`run` keeps the result of
each step as a Parquet table, so a lost executor or a failed step never costs the steps
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import neardup, packing, quality, repeats, secrets
from loglens.session import join_path, materialize, new_work_path


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring the character count in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that read like prose."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return neardup.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document already has. Private keys are masked before: many
    begin alike, and a cut there would leave a key without the line that it is found by."""
    keys = [rule for rule in secrets.RULES if rule.long]
    docs = docs.withColumn("text", secrets.redact(F.col("text"), keys))
    return _with_length(repeats.remove_repeats(docs))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str, ledger: str | None = None) -> DataFrame:
    """Mask credentials. Contents that ``ledger`` holds from earlier runs are not scanned again."""
    return _with_length(secrets.redact_documents(docs, ledger or new_work_path(spark, "secret-ledger")))


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secret scan", secret_scan),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``: the packed pieces. ``ledger`` is a
    folder that keeps what the secret scan found, for later runs over much the same texts."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    for name, stage in STAGES:
        options = {"ledger": ledger} if stage is secret_scan else {}
        docs = materialize(stage(spark, docs, folder, **options), name.replace(" ", "-"))
    return docs

"""Scan texts for credentials through a ledger of already scanned contents.

Every version of every file is content-addressed by its SHA-256 digest. The ledger is a
Parquet table with one row per (digest, rule version) ever scanned and what was found
there. A scan reads only contents that the ledger does not hold under the current rules,
each once however many paths share it, appends them, and joins the findings back to all
paths. A rule change gives a new rule version, so everything is scanned again once.

Positions count code points from 0, ends are exclusive. Everything runs as built-in
Spark functions. One scan at a time may write to a ledger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.columns import let
from loglens.session import file_system, join_path, new_work_path


class SecretRule(NamedTuple):
    """Matches of ``pattern``, leftmost and non-overlapping, whose ``group`` has at least
    ``min_length`` characters. ``masked`` finds the part that a redaction replaces, after
    an optional group 1 that stays. A ``long`` secret can hold matches of other rules, so it
    is masked before them, while it is still in one piece."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    masked: str | None = None
    long: bool = False


_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

BASE_RULES = (
    SecretRule("assign", _ASSIGN + r"([A-Za-z0-9+/_.=-]+)", 1, 12, "(" + _ASSIGN + r")[A-Za-z0-9+/_.=-]{12,}"),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# A private key ends with its END line. Where that is missing, it ends with its base64 text:
# the PEM headers, pieces of 16 characters or more, and one shorter piece, with line ends (also
# written as \n), quotes and the like between them. Every repetition is possessive, so a long
# key needs no deep stack.
_BETWEEN = r"""(?:\\[nrt]|[\s"'`,;>#*|+\\])*+"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BETWEEN}(?:Proc-Type|DEK-Info):\x20?[\w,-]++)*+"
    rf"(?:(?:{_BETWEEN}[A-Za-z0-9+/=]{{16,}}+)++(?:{_BETWEEN}[A-Za-z0-9+/=]++)?+)?+)"
)

# Formats of well-known issuers, and private keys.
ISSUER_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("private_key", _PRIVATE_KEY, long=True),
)

RULES = BASE_RULES + ISSUER_RULES

FINDINGS_TYPE = "array<struct<start:int,rank:int,kind:string,end:int>>"


def rule_version(rules: Sequence[SecretRule]) -> str:
    """Name of a rule set, derived from everything that decides its findings."""
    return hashlib.sha256(repr([r[:4] for r in rules]).encode()).hexdigest()[:16]


def _add_earlier(sums: Column, step: int) -> Column:
    added = F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0)))
    return F.when(F.size(sums) > step, added).otherwise(sums)


def _running_sum(values: Column) -> Column:
    """Running sums of an array by doubling steps, n log n for n values (up to 2^24)."""
    for k in range(24):
        values = let(values, partial(_add_earlier, step=1 << k))
    return values


def _rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of one rule. The texts between the matches and the matches themselves give
    each match's position as a running sum of lengths."""
    pattern = F.lit(rule.pattern)
    found = F.struct(
        F.transform(F.regexp_extract_all(text, pattern, 0), lambda m: F.length(m)).alias("lengths"),
        F.transform(F.regexp_extract_all(text, pattern, rule.group), lambda m: F.length(m)).alias("values"),
        F.transform(F.split(text, rule.pattern, -1), lambda m: F.length(m)).alias("gaps"),
    )

    def spans(f: Column) -> Column:
        ends = _running_sum(F.transform(f["lengths"], lambda n, i: n + F.get(f["gaps"], i)))
        made = F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.get(f["lengths"], i)).alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(rule.kind).alias("kind"),
                end.alias("end"),
                F.get(f["values"], i).alias("size"),
            ),
        )
        return F.transform(
            F.filter(made, lambda s: s["size"] >= rule.min_length), lambda s: s.dropFields("size")
        ).cast(FINDINGS_TYPE)

    return F.when(text.rlike(rule.pattern), let(found, spans)).otherwise(F.array().cast(FINDINGS_TYPE))


def find_secrets(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """All findings in a text as an array of (start, rank, kind, end) in order of start,
    then of the rules. A NULL or empty text has none."""
    whole = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[_rule_spans(whole, rule, i) for i, rule in enumerate(rules)]))


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(
    versions: DataFrame, ledger: str, text_column: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan every content of ``versions`` that the ledger lacks under these rules, append
    it, and return the ledger's rows for these rules: blob, findings.

    A NULL text counts as the empty content. Equal contents are scanned once; an empty
    table adds nothing. No column but ``text_column`` is read."""
    spark = versions.sparkSession
    version = rule_version(rules)
    table = join_path(ledger, f"rule_version={version}")
    text = F.coalesce(F.col(text_column), F.lit(""))
    blobs = versions.select(content_address(text).alias("blob"), text.alias("content"))
    fs, path = file_system(spark, table)
    if fs.exists(path):
        blobs = blobs.join(spark.read.parquet(table).select("blob"), "blob", "left_anti")
    unseen = blobs.dropDuplicates(["blob"])
    unseen.select("blob", find_secrets(F.col("content"), rules).alias("findings")).write.mode("append").parquet(table)
    return spark.read.schema(f"blob string, findings {FINDINGS_TYPE}").parquet(table)


def scan_history(
    versions: DataFrame,
    ledger: str,
    path_column: str = "path",
    text_column: str = "text",
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Findings of every row of ``versions``: path, blob, findings (empty when clean).

    Rows are kept one by one, repeated rows and repeated or NULL paths included."""
    known = scan_unseen(versions, ledger, text_column, rules).where(F.size("findings") > 0)
    paths = versions.select(F.col(path_column).alias("path"), content_address(F.col(text_column)).alias("blob"))
    return paths.join(known, "blob", "left").select(
        "path", "blob", F.coalesce("findings", F.array().cast(FINDINGS_TYPE)).alias("findings")
    )


def redact(text: Column, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]") -> Column:
    """The text with every secret value replaced by ``mask``; assignments keep their name."""
    for rule in sorted(rules, key=lambda r: not r.long):
        text = F.regexp_replace(text, rule.masked or f"(){rule.pattern}", f"$1{mask}")
    return text


def redact_documents(
    docs: DataFrame, ledger: str, text_column: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """``docs`` with the secrets masked in each text that the ledger holds findings for;
    all other rows and columns stay as they are."""
    known = scan_unseen(docs, ledger, text_column, rules).where(F.size("findings") > 0)
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    marked = docs.select(row, content_address(F.col(text_column)).alias("blob"))
    found = marked.join(known.select("blob", F.lit(True).alias("found")), "blob", "left")
    value = F.col("row")[text_column]
    return found.select(
        *[
            (F.when(F.col("found"), redact(value, rules)).otherwise(value) if c == text_column else F.col("row")[c]).alias(c)
            for c in docs.columns
        ]
    )


def _span_text(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of the ``documents`` table in ``folder``, scanned with a ledger
    of its own: counts and a digest of the base rules' spans, and all spans as text."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    found = scan_history(docs, new_work_path(spark, "secret-ledger"), "doc_id")
    base = F.filter("findings", lambda s: s["rank"] < len(BASE_RULES))
    kinds = F.transform("findings", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in BASE_RULES
    ]
    return found.select(
        F.col("path").alias("doc_id"),
        *counts,
        F.sha2(_span_text(base), 256).alias("base_sha256"),
        _span_text(F.col("findings")).alias("spans"),
    )

"""Judge URLs by a long list of host and path rules held as a sorted digest array.

A rule such as ``example.com/en/`` fits its host and all subdomains, on paths that start
with its path. The list is stored as one file: sorted 64-bit xxHash digests of the rules,
and their full texts. Spark copies the file to every executor, where all Python workers
map it into memory and share its pages, so a list of millions of rules costs each worker
next to nothing. A URL's possible rules (its host's endings with its path's beginnings) are
looked up in batches with binary search, and each hit is confirmed against the stored text,
so two texts with one digest are never mixed up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import file_system, join_path, new_work_path

ALLOW, BLOCK = "allow", "block"

# The file is built on the driver and copied to each executor, so its size is limited.
MAX_FILE_BYTES = 1 << 30

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


DEFAULT_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


class RuleFile(NamedTuple):
    """Name of a distributed rule file, and which host endings (by number of labels) and
    path beginnings (by length) its rules have."""

    name: str
    labels: tuple[int, ...]
    path_lengths: tuple[int, ...]


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))


def pack_rules(rules: Iterable[UrlRule]) -> bytes:
    """The sorted digest array: count, digests, ends of the texts, block flags, texts. Of
    rules with the same host and path the last one holds."""
    verdicts = {rule.host + rule.path: rule.verdict for rule in rules}
    order = sorted((_digest(text), text) for text in verdicts)
    texts = [text.encode("utf-8", "surrogatepass") for _, text in order]
    return b"".join(
        [
            np.array([len(order)], "<u8").tobytes(),
            np.array([digest for digest, _ in order], "<u8").tobytes(),
            np.cumsum([len(t) for t in texts], dtype="<u8").tobytes(),
            np.array([verdicts[text] == BLOCK for _, text in order], "u1").tobytes(),
            *texts,
        ]
    )


class RuleTable:
    """A rule file mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, "u1", "r")
        n = int(data[:8].view("<u8")[0])
        self.keys = data[8 : 8 + 8 * n].view("<u8")
        self.ends = data[8 + 8 * n : 8 + 16 * n].view("<u8")
        self.blocks = data[8 + 16 * n : 8 + 17 * n]
        self.texts = data[8 + 17 * n :]

    def _text(self, at: int) -> bytes:
        return self.texts[int(self.ends[at - 1]) if at else 0 : int(self.ends[at])].tobytes()

    def find(self, wanted: list[str]) -> np.ndarray:
        """Position of each text in the table, -1 where it is not a rule."""
        found = np.full(len(wanted), -1, "i8")
        digests = np.fromiter(map(_digest, wanted), "<u8", len(wanted))
        at = np.searchsorted(self.keys, digests)
        open_ = np.flatnonzero(at < len(self.keys))
        while len(open_):
            open_ = open_[self.keys[at[open_]] == digests[open_]]
            same = [self._text(int(at[i])) == wanted[i].encode("utf-8", "surrogatepass") for i in open_]
            found[open_[np.array(same, bool)]] = at[open_[np.array(same, bool)]]
            # Another text with this digest: go on to the next entry.
            open_ = open_[~np.array(same, bool)]
            at[open_] += 1
            open_ = open_[at[open_] < len(self.keys)]
        return found


@lru_cache(maxsize=4)
def _open_table(name: str) -> RuleTable:
    return RuleTable(SparkFiles.get(name))


def distribute_rules(spark: SparkSession, rules: Iterable[UrlRule]) -> RuleFile:
    """Write the rule file to the shared folder and have every executor fetch it, those
    that start later included."""
    rules = list(rules)
    data = pack_rules(rules)
    if len(data) > MAX_FILE_BYTES:
        raise ValueError(f"the rules take {len(data)} bytes; at most {MAX_FILE_BYTES} are copied to each executor")
    name = f"url-rules-{hashlib.sha256(data).hexdigest()[:16]}"
    if name not in _distributed(spark):
        path = join_path(new_work_path(spark, "url-rules"), name)
        fs, hpath = file_system(spark, path)
        out = fs.create(hpath)
        out.write(bytearray(data))
        out.close()
        spark.sparkContext.addFile(str(fs.makeQualified(hpath).toString()))
        _distributed(spark).add(name)
    labels = sorted({rule.host.count(".") + 1 for rule in rules})
    return RuleFile(name, tuple(labels), tuple(sorted({len(rule.path) for rule in rules})))


_names: dict[str, set[str]] = {}


def _distributed(spark: SparkSession) -> set[str]:
    return _names.setdefault(spark.sparkContext.applicationId, set())


def _longest_rules(table: RuleTable, file: RuleFile, urls: pd.DataFrame) -> np.ndarray:
    """Position of the longest rule that fits each (host, path), -1 for none. Of equally
    long ones the one with the longer host wins."""
    best = np.full(len(urls), -1, "i8")
    best_length = np.zeros(len(urls), "i8")
    for labels in file.labels:
        endings = [
            ".".join(parts[-labels:]) if len(parts := host.rsplit(".", labels)) >= labels and host else None
            for host in urls["host"]
        ]
        for length in file.path_lengths:
            rows = [i for i, (e, p) in enumerate(zip(endings, urls["path"])) if e is not None and len(p) >= length]
            wanted = [endings[i] + urls["path"].iat[i][:length] for i in rows]
            found = table.find(wanted)
            for i, text, at in zip(rows, wanted, found):
                if at >= 0 and len(text) >= best_length[i]:
                    best[i], best_length[i] = at, len(text)
    return best


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty for NULL and for texts without ``://``."""
    return F.translate(_after_scheme(url, r"^[^/?#]*"), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a URL, without query and fragment."""
    return F.regexp_extract(_after_scheme(url, r"(?s)^.*$"), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column, pattern: str) -> Column:
    rest = F.get(F.split(F.coalesce(url, F.lit("")), "://", 2), F.lit(1))
    return F.regexp_extract(F.coalesce(rest, F.lit("")), pattern, 0)


def judge_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] = DEFAULT_RULES,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Host, path, deciding rule and verdict of every row's URL: page_id, host, path, rule,
    verdict. The longest fitting rule decides; without one, ``rule`` is NULL and the verdict
    is ``default``.

    A NULL URL and a text without ``://`` have an empty host and path, which no rule fits.
    Every row gives one row, repeated rows and NULL ids included; other columns of ``pages``
    are not read."""
    file = distribute_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def decide(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        table = _open_table(file.name)
        for host, path in batches:
            urls = pd.DataFrame({"host": host, "path": path})
            best = _longest_rules(table, file, urls)
            yield pd.DataFrame(
                {
                    "rule": [table._text(int(i)).decode("utf-8", "surrogatepass") if i >= 0 else None for i in best],
                    "verdict": [(BLOCK if table.blocks[i] else ALLOW) if i >= 0 else default for i in best],
                }
            )

    url = F.col(url_column)
    parts = pages.select(F.col(id_column).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    return parts.withColumn("decided", decide("host", "path")).select("page_id", "host", "path", "decided.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every row of the ``pages`` table in ``folder``."""
    return judge_urls(spark.read.parquet(join_path(folder, "pages.parquet")))

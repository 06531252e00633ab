"""Quality rules for documents, as one projection of built-in functions.

The rules are a table of thresholds over measures of the text: its length, its symbols,
its stop words and its lines. :func:`verdict` compiles the table into a single column
expression, so a filter over any number of rules reads each text once, needs no shuffle
and runs no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.columns import let, words_of
from loglens.session import join_path

REPEAT_WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "on", "with", "as", "was", "be", "by", "this", "are",
    "le", "la", "les", "de", "des", "et", "un", "une", "en", "que", "est", "dans", "qui", "pour", "du",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "den", "von", "zu", "mit", "sich", "auf",
    "el", "los", "las", "y", "del", "una", "por", "con", "para", "se", "es",
)


class Rule(NamedTuple):
    """A document passes when low <= measure <= high; None leaves that side open."""

    measure: str
    low: float | None = None
    high: float | None = None


# A text that fails one of these is unusable whatever else it holds.
BASE_RULES = (Rule("n_words", low=20), Rule("repeat_ratio", high=0.3))

# Further rules for running prose.
PROSE_RULES = (
    Rule("mean_word_length", low=2, high=20),
    Rule("symbol_ratio", high=0.2),
    Rule("stop_word_ratio", low=0.05),
    Rule("duplicate_line_ratio", high=0.5),
)


def _covered_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once in ``windows``."""

    def cover(starts: Column) -> Column:
        step = F.transform(
            starts,
            lambda s, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(REPEAT_WINDOW))),
        )
        return F.aggregate(step, F.lit(0), lambda total, x: total + x)

    def repeated(pairs: Column) -> Column:
        same = F.filter(
            pairs,
            lambda p, k: (F.get(pairs, k - 1)["hash"] == p["hash"]) | (F.get(pairs, k + 1)["hash"] == p["hash"]),
        )
        return let(F.sort_array(F.transform(same, lambda p: p["at"])), cover)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(pairs, repeated))


def _repeat_words(words: Column) -> Column:
    """Number of words inside a window of eight words that occurs twice or more."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0)))
    windows = F.transform(
        starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, REPEAT_WINDOW)])
    )
    return let(windows, _covered_words)


def measures(text: Column) -> Column:
    """Measures of a text as a struct: the counts n_words, word_chars, n_symbols,
    n_lines, n_dup_lines, n_repeat_words and stop_words (in any letter case), and what the rules
    compare: repeat_ratio, mean_word_length, symbol_ratio, stop_word_ratio and
    duplicate_line_ratio. A NULL, empty or blank text has zero in each."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def ratio(part: Column, of: Column) -> Column:
        return F.when(of > 0, part / of).otherwise(F.lit(0.0))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda ls: F.struct(F.size(ls).alias("all"), F.size(F.array_distinct(ls)).alias("distinct")))
            .alias("lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("stop_words"),
        )

    def ratios(c: Column) -> Column:
        dup = c["lines"]["all"] - c["lines"]["distinct"]
        return F.struct(
            c["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["lines"]["all"].cast("long").alias("n_lines"),
            dup.cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            ratio(c["n_repeat_words"], c["n_words"]).alias("repeat_ratio"),
            ratio(c["word_chars"], c["n_words"]).alias("mean_word_length"),
            ratio(c["n_symbols"], c["n_words"]).alias("symbol_ratio"),
            c["stop_words"].alias("stop_words"),
            ratio(c["stop_words"], c["n_words"]).alias("stop_word_ratio"),
            ratio(dup, c["lines"]["all"]).alias("duplicate_line_ratio"),
        )

    return let(let(words_of(text), counts), ratios)


def passes(measured: Column, rules: Sequence[Rule]) -> Column:
    """Whether a struct of measures meets every rule of the table."""
    ok = F.lit(True)
    for rule in rules:
        value = measured[rule.measure]
        if rule.low is not None:
            ok = ok & (value >= F.lit(rule.low))
        if rule.high is not None:
            ok = ok & (value <= F.lit(rule.high))
    return ok


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measures of its text, ``base_failed`` (a rule
    of ``BASE_RULES`` fails) and ``kept`` (every rule holds).

    Rows are judged one by one, so repeated rows and repeated or NULL ids each give a
    row, an empty table gives none, and other columns of ``docs`` are not read. A NULL or
    blank text has no words and is not kept."""
    measured = docs.select(F.col(id_column).alias("doc_id"), measures(F.col(text_column)).alias("m"))
    base = passes(F.col("m"), BASE_RULES)
    return measured.select("doc_id", "m.*", (~base).alias("base_failed"), (base & passes(F.col("m"), PROSE_RULES)).alias("kept"))


def keep_good(
    docs: DataFrame, text_column: str = "text", rules: Sequence[Rule] = BASE_RULES + PROSE_RULES
) -> DataFrame:
    """The rows of ``docs`` whose text meets every rule, with all their columns as given."""
    return docs.where(let(measures(F.col(text_column)), lambda m: passes(m, rules)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every row of the ``documents`` table in ``folder``."""
    return score_documents(spark.read.parquet(join_path(folder, "documents.parquet"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "symbol_ratio", "stop_word_ratio", "mean_word_length", "duplicate_line_ratio",
    )

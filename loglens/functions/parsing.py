"""Column expressions that turn raw Common Log Format lines into typed fields.

A CLF line is ``host ident auth_user [date zone] "request" status bytes``, optionally
followed by more fields (the referer and user agent of the combined format). The
parser here reads any line, well-formed or not, with one positional rule:

* the line is split at single spaces, so two spaces give an empty field;
* a field that opens with ``"`` runs to the next ``"`` and loses its quotes;
* fields past the eighth are ignored and missing fields are NULL;
* a quoted field that never closes (a cut line), or whose closing quote is not
  followed by a space (an unescaped quote inside the request), is *open*: it keeps
  the rest of the line after its opening quote and every later field is NULL;
* an empty field is NULL; ``status`` and ``bytes`` are NULL unless they are integers
  (so ``-`` for bytes is NULL).

Everything is a built-in Spark expression: one ``regexp_extract_all`` pass splits the
line, and array functions pick the fields, so rows never leave the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loglens.functions.timeparse import offset_instant, wall_clock_ts

# The fixed, positional CLF layout: eight nullable fields, nothing inferred.
RAW_SCHEMA = StructType(
    [
        StructField("host", StringType(), True),
        StructField("ident", StringType(), True),
        StructField("auth_user", StringType(), True),
        StructField("ts_raw", StringType(), True),
        StructField("tz_raw", StringType(), True),
        StructField("request", StringType(), True),
        StructField("status", IntegerType(), True),
        StructField("bytes", LongType(), True),
    ]
)

# The typed log table: the eight raw fields plus the event time.
LOG_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("ts", TimestampType(), True)])

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# In all patterns \z is the end of the text; $ would also match before a final line break.
# One match per field: a closed quoted field followed by a space or the end of the
# line, or else the longest run of non-space characters (possibly empty).
_FIELD_PATTERN = r'(?:^|(?<= ))(?:"[^"]*"(?= |\z)|[^ ]*(?= |\z))'
_CLOSED_QUOTED = r'^"[^"]*"\z'
# A line with an open quoted field: complete fields, each followed by one space
# (group 1), then a '"' that does not start a closed quoted field. Possessive
# quantifiers keep the match linear in the line length.
_OPEN_FIELD_PATTERN = r'^((?:(?:"[^"]*+"|[^ "][^ ]*+|) )*+)"(?![^"]*+"(?: |\z))'
# One complete field with its trailing space, to count the fields before an open one.
_FIELD_AND_SPACE = r'(?:"[^"]*+"|[^ "][^ ]*+)? '
_INTEGER = r"^[+-]?[0-9]+\z"

# A well-formed line as a whole: host ident auth_user [date zone] "request" status
# bytes, then optionally one space and any text. Groups: 1 = date.
WELL_FORMED_PATTERN = (
    r'(?s)^[^ ]+ [^ ]+ [^ ]+ \[([^ ]+) [^ ]+\] "[^"]*" [0-9]{1,3} (?:[0-9]+|-)(?: .*)?\z'
)


def is_blank(value: Column) -> Column:
    """True when the line has no character other than a space (or is NULL)."""
    return F.coalesce(~value.rlike("[^ ]"), F.lit(True))


def split_fields(value: Column) -> Column:
    """Array of the raw field tokens of a line, quotes still attached."""
    return F.regexp_extract_all(value, F.lit(_FIELD_PATTERN), 0)


def _open_index(line: Column) -> Column:
    """1-based index of the first open quoted field of a line, or 0 when there is none."""
    before = F.regexp_extract(line, _OPEN_FIELD_PATTERN, 1)
    count = F.size(F.regexp_extract_all(before, F.lit(_FIELD_AND_SPACE), 0))
    return F.when(line.rlike(_OPEN_FIELD_PATTERN), count + 1).otherwise(F.lit(0))


def _field(tokens: Column, open_at: Column, i: int) -> Column:
    """Text of field ``i`` (1-based) under the open-field rule."""
    tok = F.try_element_at(tokens, F.lit(i))
    plain = (
        F.when(tok.rlike(_CLOSED_QUOTED), tok.substr(F.lit(2), F.length(tok) - 2))
        .when(tok == "", F.lit(None).cast("string"))
        .otherwise(tok)
    )
    # An open field keeps the rest of the line after its opening quote.
    remainder = F.array_join(F.slice(tokens, F.lit(i), F.greatest(F.size(tokens) - i + 1, F.lit(1))), " ")
    rest = remainder.substr(F.lit(2), F.length(remainder))
    return (
        F.when((open_at == 0) | (F.lit(i) < open_at), plain)
        .when(F.lit(i) == open_at, rest)
        .otherwise(F.lit(None).cast("string"))
    )


def _as_int(text: Column, dtype: DataType) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(dtype))


def _typed(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, (IntegerType, LongType)):
        return _as_int(text, dtype)
    return text.try_cast(dtype)


def _with_well_formed_cuts(df: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """Add ``_head`` (five space-free fields and the rest), ``_request`` and ``_tail``
    (status, bytes, rest): the cuts of a well-formed line. Each cut is its own
    projection so every row computes it once."""
    line_col = F.col(line)
    df = df.select(*keep, F.split(line_col, " ", 6).alias("_head"))
    rest = F.try_element_at(F.col("_head"), F.lit(6))
    df = df.select(*keep, "_head", F.substring_index(rest.substr(F.lit(2), F.length(rest)), '"', 1).alias("_request"))
    tail = F.split(rest.substr(F.length(F.col("_request")) + 4, F.length(rest)), " ", 3)
    return df.select(*keep, "_head", "_request", tail.alias("_tail"))


def _well_formed_fields() -> list[Column]:
    """The eight field texts of a well-formed line from its cuts."""
    return [F.try_element_at(F.col("_head"), F.lit(i)) for i in range(1, 6)] + [
        F.col("_request"),
        F.try_element_at(F.col("_tail"), F.lit(1)),
        F.try_element_at(F.col("_tail"), F.lit(2)),
    ]


def _parse_boundary(parsed: DataFrame, observation: Observation | None = None) -> DataFrame:
    """End the parse with a metrics node. It counts the parsed lines and, into an
    ``observation`` when one is given, the lines without a readable time; counting those
    always would parse the time of every line, also where no report needs it.

    The metrics node also keeps later filters on parsed fields (such as
    ``request IS NOT NULL``) above the parse: Catalyst would otherwise push them
    through the parse projections and evaluate the whole parse inside the filter
    and again in the projections."""
    metrics = [F.count(F.lit(1)).alias("lines")]
    if observation is not None and "ts" in parsed.columns:
        metrics.append(F.count(F.when(F.col("ts").isNull(), F.lit(1))).alias("unreadable_time"))
    return parsed.observe(observation or f"clf_parse_{uuid.uuid4().hex[:12]}", *metrics)


def parse_lines(
    lines: DataFrame,
    column: str = "value",
    strict: bool = False,
    use_offset: bool = False,
    keep: tuple[str, ...] = (),
    schema: StructType | None = None,
    drop_blank: bool = True,
    observation: Observation | None = None,
    well_formed: str | None = None,
) -> DataFrame:
    """Parse a column of raw CLF lines into the typed log table.

    Blank lines (no character other than a space) are dropped; every other line gives
    one row, repeats included. ``strict`` keeps only rows that carry both a status and
    a byte count. ``use_offset`` makes ``ts`` the true instant (wall clock minus the
    line's own offset) instead of the wall clock read as UTC. ``keep`` names input
    columns to carry along (for example ``file_name``). ``schema`` replaces the fixed
    eight-field layout with a caller-supplied positional one; it then returns the
    layout's fields only, with no ``ts``. ``drop_blank=False`` keeps blank lines as
    rows whose fields are all NULL. ``observation`` receives the parse metrics
    ``lines`` and ``unreadable_time`` once an action has run. ``well_formed`` names a column to
    add that says whether the line is a well-formed CLF line.

    Well-formed lines, nearly all of a real log, are cut with plain string functions;
    only the others go through the general field tokenizer. Both give the same
    fields for a well-formed line.
    """
    layout = schema or RAW_SCHEMA
    if drop_blank:
        lines = lines.where(~is_blank(F.col(column)))
    value = F.col(column)
    flagged = lines.select(
        *[F.col(c) for c in keep], value.alias("_line"), value.rlike(WELL_FORMED_PATTERN).alias("_wf")
    )
    carried = [*keep, "_line", "_wf"]
    cut = _with_well_formed_cuts(flagged, "_line", carried)
    # The general tokenizer runs only for lines that are not well-formed, and in its
    # own projections, so each step's generated code stays small enough to be compiled.
    line = F.col("_line")
    general_only = ~F.col("_wf")
    tokenized = cut.select(
        *carried, "_head", "_request", "_tail",
        F.when(general_only, split_fields(line)).alias("_tok"),
        F.when(general_only, _open_index(line)).alias("_open"),
    )
    n = len(layout.fields)
    general = tokenized.select(
        *keep, "_wf", "_head", "_request", "_tail",
        F.when(general_only, F.array(*[_field(F.col("_tok"), F.col("_open"), i + 1) for i in range(n)])).alias("_gen"),
    )
    fast = _well_formed_fields()
    texts = []
    for i, f in enumerate(layout.fields):
        other = F.try_element_at(F.col("_gen"), F.lit(i + 1))
        text = F.when(F.col("_wf"), fast[i]).otherwise(other) if i < len(fast) else other
        texts.append(text.alias(f.name))
    if well_formed:
        general, keep = general.withColumn(well_formed, F.col("_wf")), (*keep, well_formed)
    raw = general.select(*[F.col(c) for c in keep], *texts)
    parsed = raw.select(*[F.col(c) for c in keep], *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in layout.fields])
    if schema is not None:
        return _parse_boundary(parsed, observation)
    ts = offset_instant(F.col("ts_raw"), F.col("tz_raw")) if use_offset else wall_clock_ts(F.col("ts_raw"))
    parsed = _parse_boundary(parsed.withColumn("ts", ts), observation)
    if strict:
        parsed = parsed.where(F.col("status").isNotNull() & F.col("bytes").isNotNull())
    return parsed


def with_event_time(log: DataFrame, use_offset: bool = False) -> DataFrame:
    """Add ``ts`` to a table that already has the eight raw fields."""
    ts = offset_instant(F.col("ts_raw"), F.col("tz_raw")) if use_offset else wall_clock_ts(F.col("ts_raw"))
    return log.withColumn("ts", ts)

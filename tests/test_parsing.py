"""The CLF parser on invented edge-case lines, with hand-derived expectations."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loglens.functions.parsing import LOG_COLUMNS, parse_lines
from loglens.operators.quality import quarantine_lines
from loglens.sources.logfiles import read_log

# Made-up log lines covering the dirt a collector delivers.
LINES = [
    'a.example - - [01/Mar/2024:10:00:00 -0400] "GET /a.html HTTP/1.0" 200 100',
    'b.example - - [01/Mar/2024:10:05:00 -0400] "GET /gone HTTP/1.0" 404 -',
    'c.example - - [02/Mar/2024:01:00:00 -0400] "GET  /a.html /b?x=1,2" 302 7',
    'd.example - - [99/Foo/2024:01:00:00 -0400] "GET http://e.example/ HTTP/1.0" 200 5',
    "e.exam",
    'f.example - - [02/Mar/2024:02:00:00 -0400] "GET /q"x y HTTP/1.0" 200 9',
    'g.example - - [02/Mar/2024:03:00:00 -0400] "GET / HTTP/1.0" 200 11 "-" "agent 1"',
    "   ",
    "",
    'h.example - - [02/Mar/2024:04:00:00 +0530] "" 408 -',
    'i.example - - [02/Mar/2024:05:00:00 -0400] "GET /a\\" 400 226',
    'j.example - - [02/Mar/2024:06:00:00 -0400] "GET /a"b" 200 9',
    'k.example - - [02/Mar/2024:07:00:00 -0400] "GET /big HTTP/1.0" 200 3000000000',
    'l.example - - [02/Mar/2024:08:00:00 -0400] "GET /x HTTP/1.0" abc 12',
    "m.example - - [02/Mar/2024:09:0",
    'n.example - - [02/Mar/2024:10:00:00 -0400] "GET /cut HT',
    'o.example - - [31/Jun/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 1',
]

T = dt.datetime


def _frame(spark):
    return spark.createDataFrame(
        [("f.log", i + 1, v) for i, v in enumerate(LINES)], "file_name string, line_no long, value string"
    )


def _parsed(spark, **kw):
    rows = parse_lines(_frame(spark), keep=("line_no",), **kw).collect()
    return {r["line_no"]: r for r in rows}


def test_blank_lines_give_no_row(spark):
    got = _parsed(spark)
    assert sorted(got) == [i + 1 for i, v in enumerate(LINES) if v.strip(" ")]


def test_well_formed_line(spark):
    r = _parsed(spark)[1]
    assert (r.host, r.ident, r.auth_user, r.ts_raw, r.tz_raw) == (
        "a.example", "-", "-", "[01/Mar/2024:10:00:00", "-0400]")
    assert (r.request, r.status, r.bytes, r.ts) == ("GET /a.html HTTP/1.0", 200, 100, T(2024, 3, 1, 10))


def test_fields(spark):
    got = _parsed(spark)
    assert got[2].bytes is None and got[2].status == 404
    assert got[3].request == "GET  /a.html /b?x=1,2"
    assert got[4].ts is None and got[4].status == 200
    assert got[5].host == "e.exam" and all(got[5][c] is None for c in LOG_COLUMNS[1:])
    assert got[6].host == "f.example" and got[6].status is None and got[6].bytes is None
    assert (got[7].request, got[7].status, got[7].bytes) == ("GET / HTTP/1.0", 200, 11)
    assert (got[10].request, got[10].status, got[10].bytes) == ("", 408, None)
    assert (got[11].request, got[11].status, got[11].bytes) == ("GET /a\\", 400, 226)
    assert got[12].status is None and got[12].bytes is None
    assert got[13].bytes == 3_000_000_000
    assert got[14].status is None and got[14].bytes == 12
    assert got[15].ts_raw == "[02/Mar/2024:09:0" and got[15].ts is None and got[15].tz_raw is None
    assert got[16].request is not None and got[16].status is None and got[16].bytes is None
    assert got[17].ts is None


def test_strict_keeps_rows_with_status_and_bytes(spark):
    strict = _parsed(spark, strict=True)
    assert sorted(strict) == [1, 3, 4, 7, 11, 13, 17]
    full = _parsed(spark)
    assert all(strict[k] == full[k] for k in strict)


def test_offset_gives_true_instant(spark):
    got = _parsed(spark, use_offset=True)
    assert got[1].ts == T(2024, 3, 1, 14)
    assert got[10].ts == T(2024, 3, 1, 22, 30)
    assert got[4].ts is None


def test_session_zone_does_not_move_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = parse_lines(_frame(spark), keep=("line_no",)).where(F.col("line_no") == 1).select(
            F.unix_seconds("ts").alias("s")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].s == int(T(2024, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp())


def test_quarantine_reasons(spark):
    got = {r.line_no: r.reason for r in quarantine_lines(_frame(spark)).collect()}
    assert got == {4: "bad_time", 5: "malformed", 6: "malformed", 12: "malformed", 14: "malformed",
                   15: "malformed", 16: "malformed", 17: "bad_time"}


def test_six_field_layout(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    layout = StructType([StructField(n, StringType()) for n in ("host", "ident", "auth_user", "ts_raw", "tz_raw", "request")])
    rows = parse_lines(_frame(spark), schema=layout).collect()
    assert rows[0].asDict() == {"host": "a.example", "ident": "-", "auth_user": "-",
                                "ts_raw": "[01/Mar/2024:10:00:00", "tz_raw": "-0400]",
                                "request": "GET /a.html HTTP/1.0"}


def test_files_parse_like_the_line_table(spark, tmp_path):
    folder = tmp_path / "2024-03"
    folder.mkdir()
    (folder / "f.log").write_text("\n".join(LINES) + "\n", encoding="utf-8")
    from_files = read_log(spark, [str(folder)]).collect()
    from_table = parse_lines(_frame(spark)).collect()
    assert sorted(map(repr, from_files)) == sorted(map(repr, from_table))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rendered_files_match_table_parse(spark, data_dir, tmp_path, folder):
    """Lines written to files and read back parse exactly like the line table."""
    from loglens.sources import tables

    lines = tables.log_lines(spark, f"{data_dir}/{folder}").orderBy("file_name", "line_no").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, []).append(r.value)
    for name, values in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(v + "\n" for v in values), encoding="utf-8")
    dirs = sorted({str((tmp_path / n).parent) for n in files})
    from_files = read_log(spark, dirs, root=str(tmp_path)).drop("period")
    from_table = parse_lines(tables.log_lines(spark, f"{data_dir}/{folder}"), keep=("file_name",))
    assert from_files.exceptAll(from_table).count() == 0
    assert from_table.exceptAll(from_files).count() == 0
    assert os.path.isdir(dirs[0])


def test_parse_metrics(spark):
    from pyspark.sql import Observation

    seen = Observation("parse")
    rows = parse_lines(_frame(spark), observation=seen).collect()
    assert seen.get == {"lines": len(rows), "unreadable_time": sum(r.ts is None for r in rows)}


def test_typed_custom_layout(spark):
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

    # A layout without the two dash columns, as some servers write: positions shift,
    # so typed fields that do not hold integers come back NULL.
    layout = StructType([
        StructField("host", StringType()), StructField("ts_raw", StringType()), StructField("tz_raw", StringType()),
        StructField("request", StringType()), StructField("status", IntegerType()), StructField("bytes", LongType()),
    ])
    rows = {r.host: r for r in parse_lines(_frame(spark), schema=layout).collect()}
    a = rows["a.example"]
    assert (a.ts_raw, a.tz_raw, a.request, a.status, a.bytes) == ("-", "-", "[01/Mar/2024:10:00:00", None, None)
    assert list(parse_lines(_frame(spark), schema=layout).columns) == [f.name for f in layout.fields]

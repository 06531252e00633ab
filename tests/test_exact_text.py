"""Odd characters in lines and paths: files give the same rows as the line table."""

from __future__ import annotations

import os

import pytest

from loglens.functions.parsing import parse_lines
from loglens.operators import quality
from loglens.plans import runs
from loglens.sources.logfiles import read_log
from loglens.sources.sinks import read_parquet_copy

# Made-up lines: a carriage return at the end and in a field, U+2028 and U+0085, and a blank.
HEAD = 'a.example - - [01/Mar/2024:10:00:00 -0400] "GET /a HTTP/1.0" 200'
LINES = [f"{HEAD} 7\r", f"{HEAD} 7", f'{HEAD} 8 "-" "agent one"', f"{HEAD} 9 x\ry", f"b\x85c{HEAD} 1", "  ", "cut"]


def lines_table(spark):
    return spark.createDataFrame([("f", i, v) for i, v in enumerate(LINES)], "file_name string, line_no long, value string")


def test_only_whole_integers_are_sizes(spark):
    sizes = [r.bytes for r in parse_lines(lines_table(spark)).collect()]
    assert sizes == [None, 7, 8, 9, 1, None]


@pytest.mark.parametrize("name", ["logs", "my logs+%41"])
def test_files_give_the_rows_of_the_table(spark, tmp_path, name):
    folder = tmp_path / name / "2024-03"
    folder.mkdir(parents=True)
    (folder / "x 1.log").write_text("".join(v + "\n" for v in LINES), encoding="utf-8", newline="")
    read = read_log(spark, str(folder), root=str(tmp_path / name))
    assert {r.file_name for r in read.collect()} == {"2024-03/x 1.log"}
    want = sorted(map(repr, parse_lines(lines_table(spark)).collect()))
    assert sorted(map(repr, read.drop("file_name", "period").collect())) == want


def test_quarantined_and_parsed_lines_are_all_lines(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    clean = quality.split_quarantine(lines_table(spark), path)
    assert sorted(r.line_no for r in read_parquet_copy(spark, path).collect()) == [0, 6]
    assert sorted(r.line_no for r in clean.collect()) == [1, 2, 3, 4]


def test_the_quarantine_report_keeps_both_halves(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    quarantined = runs.malformed_line_quarantine(spark, root)
    parsed = quarantined.inputFiles()[0].split("/quarantined/")[0] + "/parsed"
    assert quarantined.count() + read_parquet_copy(spark, parsed).count() == runs.parse_log(spark, root).count()


def test_parsing_starts_no_job(spark):
    spread = lines_table(spark).repartition(3, "value")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    parse_lines(spread)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(None) == jobs

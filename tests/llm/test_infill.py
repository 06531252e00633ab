"""Fill-in-the-middle texts against a plain version on made-up texts."""

from __future__ import annotations

import hashlib
import re

import pytest
import zstandard

from loglens.llm import infill

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
TEXTS = [
    None, "", "a", "one two", "\n", "é🙂日本", "holds <P> a marker", "ends with <", "S> begins", "<S", "x" * 5000,
    "word, and another; " * 700, "日本語 é🙂 mixed" * 300, *[f"text number {i}\nwith {i * i} lines" for i in range(60)],
]


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_units", [1, 7, infill.FRAME_UNITS])
def test_rearranged_texts(spark, frame_units):
    rows = [(i, t, "x", -1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", -1), (None, TEXTS[12], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    texts = infill.fill_in_middle(infill.store_texts(docs, frame_units=frame_units))
    read = lambda frames: b"".join(map(zstandard.ZstdDecompressor().decompress, frames)).decode()
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, read(r.output)) for r in texts.collect()]
    want = [(i, *plain_version(i, t)) for i, t, *_ in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    digests = infill.with_digests(texts).select("doc_id", "output_sha256", "restored_sha256").collect()
    assert sorted(map(tuple, digests), key=repr) == sorted(
        [(i, digest(plain_version(i, t)[4]), digest(t)) for i, t, *_ in rows], key=repr
    )


def test_output_is_one_stream_and_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([(1, "some words " * 50)], "doc_id long, text string")
    stored = infill.store_texts(docs, frame_units=10)
    (row,) = infill.fill_in_middle(stored, plain_percent=0, spm_percent=100).collect()
    whole = zstandard.ZstdDecompressor().stream_reader(b"".join(row.output), read_across_frames=True).read()
    assert row.form == "spm" and whole.startswith(b"<S>") and len(whole) == 550 + 9
    assert infill.with_digests(infill.fill_in_middle(infill.store_texts(docs.where("false")))).count() == 0

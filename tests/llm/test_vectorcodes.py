"""Vector codes against a plain version on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest

from loglens.llm import vectorcodes

NAN, INF = float("nan"), float("inf")


def vectors(size: int, n: int) -> list:
    """Made-up vectors around a few centres, with ties and rows that can't be used."""
    rng = random.Random(size)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.choice([None, 1, 2])) for i in range(n)]
    rows += [(n, [0.0] * size, 3), (n + 1, rows[2][1], 3), (n + 2, rows[2][1], None), rows[7]]
    broken = [None, [None] * size, [NAN] + [0.1] * (size - 1), [0.1] * (size - 1) + [-INF]]
    return rows + [(-1 - i, vector, 1) for i, vector in enumerate(broken)] + [(n + 3, [1.0], 1), (None, [0.5] * size, 1)]


def plain_version(rows: list, size: int):
    whole = [r for r in rows if r[1] is not None and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in whole]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    width = size // 8
    part = lambda v, p: v[p * width : (p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[part(v, p) for _, v, _ in kept[:16]] for p in range(8)]

    def assign(v):
        return [min((distance(part(v, p), entry), e) for e, entry in enumerate(books[p])) for p in range(8)]

    for _ in range(6):
        found = [assign(v) for _, v, _ in kept]
        for p in range(8):
            for e in range(len(books[p])):
                own = [part(v, p) for (_, v, _), a in zip(kept, found) if a[p][1] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    final = [(i, label, assign(v)) for i, v, label in kept]
    return [(i, label, "".join(f"{e:02x}" for _, e in a), sum(d for d, _ in a)) for i, label, a in final], books


@pytest.mark.parametrize("size, n", [(8, 200), (24, 90), (16, 9)])
def test_codes_and_codebooks(spark, size, n):
    rows = vectors(size, n)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    codes, books = vectorcodes.encode_vectors(table.repartition(3))
    want, want_books = plain_version(rows, size)
    assert [book.tolist() for book in books] == want_books
    assert sorted(map(tuple, codes.collect()), key=repr) == sorted(want, key=repr)
    decoded = codes.select("code", vectorcodes.decode_vectors(codes["code"], books).alias("v")).first()
    entries = [want_books[p][int(decoded.code[2 * p : 2 * p + 2], 16)] for p in range(8)]
    assert decoded.v == [x / 4096 for entry in entries for x in entry]


def test_report_adds_up_errors_by_label(spark, tmp_path):
    rows = vectors(16, 40)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r.vec_id: r for r in vectorcodes.embedding_codes(spark, str(tmp_path)).collect()}
    labels = {r[0]: r[2] for r in rows}
    repeated = rows[7][0]
    for label in (None, 1, 2, 3):
        own = [r for i, r in found.items() if labels[i] == label]
        total = sum(r.error * (2 if r.vec_id == repeated else 1) for r in own)
        assert {r.label_error for r in own} == {total}
    assert len({r.codebooks_sha256 for r in found.values()}) == 1


def test_an_empty_table_gives_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label string")
    codes, books = vectorcodes.encode_vectors(table)
    assert codes.count() == 0 and all(book.size == 0 for book in books)

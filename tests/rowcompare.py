"""Row comparison helpers: DuckDB views over a table folder and multiset equality."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("access_records", "log_lines", "log_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the tables of ``folder`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def as_rows(rows) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in rows]


def same_rows(left, right) -> bool:
    return Counter(as_rows(left)) == Counter(as_rows(right))


def diff_rows(left, right, limit: int = 5) -> str:
    a, b = Counter(as_rows(left)), Counter(as_rows(right))
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"

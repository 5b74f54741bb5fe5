"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("business", "review", "member", "review_lines", "business_lines")


def duckdb_rows(tables_dir: str, sql_text: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql_text)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a, e = normalize(actual), normalize(expected)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"

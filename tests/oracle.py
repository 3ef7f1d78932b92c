"""Bag comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

GIVEN = ["telemetry_messages", "sales_messages", "product_snapshots", "holiday_calendar"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in GIVEN:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return 0.0 if abs(value) < 1e-9 else float(f"{value:.7g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v)) for v in value.toArray())
    return value


def spark_bag(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_bag(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_bag(df, con, sql: str) -> None:
    """Same multiset of rows; floats equal to 7 significant digits, and rows
    left over after that (values rounding either side of a digit) paired when
    every field is within a relative 1e-6."""
    got, want = spark_bag(df), duck_bag(con, sql)
    extra, missing = got - want, want - got
    left = list(missing.elements())
    for row in extra.elements():
        match = next((i for i, other in enumerate(left) if _close(row, other)), None)
        if match is None:
            raise AssertionError(
                f"bags differ: {sum(got.values())} rows vs {sum(want.values())} expected\n"
                f"only in Spark: {list(extra.items())[:5]}\nonly in SQL: {list(missing.items())[:5]}")
        left.pop(match)
    if left:
        raise AssertionError(f"rows only in SQL: {left[:5]}")

"""Test data and row comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and the odd-rows copy."""
    return os.environ["TEST_DATA_DIR"]


def normalise(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if hasattr(value, "as_py"):
        return value.as_py()
    return value


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "" if math.isinf(v) else f"{v:.1f}", v if math.isinf(v) else 0.0))
        elif v is None:
            out.append((0, "", 0.0))
        else:
            out.append((2, str(v), 0.0))
    return out


def close(a, b, percent: bool) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        if percent:
            return abs(a - b) <= 0.0100001 or math.isclose(a, b, rel_tol=1e-12)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str]) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_rows = sorted((tuple(normalise(v) for v in r) for r in actual), key=_sort_key)
    e_rows = sorted((tuple(normalise(v) for v in r) for r in expected), key=_sort_key)
    percent = ["percent" in c for c in columns]
    for i, (a, e) in enumerate(zip(a_rows, e_rows)):
        for j, (x, y) in enumerate(zip(a, e)):
            assert close(x, y, percent[j]), f"row {i} column {columns[j]}: {x!r} != {y!r}\n{a}\n{e}"


def duckdb_rows(tables_dir: str, sql: str, tables=("naics_extract", "psc_extract", "subawards")) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()

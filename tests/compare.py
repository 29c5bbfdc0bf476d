"""Compare a Spark DataFrame with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED_TABLES = ["ladder_files", "price_lines", "currency_lines"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row: tuple) -> tuple:
    return tuple("" if v is None else (f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, root: str, sql: str) -> int:
    """Assert the DataFrame and the SQL give the same rows (columns by name, floats approx)."""
    names, expected = duckdb_rows(root, sql)
    return assert_equal_rows(spark_df.select(*names).collect(), expected)


def assert_equal_rows(actual, expected) -> int:
    """Assert that two lists of rows are equal in any order, floats approximately; returns their number."""
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    actual.sort(key=_key)
    expected.sort(key=_key)
    for a, e in zip(actual, expected):
        if not all(_close(x, y) for x, y in zip(a, e)):
            raise AssertionError(f"rows differ:\n  actual   {a}\n  expected {e}")
    return len(actual)

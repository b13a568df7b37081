"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, 0) if v is None else (1, v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of_spark(df: DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same_rows(df: DataFrame, con, sql: str) -> int:
    """Assert equal columns and equal multisets of rows; returns the row count."""
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, f"columns differ: spark {df.columns} vs sql {cols}"
    got = rows_of_spark(df, cols)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        if not all(_close(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"rows differ:\n spark {g}\n sql   {e}")
    return len(got)

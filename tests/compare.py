"""Comparing a Spark result with reference rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "cell_records", "matrix_catalog", "vector_records", "vector_chunks", "row_arrays",
    "solve_requests", "product_requests", "cell_updates", "random_specs",
]


class Rows:
    """Column names and rows as plain Python values (None for NULL)."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = list(columns)
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duckdb_rows(base: str, sql: str) -> Rows:
    """Run ``sql`` in DuckDB with every input table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Rows(columns, cur.fetchall())


def spark_rows(df) -> Rows:
    """Collect a Spark DataFrame as :class:`Rows`."""
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_tol) for x, y in zip(a, b)
        )
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(data: Rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in data.rows]


def key_columns(rows: list[tuple]) -> list[int]:
    """Positions of columns that hold neither floats nor lists in any row."""
    if not rows:
        return []
    return [
        i for i in range(len(rows[0]))
        if not any(isinstance(r[i], (float, list)) or r[i] == "NaN" for r in rows)
    ]


def assert_same_rows(actual: Rows, expected: Rows, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Equal column names and the same multiset of rows, floats compared with tolerance."""
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    e = rows_of(expected)
    keys = key_columns(e)

    def sort_key(row):
        return tuple((row[i] is None, str(row[i])) for i in keys)

    a = sorted(rows_of(actual), key=sort_key)
    e = sorted(e, key=sort_key)
    for x, y in zip(a, e):
        assert all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)), f"row {x} differs from {y}"

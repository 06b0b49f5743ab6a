"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def norm(v):
    """Comparable form of a value; structs and maps become sorted (name, value) pairs."""
    if isinstance(v, Row):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def norm_row(row):
    return tuple(norm(x) for x in row)


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", "nan" if math.isnan(v) else f"{v:.6g}")
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return (type(v).__name__ if v is not None else "", "" if v is None else str(v))

    return tuple(k(v) for v in row)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list, expected: list, what: str = "") -> None:
    a = sorted((norm_row(r) for r in actual), key=_sort_key)
    e = sorted((norm_row(r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{what}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert close(x, y), f"{what}: row {x!r} != expected {y!r}"


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str, what: str = "") -> None:
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == names, f"{what}: columns {df.columns} != {names}"
    assert_same_rows(df.collect(), expected, what)

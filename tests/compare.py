"""Row-for-row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


class Result:
    """Rows and column names of a DuckDB query, with exact Python values."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_frame(table_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    return v


def _sort_key(x):
    if isinstance(x, float):
        return (x is None, f"{x:.4f}")
    return (x is None, str(x))


def normalised_rows(records) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in records]
    return sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, duck: Result) -> None:
    columns = list(spark_df.columns)
    assert list(duck.columns) == columns, (list(duck.columns), columns)
    left = normalised_rows(tuple(r) for r in spark_df.collect())
    right = normalised_rows(duck.rows)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)

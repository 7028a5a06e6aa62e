"""Order-insensitive comparison of a Spark result with SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "statement_lines", "balance_sheet_rows", "cashflow_rows",
    "layer_objects", "category_rules", "tracked_platforms",
)


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Six decimals, or 13 digits where a number has more: sums of doubles depend on their order in the last ones.
        r = round(v, 6) if abs(v) < 1e7 else float(f"{v:.13g}")
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        r = round(float(v), 6)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def run_sql(data_dir: str, sql: str):
    con = duck_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, data_dir: str, sql: str) -> int:
    """Compare a DataFrame with SQL over the same tables; return the row count."""
    cols, expected = run_sql(data_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
            f"only in Spark: {extra}\nonly in SQL: {missing}"
        )
    return sum(got.values())

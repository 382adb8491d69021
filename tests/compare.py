"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

INPUT_TABLES = ("shop_orders", "shop_users", "shop_users_previous", "event_messages", "domain_configs")


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (Python values) of ``sql`` over the tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(value).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def _rows(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, float)
                                             else f"{x:.6e}") for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def mismatches(spark_df: DataFrame, expected: tuple[list[str], list[tuple]],
               drop: tuple[str, ...] = ()) -> list[str]:
    """Describe how the Spark rows differ from the expected rows (empty when equal)."""
    columns = [c for c in spark_df.columns if c not in drop]
    got = [tuple(r) for r in spark_df.select(*columns).collect()]
    exp_columns, exp_rows = expected
    problems = []
    if list(exp_columns) != columns:
        problems.append(f"columns differ: {columns} vs {list(exp_columns)}")
        return problems
    left, right = _rows(got), _rows(exp_rows)
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"first differing row: {a} vs {b}")
            break
    return problems

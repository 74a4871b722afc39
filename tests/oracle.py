"""Compares Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per ``<name>.parquet`` in ``tables_dir``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """Plain Python values that compare equal across Spark and DuckDB."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in con.sql(sql).fetchall())


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when both sides have the same column names and rows, else a short report of the difference."""
    names = [d[0] for d in con.sql(sql).description]
    if names != df.columns:
        return f"columns differ: spark {df.columns}, sql {names}"
    got, want = spark_rows(df), duckdb_rows(con, sql)
    if got == want:
        return None
    extra, missing = got - want, want - got
    return (
        f"spark rows {sum(got.values())}, sql rows {sum(want.values())}; "
        f"only in spark {sum(extra.values())}: {list(extra)[:limit]}; "
        f"only in sql {sum(missing.values())}: {list(missing)[:limit]}"
    )

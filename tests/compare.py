"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["access_lines", "log_files", "requests"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, repr(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = spark_rows(df), sql_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != {w}"

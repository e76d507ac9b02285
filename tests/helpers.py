"""Shared test helpers: DuckDB over a folder of Parquet tables, and row comparison."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}{"/*.parquet" if os.path.isdir(path) else ""}')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def same_rows(spark_df, sql: str, tables_dir: str) -> tuple[bool, list, list]:
    got = rows(spark_df.collect())
    expected = rows(duck(tables_dir).execute(sql).fetchall())
    return got == expected, got, expected

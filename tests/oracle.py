"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("filings", "later_filings", "workbook_files", "ingest_manifest")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}")
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of(values) -> list:
    return sorted((tuple(norm(v) for v in r) for r in values), key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """True when both give the same columns and the same multiset of rows."""
    rel = con.sql(sql)
    duck_cols = [c for c in rel.columns]
    duck_rows = rows_of(rel.fetchall())
    spark_rows = rows_of(spark_df.collect())
    if list(spark_df.columns) != duck_cols:
        return False, f"columns differ: {spark_df.columns} vs {duck_cols}"
    if spark_rows == duck_rows:
        return True, f"{len(spark_rows)} rows"
    only_spark = [r for r in spark_rows if r not in set(duck_rows)][:3]
    only_duck = [r for r in duck_rows if r not in set(spark_rows)][:3]
    return False, f"{len(spark_rows)} vs {len(duck_rows)} rows; spark only {only_spark}; duckdb only {only_duck}"

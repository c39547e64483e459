"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from orderlens.sources.schema import TABLE_NAMES


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*TABLE_NAMES, "events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{len(spark_rows)} vs {len(duck_rows)} rows; spark-only {only_a}; duck-only {only_b}"

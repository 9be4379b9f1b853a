"""Helpers to compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("users", "posts", "comments", "comment_feed", "dump_lines", "thread_lines", "bin_lines", "vocab_lines")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normal(v, digits: int = 6):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, decimal.Decimal):
        return normal(float(v), digits)
    if isinstance(v, (dt.datetime, dt.date, int, str)):
        return v
    if isinstance(v, dict):
        return tuple(normal(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normal(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x, digits) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(normal(x) for x in r) for r in rows)


def diff(spark_rows, sql_rows, show: int = 3) -> str:
    a, b = as_multiset(spark_rows), as_multiset(sql_rows)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
            f"only spark: {list(only_a.items())[:show]}; only sql: {list(only_b.items())[:show]}")

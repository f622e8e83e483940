"""Helpers for tests: DuckDB over the data set's tables, and order-insensitive
comparison of results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "transaction_lines",
    "transaction_corrections",
    "price_quotes",
    "price_landings",
    "commit_log",
    "expectation_specs",
    "profile_docs",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    lower = {n.lower(): n for n in names}
    picked = [lower[c.lower()] for c in columns]
    quoted = ", ".join(f'"{c}"' for c in picked)
    return [tuple(_norm(x) for x in r) for r in con.sql(f"SELECT {quoted} FROM ({sql}) q").fetchall()]


def bag_diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str | None:
    """None when the two bags of rows are equal, else a short description."""
    ca, cb = Counter(map(repr, a)), Counter(map(repr, b))
    if ca == cb:
        return None
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only in first: {only_a}; only in second: {only_b}"

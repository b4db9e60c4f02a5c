"""Compare a Spark result with an SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "order_ledger", "ledger_grid", "directory_files", "archive_files",
    "run_assignments", "price_catalog", "issuer_settings", "events",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(v):
    """One comparable form for values from either engine."""
    if isinstance(v, Row):
        return normal(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, normal(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    if isinstance(v, bool) or v is None or isinstance(v, (str, dt.date)):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df: DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(normal(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(normal(v) for v in r) for r in cur.fetchall()]


def sort_key(row: tuple):
    return tuple((x is None, repr(x)) for x in row)


def diff(df: DataFrame, con, sql: str) -> str | None:
    """None when both give the same multiset of rows; else a short description."""
    names, expected = rows_of_sql(con, sql)
    if [c.lower() for c in df.columns] != [c.lower() for c in names]:
        return f"columns differ: spark {df.columns} vs sql {names}"
    got = rows_of_spark(df, df.columns)
    got.sort(key=sort_key)
    expected.sort(key=sort_key)
    if got == expected:
        return None
    missing = [r for r in expected if r not in set(got)][:3]
    extra = [r for r in got if r not in set(expected)][:3]
    return f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"

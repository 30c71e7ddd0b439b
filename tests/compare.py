"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("raw_products", "raw_customers", "raw_orders")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    return ("o", v)


def _key(row):
    return tuple((k, round(x, 6) if k == "f" else x) if x is not None else ("n", "") for k, x in
                 (_norm(v) if v is not None else ("n", None) for v in row))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    ka, va = _norm(a)
    kb, vb = _norm(b)
    if ka == "f" or kb == "f":
        return math.isclose(float(va), float(vb), rel_tol=1e-9, abs_tol=1e-9)
    if ka == "d" or kb == "d":
        return Decimal(va) == Decimal(vb)
    return va == vb


def diff_rows(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and DuckDB SQL, compared as multisets of rows."""
    cols, expected = duck_rows(folder, sql)
    actual_df = spark_df.select(*cols)
    actual = [tuple(r) for r in actual_df.collect()]
    problems = []
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    a = sorted(actual, key=lambda r: str(_key(r)))
    e = sorted(expected, key=lambda r: str(_key(r)))
    for ra, re_ in zip(a, e):
        if not all(_same(x, y) for x, y in zip(ra, re_)):
            problems.append(f"spark {ra} != duckdb {re_}")
            if len(problems) >= limit:
                break
    return problems

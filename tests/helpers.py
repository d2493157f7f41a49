"""Comparison helpers: run SQL over the test tables in DuckDB and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "carryover", "plans")


def reference_sql(name: str) -> str:
    with open(os.path.join(PLANS_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def sql_names() -> list[str]:
    return sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(PLANS_DIR, "*.sql")))


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in rows)


def diff_report(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (
        f"rows got={sum(got.values())} want={sum(want.values())}\n"
        f"  unexpected: {extra}\n  missing: {missing}"
    )

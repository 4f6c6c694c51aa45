"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(df, folder: str, sql: str, limit_report: int = 5) -> int:
    """The DataFrame and the SQL give the same rows (as multisets, by position)."""
    got = normalise(tuple(r) for r in df.collect())
    _, rows = duckdb_rows(folder, sql)
    want = normalise(rows)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:limit_report]
        only_want = [r for r in want if r not in gs][:limit_report]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in result: {only_got}\nonly expected: {only_want}"
        )
    return len(got)

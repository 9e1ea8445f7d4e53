"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("roster", "lookups", "profiles", "matches_a", "matches_b", "flat_export")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def same_rows(spark_rows, cols: list[str], other_rows) -> tuple[bool, str]:
    """Compare as multisets, rounding doubles to 6 places; return (ok, first difference)."""
    a = canonical(tuple(r[c] for c in cols) for r in spark_rows)
    b = canonical(other_rows)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, other {len(b)} rows; only spark: {only_a}; only other: {only_b}"

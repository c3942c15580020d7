"""Compare query results as multisets of rows, independent of engine types."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist"):
        return _cell(v.tolist())
    return v


def _key(row):
    return tuple((c is None, str(type(c)), c if c is not None else 0) for c in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_cell(c) for c in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def first_difference(a: list[tuple], b: list[tuple]) -> str:
    """A short description of how two normalised row lists differ, or ''."""
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}"

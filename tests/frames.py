"""Helpers to compare a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("readings", "responses", "station_listing", "task_runs", "unit_factors",
          "pollutant_limits", "check_suite")


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(root, sql, columns):
    con = duckdb.connect()
    # A session zone with a half-hour offset: the SQL must not depend on it.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in cur.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.4g}") if isinstance(v, float)
                 else (1, str(v)) for v in row)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def diff(a, b, limit=5):
    """Rows only in ``a`` and only in ``b``; floats match within 1e-6 relative."""
    ca, cb = Counter(a), Counter(b)
    only_a = sorted((ca - cb).elements(), key=_key)
    only_b = sorted((cb - ca).elements(), key=_key)
    if len(only_a) == len(only_b) and all(
            len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
            for x, y in zip(only_a, only_b)):
        return [], []
    return only_a[:limit], only_b[:limit]

"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("hotels", "weather", "gazetteer", "hotel_changes", "hotel_captures", "geocode_calls")
REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(spark_df, data_dir: str, sql: str) -> str | None:
    """None when the rows agree as multisets (floats within tolerance), else a short description."""
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want = duckdb_rows(data_dir, sql)
    if [c.lower() for c in want_cols] != [c.lower() for c in cols]:
        want_index = {c.lower(): i for i, c in enumerate(want_cols)}
        if set(want_index) != {c.lower() for c in cols}:
            return f"columns differ: {cols} vs {want_cols}"
        want = [tuple(r[want_index[c.lower()]] for c in cols) for r in want]
    if len(got) != len(want):
        extra = Counter(_key(r) for r in got) - Counter(_key(r) for r in want)
        missing = Counter(_key(r) for r in want) - Counter(_key(r) for r in got)
        return f"{len(got)} rows vs {len(want)}; extra {list(extra)[:2]} missing {list(missing)[:2]}"
    got.sort(key=_key)
    want.sort(key=_key)
    for a, b in zip(got, want):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"row differs: {a} vs {b}"
    return None

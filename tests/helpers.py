"""Comparison helpers: results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("mention_records", "alert_records", "store_cells", "sheet_rows", "subscribers", "signups", "cache_log", "lexicon", "documents")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating, float)):
        f = float(v)
        return "NaN" if math.isnan(f) else round(f, 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        out[tuple(norm(x) for x in rec)] += 1
    return out


def rows_of_spark(df, columns: list[str] | None = None) -> Counter:
    columns = columns or df.columns
    out = Counter()
    for r in df.select(*columns).collect():
        out[tuple(norm(x) for x in r)] += 1
    return out


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = Counter()
    for rec in cur.fetchall():
        out[tuple(norm(x) for x in rec)] += 1
    return cols, out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    left, right = a - b, b - a
    return f"only left ({sum(left.values())}): {list(left)[:limit]}\nonly right ({sum(right.values())}): {list(right)[:limit]}"

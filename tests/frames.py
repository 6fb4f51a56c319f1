"""Order-free comparison of a Spark result with rows from DuckDB or a list."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = [
    "dossier_feed", "message_feed", "link_feed", "approval_feed", "attachment_feed", "case_logs", "reps",
    "teams", "scoring_configs", "case_edits", "escalation_log", "user_actions", "metadata_feed",
]


def duckdb_over(folder: str, tables=FEED_TABLES, zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table as a view of its name.

    The statements convert instants to UTC themselves, so ``zone`` (the
    session clock) must not change their results.
    """
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{zone}'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.ndarray | list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duckdb_rows(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    """Empty when equal, else a short report of rows only on one side."""
    only_l = list((left - right).elements())
    only_r = list((right - left).elements())
    if not only_l and not only_r:
        return ""
    return (f"{len(only_l)} rows only in Spark, e.g. {only_l[:limit]}\n"
            f"{len(only_r)} rows only in the reference SQL, e.g. {only_r[:limit]}")

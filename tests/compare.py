"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = ("posts", "feed_records", "dict_lines", "lexicon", "app_properties")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("i", v)
    return v


def spark_rows(df):
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a, b, n=5):
    return list((a - b).items())[:n], list((b - a).items())[:n]

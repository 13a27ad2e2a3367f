"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb


def normalise(v, digits=6):
    """Turn Spark and DuckDB values into comparable plain Python values."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(normalise(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(normalise(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, digits) for x in v)
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck(folder: str, query: str):
    """Run ``query`` in DuckDB with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def as_multiset(rows):
    return Counter(normalise(tuple(r)) for r in rows)


def assert_same_rows(spark_df, folder, query):
    cols, expected = duck(folder, query)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, e = as_multiset(got), as_multiset(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"

"""Relational building blocks with the semantics the registers need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left outer equi-join on ``keys`` where null matches null.

    The right side's key columns are dropped, so the key appears once.  Spark
    plans ``<=>`` as a hash or sort-merge join (never a nested loop); a small
    right side is broadcast by the planner or by adaptive execution once its
    real size is known, and a hot key (null included) is split by the skew
    join handling of adaptive execution.
    """
    keys = list(keys)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def rows_with_repeated_key(df: DataFrame, keys: Sequence[str], count_col: str | None = None) -> DataFrame:
    """Every row whose key (null included) occurs in two or more rows.

    Counts come from a grouped aggregate joined back null-safely, so a hot key
    is pre-aggregated map-side instead of being buffered as one window.
    """
    keys = list(keys)
    name = count_col or "__copies"
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) >= 2)
    cond = None
    c = counts.select(*[F.col(k).alias(f"__c_{k}") for k in keys], name)
    for k in keys:
        term = df[k].eqNullSafe(c[f"__c_{k}"])
        cond = term if cond is None else cond & term
    out = df.join(c, cond, "inner").drop(*[f"__c_{k}" for k in keys])
    return out if count_col else out.drop(name)


def sort_nulls_last(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort with nulls last (text in byte order)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def first_by_order(value: str, order_cols: Sequence[str]):
    """Aggregate: ``value`` of the first row by ``order_cols`` (nulls last) among
    rows where ``value`` is not null; null if there is none."""
    key = F.struct(*[x for c in order_cols for x in (F.col(c).isNull(), F.col(c))], F.col(value).alias("__v"))
    return F.min(F.when(F.col(value).isNotNull(), key))["__v"]


__all__ = ["left_join_null_safe", "rows_with_repeated_key", "sort_nulls_last", "first_by_order"]

"""Overlap audit and edition comparison on hand-made layers."""

from __future__ import annotations

import pytest

from .test_dissolve import  u

SCHEMA = "layer string, record_no bigint, g_id string, g_name string, geometry array<array<array<struct<x:double,y:double>>>>"


def _geom(polys):
    return [[[{"x": float(x), "y": float(y)} for x, y in r] for r in p] for p in polys]


def _frame(spark, rows):
    return spark.createDataFrame([(l, i, g, n, None if p is None else _geom(p)) for i, (l, g, n, p) in enumerate(rows)], SCHEMA)


NEW, OLD = "gem_20230101", "gem_20220101"


def test_squares_suit_polygons_whose_parts_lie_far_apart(spark):
    from grenzwerk.operators.overlay import _measure

    parts = [u(0, 0), u(500_000, 0)]
    apart = _frame(spark, [(NEW, "a", "A", parts)])
    single = _frame(spark, [(NEW, "a", "A", [p]) for p in parts])
    assert _measure(apart, "geometry") == _measure(single, "geometry")

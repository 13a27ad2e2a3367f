"""Overlays against plain point-in-ring tests on areas that the tests make up."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from grenzwerk.operators import overlay, plane

GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"


def geometry(polygons):
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in p] for p in polygons]


def square(x, y, size=1):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def winds(ring, x, y):
    """Whether a ring goes around a point an odd number of times."""
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and ax + Fraction(y - ay) * (bx - ax) / (by - ay) > x:
            inside = not inside
    return inside


def touches(ring, x, y):
    return any(
        min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by) and (bx - ax) * (y - ay) == (by - ay) * (x - ax)
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1])
    )


def covers(polygons, x, y):
    return any(winds(p[0], x, y) and not any(winds(h, x, y) for h in p[1:]) for p in polygons)


def made_up_areas(seed, n=14, span=30):
    """Areas with slanted edges that cross, nest, repeat and touch; some rings cross themselves or have no width."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        corners = [(rng.randint(0, span), rng.randint(0, span)) for _ in range(rng.randint(2, 6))]
        hole = [[(x + 1, y) for x, y in corners[:3]]] if rng.random() < 0.3 else []
        out.append([corners + corners[:1], *hole])
    return out + [[square(5, 5, 9)], [square(5, 5, 9)], [square(14, 7, 3)], [square(14, 14, 2)]]


def test_a_dense_place_is_spread_over_many_squares(spark, monkeypatch):
    monkeypatch.setattr(overlay, "EDGES", 50)
    rows = [(geometry([[square(x, y)]]),) for x in range(40) for y in range(40)] + [(geometry([[square(10**6, 10**6, 5000)]]),)]
    dealt, _ = overlay.squares(spark.createDataFrame(rows, f"geometry {GEOMETRY}"))
    edges = [r.n for r in dealt.groupBy("size", "i", "j").agg(F.sum("n").alias("n")).collect()]
    assert sum(edges) >= 4 * 1601 and max(edges) <= overlay.CROWDED * 50


@pytest.mark.parametrize("few", [3, 40])
def test_masks_on_both_sides_of_every_piece(monkeypatch, few):
    monkeypatch.setattr(plane, "FEW", few)
    near = Fraction(1, 10**13)
    for seed in range(40):
        rings = [[(2 * x, 2 * y) for x, y in p[0]] for p in made_up_areas(seed, 5, 12)]
        edges = [(*e, m) for e, m in plane.ring_edges(rings).items()]
        for leaf in plane.leaves((-1, -1, 64, 0, edges)):
            for a, b, _, right, left, _ in plane.pieces(leaf):
                (ax, ay), (bx, by) = ((Fraction(p[0], p[2]), Fraction(p[1], p[2])) for p in (a, b))
                for side, mask in ((1, right), (-1, left)):
                    x, y = (ax + bx) / 2 + side * near * (by - ay) + near**2 / 7919, (ay + by) / 2 - side * near * (bx - ax) + near**2 / 104729
                    assert mask == sum(winds(r, x, y) << i for i, r in enumerate(rings))

"""Polygon union: hand-made geometry cases and an independent union in JTS
(shipped with Spark, reached through the JVM gateway) on the stored layer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from grenzwerk import queries as q
from grenzwerk.operators.dissolve import dissolve

SCHEMA = "case string, geometry array<array<array<struct<x:double,y:double>>>>"


def box(x0, y0, x1, y1):
    return [[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]


def u(x, y):
    return box(x, y, x + 1, y + 1)


def rev(poly):
    return [list(reversed(r)) for r in poly]


def cells(skip):
    return [u(x, y) for x in range(3) for y in range(3) if (x, y) not in skip]


# (polygons, (area, perimeter, parts, holes))
CASES = {
    "adjacent": ([u(0, 0), u(1, 0)], (2, 6, 1, 0)),
    "opposite_winding": ([u(0, 0), rev(u(1, 0))], (2, 6, 1, 0)),
    "repeated_row": ([u(0, 0), u(0, 0), u(1, 0)], (2, 6, 1, 0)),
    "disjoint": ([u(0, 0), u(2, 0)], (2, 8, 2, 0)),
    "corner_touch": ([u(0, 0), u(1, 1)], (2, 8, 2, 0)),
    "ring": (cells({(1, 1)}), (8, 16, 1, 1)),
    "hole_touching_shell": (cells({(1, 1), (2, 2)}), (7, 16, 1, 1)),
    "filled_hole": ([box(0, 0, 3, 3) + [list(reversed(u(1, 1)[0]))], u(1, 1)], (9, 12, 1, 0)),
    "island_in_hole": ([box(0, 0, 5, 5) + [list(reversed(box(1, 1, 4, 4)[0]))], u(2, 2)], (17, 36, 2, 1)),
    "diagonal_border": ([[[(0, 0), (4, 0), (0, 3), (0, 0)]], [[(4, 0), (4, 3), (0, 3), (4, 0)]]], (12, 14, 1, 0)),
    "open_ring": ([[[(0, 0), (1, 0), (1, 1), (0, 1)]]], (1, 4, 1, 0)),
    "hole_chain_touching_shell": (
        [u(x, y) for x in range(5) for y in range(5) if (x, y) not in {(0, 0), (1, 1), (2, 2), (3, 1)}], (21, 32, 1, 3)),
    "two_holes_touching": ([box(0, 0, 4, 4) + [list(reversed(u(1, 1)[0])), list(reversed(u(2, 2)[0]))]], (14, 24, 1, 2)),
}


def _frame(spark, cases):
    rows = []
    for name, (polys, _) in cases.items():
        for p in polys:
            rows.append((name, [[[{"x": float(x), "y": float(y)} for x, y in r] for r in p]]))
    rows.append(("empty", None))
    return spark.createDataFrame(rows, SCHEMA)


def test_geometry_cases(spark):
    res = {r["case"]: r for r in dissolve(_frame(spark, CASES), ["case"]).collect()}
    for name, (_, expected) in CASES.items():
        r = res[name]
        assert (r["area"], r["perimeter"], r["parts"], r["holes"]) == tuple(map(float, expected[:2])) + expected[2:], name
        assert len(r["geometry"]) == expected[2]
        assert sum(len(p) - 1 for p in r["geometry"]) == expected[3], name
        assert _is_valid(spark, r["geometry"]), name
    empty = res["empty"]
    assert empty["geometry"] == [] and empty["area"] == 0.0 and empty["xmin"] is None


def test_result_ignores_order_and_partitioning(spark):
    df = _frame(spark, CASES)
    a = {r["case"]: (r["area"], r["parts"], r["holes"]) for r in dissolve(df, ["case"], with_geometry=False).collect()}
    b = {r["case"]: (r["area"], r["parts"], r["holes"])
         for r in dissolve(df.repartition(5).orderBy(F.rand(7)), ["case"], with_geometry=False).collect()}
    assert a == b


def test_dissolving_twice_changes_nothing(spark):
    once = dissolve(_frame(spark, CASES), ["case"])
    twice = dissolve(once.select("case", "geometry"), ["case"])
    m1 = {r["case"]: (r["area"], r["perimeter"], r["parts"], r["holes"]) for r in once.collect()}
    m2 = {r["case"]: (r["area"], r["perimeter"], r["parts"], r["holes"]) for r in twice.collect()}
    assert m1 == m2


def _wkt(geometry):
    polys = []
    for p in geometry:
        rings = ["(" + ", ".join(f"{pt['x']!r} {pt['y']!r}" for pt in r) + ")" for r in p]
        polys.append("(" + ", ".join(rings) + ")")
    return "MULTIPOLYGON(" + ", ".join(polys) + ")"


def _is_valid(spark, geometry):
    return spark.sparkContext._jvm.org.locationtech.jts.io.WKTReader().read(_wkt(geometry)).isValid()


def _jts_union(spark, geometries):
    jvm = spark.sparkContext._jvm
    reader = jvm.org.locationtech.jts.io.WKTReader()
    parts = jvm.java.util.ArrayList()
    for g in geometries:
        parts.add(reader.read(_wkt(g)).buffer(0.0))
    return jvm.org.locationtech.jts.operation.union.UnaryUnionOp.union(parts)


def _jts_measures(geom):
    holes = sum(geom.getGeometryN(i).getNumInteriorRing() for i in range(geom.getNumGeometries()))
    env = geom.getEnvelopeInternal()
    return geom.getArea(), geom.getLength(), geom.getNumGeometries(), holes, env.getMinX(), env.getMaxY()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_layer_matches_jts(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    enriched = q._enriched(spark, path).filter(F.col("state").isNotNull() & F.col("geometry").isNotNull())
    groups = {}
    for r in enriched.select("state", "geometry").collect():
        groups.setdefault(r["state"], []).append(r["geometry"])
    layer = {r["state"]: r for r in q.state_layer(spark, path).collect()}
    assert set(layer) == set(groups)
    for state, geoms in groups.items():
        area, length, parts, holes, xmin, ymax = _jts_measures(_jts_union(spark, geoms))
        r = layer[state]
        assert r["area"] == pytest.approx(area, rel=1e-9), state
        assert r["perimeter"] == pytest.approx(length, rel=1e-9), state
        assert (r["parts"], r["holes"]) == (parts, holes), state
        assert (r["xmin"], r["ymax"]) == (xmin, ymax)
        assert (len(r["geometry"]), sum(len(p) - 1 for p in r["geometry"])) == (parts, holes), state
        assert _is_valid(spark, r["geometry"]), state
        got = _jts_union(spark, [r["geometry"]])
        assert got.getArea() == pytest.approx(area, rel=1e-9)


def test_coverage_gaps_are_the_holes_of_the_outline(spark, data_dir):
    from grenzwerk.operators.dissolve import boundary_edges
    from grenzwerk.operators import walks as W

    df = _frame(spark, {k: CASES[k] for k in ("ring", "hole_touching_shell", "island_in_hole", "two_holes_touching")})
    traced = W.trace(boundary_edges(df, ["case"]))
    gaps = W.complement_components(traced, W.walk_stats(traced)).collect()
    by_case = {}
    for g in gaps:
        by_case.setdefault(g["gk"]["case"], []).append((g["area"], g["perimeter"]))
    assert sorted(by_case["ring"]) == [(1.0, 4.0)]
    assert sorted(by_case["hole_touching_shell"]) == [(1.0, 4.0)]
    assert sorted(by_case["island_in_hole"]) == [(8.0, 16.0)]
    assert sorted(by_case["two_holes_touching"]) == [(1.0, 4.0), (1.0, 4.0)]


# (region A, region B, area of A ∩ B)
PAIRS = {
    "overlap": ([box(0, 0, 2, 2)], [box(1, 1, 3, 3)], 1.0),
    "containment": ([box(0, 0, 3, 3)], [u(1, 1)], 1.0),
    "shared_border": ([box(0, 0, 1, 2)], [u(1, 0), u(1, 1)], 0.0),
    "t_junction": ([box(0, 0, 2, 1)], [u(0, 1), u(1, 1)], 0.0),
    "identical": ([u(0, 0)], [rev(u(0, 0))], 1.0),
    "disjoint": ([u(0, 0)], [u(5, 5)], 0.0),
    "diamond": ([[[(1, -1), (2, 1), (1, 3), (0, 1), (1, -1)]]], [box(0, 0, 2, 2)], 3.0),
    "half_shared": ([box(0, 0, 2, 2)], [box(1, 0, 3, 2)], 2.0),
    "ring_and_hole": ([box(0, 0, 4, 4) + [list(reversed(box(1, 1, 3, 3)[0]))]], [box(2, 0, 5, 4)], 6.0),
}


def test_shared_ground(spark):
    from grenzwerk.operators.overlay import shared_ground

    rows = []
    for k, (name, (a, b, _)) in enumerate(PAIRS.items()):
        for side, polys in (("a", a), ("b", b)):
            # Cases lie far apart, so that one overlay holds them all.
            rows += [(f"{side} {name}", [[[{"x": x + 1000.0 * k, "y": float(y)} for x, y in r] for r in p]]) for p in polys]
    got = {tuple(r["labels"]): r["area"] for r in shared_ground(spark.createDataFrame(rows, SCHEMA), "case").collect()}
    for name, (_, _, want) in PAIRS.items():
        assert got.pop((f"a {name}", f"b {name}"), 0.0) == pytest.approx(want, abs=1e-9), name
    assert all(len(labels) == 1 for labels in got)


OVERLAPPING = {
    "t_junction": ([box(0, 0, 1, 2), u(1, 0), u(1, 1)], (4, 8, 1, 0)),
    "overlap": ([box(0, 0, 2, 2), box(1, 1, 3, 3)], (7, 12, 1, 0)),
    "containment": ([box(0, 0, 3, 3), u(1, 1)], (9, 12, 1, 0)),
    "cross": ([box(0, 1, 3, 2), box(1, 0, 2, 3)], (5, 12, 1, 0)),
    "ring_of_overlaps": ([box(0, 0, 3, 1), box(2, 0, 3, 3), box(0, 2, 3, 3), box(0, 0, 1, 3)], (8, 16, 1, 1)),
}


def test_overlay_union_handles_overlaps(spark):
    cases = {**CASES, **OVERLAPPING}
    res = {r["case"]: r for r in dissolve(_frame(spark, cases), ["case"], method="overlay").collect()}
    for name, (_, expected) in cases.items():
        r = res[name]
        assert (r["area"], r["perimeter"], r["parts"], r["holes"]) == tuple(map(float, expected[:2])) + expected[2:], name


def test_overlay_union_matches_jts_on_random_rectangles(spark):
    import random

    rnd = random.Random(20230101)
    groups = {}
    for g in range(4):
        polys = []
        for _ in range(12):
            x, y = rnd.randint(0, 12), rnd.randint(0, 12)
            polys.append(box(x, y, x + rnd.randint(1, 5), y + rnd.randint(1, 5)))
        groups[f"g{g}"] = (polys, None)
    res = {r["case"]: r for r in dissolve(_frame(spark, groups), ["case"], method="overlay").collect()}
    for name, (polys, _) in groups.items():
        geoms = [[[[{"x": float(x), "y": float(y)} for x, y in r] for r in p]] for p in polys]
        area, length, parts, holes, xmin, ymax = _jts_measures(_jts_union(spark, geoms))
        r = res[name]
        assert r["area"] == pytest.approx(area, rel=1e-9), name
        assert r["perimeter"] == pytest.approx(length, rel=1e-9), name
        assert (r["parts"], r["holes"]) == (parts, holes), name


@pytest.mark.parametrize("job,key", [("postal_layer", "postal_code"), ("state_layer_keep_nulls", "state")])
def test_other_layers_match_jts(spark, data_dir, job, key):
    path = os.path.join(data_dir, "odd")
    enriched = q._enriched(spark, path)
    rows = enriched.filter(F.col("geometry").isNotNull()).select(key, "geometry").collect()
    groups = {}
    for r in rows:
        if r[key] is None and job == "postal_layer":
            continue
        groups.setdefault(r[key], []).append(r["geometry"])
    layer = {r[key]: r for r in getattr(q, job)(spark, path).collect()}
    for k, geoms in groups.items():
        area, length, parts, holes, _, _ = _jts_measures(_jts_union(spark, geoms))
        r = layer[k]
        assert r["area"] == pytest.approx(area, rel=1e-9), k
        assert r["perimeter"] == pytest.approx(length, rel=1e-9), k
        assert (r["parts"], r["holes"]) == (parts, holes), k
    if job == "state_layer_keep_nulls":
        assert None in layer


@pytest.mark.parametrize("job", ["municipality_layer", "municipality_layer_keep_nulls"])
def test_municipality_layer_matches_jts(spark, data_dir, job):
    path = os.path.join(data_dir, "odd")
    keep = job.endswith("keep_nulls")
    enriched = q._enriched(spark, path)
    if not keep:
        enriched = enriched.filter(F.col("state").isNotNull() & F.col("municipality").isNotNull())
    rows = enriched.select("state", "municipality", "geometry").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["state"], r["municipality"]), [])
        if r["geometry"] is not None:
            groups[(r["state"], r["municipality"])].append(r["geometry"])
    layer = {(r["state"], r["municipality"]): r for r in getattr(q, job)(spark, path).collect()}
    assert set(layer) == set(groups)
    for k, geoms in groups.items():
        if not geoms:
            assert layer[k]["geometry"] == [] and layer[k]["area"] == 0.0 and layer[k]["xmin"] is None
            continue
        area, length, parts, holes, _, _ = _jts_measures(_jts_union(spark, geoms))
        r = layer[k]
        assert r["area"] == pytest.approx(area, rel=1e-9), k
        assert (r["parts"], r["holes"]) == (parts, holes), k


def test_municipality_layer_by_name_matches_jts(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    rows = q._enriched(spark, path).filter(F.col("municipality").isNotNull()).select("municipality", "geometry").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["municipality"], [])
        if r["geometry"] is not None:
            groups[r["municipality"]].append(r["geometry"])
    layer = {r["municipality"]: r for r in q.municipality_layer_by_name(spark, path).collect()}
    assert set(layer) == set(groups)
    for k, geoms in groups.items():
        if not geoms:
            assert layer[k]["area"] == 0.0
            continue
        area, _, parts, holes, _, _ = _jts_measures(_jts_union(spark, geoms))
        assert layer[k]["area"] == pytest.approx(area, rel=1e-9), k
        assert (layer[k]["parts"], layer[k]["holes"]) == (parts, holes), k


def _stored(spark):
    """Files in the checkpoint folder that are not hidden."""
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(root, "grenzwerk-rounds")) for f in names if f.startswith("part-")}

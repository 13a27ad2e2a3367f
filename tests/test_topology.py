"""Jobs without an exact SQL statement, checked against brute force and JTS."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from grenzwerk import queries as q

from .test_dissolve import _jts_measures, _jts_union, _wkt


def _current(spark, folder):
    return spark.read.parquet(f"{folder}/boundaries.parquet").filter(
        (F.col("layer") == "gem_20230101") & F.col("geometry").isNotNull()
    ).collect()


def test_boundary_measures_match_jts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    jvm = spark.sparkContext._jvm
    reader = jvm.org.locationtech.jts.io.WKTReader()
    src = {r["record_no"]: r["geometry"] for r in spark.read.parquet(f"{folder}/boundaries.parquet").collect()
           if r["geometry"] is not None}
    got = {r["record_no"]: r for r in q.boundary_measures(spark, folder).collect()}
    assert set(got) == set(src)
    for rec, geom in src.items():
        g = reader.read(_wkt(geom))
        env = g.getEnvelopeInternal()
        r = got[rec]
        assert r["area"] == pytest.approx(g.getArea(), rel=1e-9)
        assert r["perimeter"] == pytest.approx(g.getLength(), rel=1e-9)
        assert (r["xmin"], r["ymin"], r["xmax"], r["ymax"]) == (env.getMinX(), env.getMinY(), env.getMaxX(), env.getMaxY())


def _own_boundary_segments(rows):
    """Per g_id: undirected segments used an odd number of times across its distinct polygons."""
    seen = defaultdict(set)
    per = defaultdict(lambda: defaultdict(int))
    for r in rows:
        key = repr(r["geometry"])
        if key in seen[r["g_id"]]:
            continue
        seen[r["g_id"]].add(key)
        for poly in r["geometry"]:
            for ring in poly:
                pts = [(p["x"], p["y"]) for p in ring]
                if pts[0] != pts[-1]:
                    pts.append(pts[0])
                for a, b in zip(pts, pts[1:]):
                    if a != b:
                        per[r["g_id"]][(min(a, b), max(a, b))] += 1
    return {g: {s for s, n in segs.items() if n % 2 == 1} for g, segs in per.items()}


def test_adjacency_and_regions_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    segs = _own_boundary_segments(_current(spark, folder))
    owners = defaultdict(set)
    for g, ss in segs.items():
        for s in ss:
            owners[s].add(g)
    want = defaultdict(float)
    for s, gs in owners.items():
        gs = sorted(gs)
        for i in range(len(gs)):
            for j in range(i + 1, len(gs)):
                want[(gs[i], gs[j])] += math.dist(*s)
    got = {(r["g_id_a"], r["g_id_b"]): r["shared_length"] for r in q.municipality_adjacency(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    # Same-state regions: union-find over adjacent codes with equal state.
    nodes = {(r["municipality_code"], r["state"]) for r in q.enriched_boundaries(spark, folder).collect()
             if r["state"] is not None and r["geometry"] is not None and r["municipality_code"] is not None}
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    by_code = defaultdict(set)
    for c, s in nodes:
        by_code[c].add(s)
    for a, b in want:
        for s in by_code[a] & by_code[b]:
            ra, rb = find((a, s)), find((b, s))
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for n in nodes:
        comps[find(n)].append(n)
    expected = {n: (min(c for c, _ in members), len(members)) for members in comps.values() for n in members}
    got_regions = {(r["municipality_code"], r["state"]): (r["region"], r["region_size"])
                   for r in q.municipality_regions(spark, folder).collect()}
    assert got_regions == expected


def test_outline_and_gaps_match_jts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    geoms = [r["geometry"] for r in _current(spark, folder)]
    union = _jts_union(spark, geoms)
    area, length, parts, holes, _, _ = _jts_measures(union)
    outline = q.country_outline(spark, folder).collect()[0]
    assert outline["area"] == pytest.approx(area, rel=1e-9)
    assert (outline["parts"], outline["holes"]) == (parts, holes)
    envs = []
    for i in range(union.getNumGeometries()):
        p = union.getGeometryN(i)
        for k in range(p.getNumInteriorRing()):
            e = p.getInteriorRingN(k).getEnvelopeInternal()
            envs.append((e.getMinX(), e.getMinY(), e.getMaxX(), e.getMaxY()))
    gaps = sorted((r["xmin"], r["ymin"], r["xmax"], r["ymax"]) for r in q.coverage_gaps(spark, folder).collect())
    assert gaps == sorted(envs)


def test_state_summary_and_first_state(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    enriched = q.enriched_boundaries(spark, folder).collect()
    directory = q.postal_directory(spark, folder).collect()
    carried = {r["postal_code"] for r in enriched if r["postal_code"] is not None}
    want = {}
    for s in {r["state"] for r in enriched if r["state"] is not None}:
        rows = [r for r in enriched if r["state"] == s]
        unmatched = {d["postal_code"] for d in directory
                     if d["state"] == s and d["postal_code"] is not None and d["postal_code"] not in carried}
        want[s] = (len({r["municipality_code"] for r in rows if r["municipality_code"] is not None}),
                   len({r["postal_code"] for r in rows if r["postal_code"] is not None}),
                   sum(1 for r in rows if r["geometry"] is not None), len(unmatched))
    got = {r["state"]: r for r in q.state_summary(spark, folder).collect()}
    layer = {r["state"]: r["area"] for r in q.state_layer(spark, folder).collect()}
    assert set(got) == set(want)
    for s, (m, p, f, u) in want.items():
        r = got[s]
        assert (r["municipalities"], r["postal_codes"], r["features"], r["unmatched_postal_codes"]) == (m, p, f, u)
        assert r["area"] == pytest.approx(layer[s], rel=1e-9)
    # First known state per name: order by postal code (nulls last), then state.
    first = {}
    for r in enriched:
        if r["municipality"] is None or r["state"] is None:
            continue
        key = (r["postal_code"] is None, r["postal_code"] or "", r["state"])
        if r["municipality"] not in first or key < first[r["municipality"]][0]:
            first[r["municipality"]] = (key, r["state"])
    names = {r["municipality"]: r["state"] for r in q.municipality_layer_by_name(spark, folder).collect()}
    assert set(names) == {r["municipality"] for r in enriched if r["municipality"] is not None}
    for n, s in names.items():
        assert s == (first[n][1] if n in first else None), n


def test_state_adjacency_and_district_layer(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    enriched = [r for r in q.enriched_boundaries(spark, folder).collect() if r["state"] is not None and r["geometry"] is not None]
    rows = [{"g_id": r["state"], "geometry": r["geometry"]} for r in enriched]
    segs = _own_boundary_segments(rows)
    owners = defaultdict(set)
    for g, ss in segs.items():
        for s in ss:
            owners[s].add(g)
    want = defaultdict(float)
    for s, gs in owners.items():
        gs = sorted(gs)
        for i in range(len(gs)):
            for j in range(i + 1, len(gs)):
                want[(gs[i], gs[j])] += math.dist(*s)
    got = {(r["state_a"], r["state_b"]): r["shared_length"] for r in q.state_adjacency(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    groups = defaultdict(list)
    for r in _current(spark, folder):
        groups[r["g_id"][:3]].append(r["geometry"])
    layer = {r["political_district_code"]: r for r in q.district_layer(spark, folder).collect()}
    assert set(layer) == set(groups)
    for code, geoms in groups.items():
        area, length, parts, holes, _, _ = _jts_measures(_jts_union(spark, geoms))
        r = layer[code]
        assert r["area"] == pytest.approx(area, rel=1e-9) and (r["parts"], r["holes"]) == (parts, holes), code

"""Per-row geometry expressions on ``array<array<array<struct<x,y>>>>``.

A geometry is a list of polygons; a polygon is a list of rings whose first
ring is the shell and the others are holes; a ring is a closed vertex list.
Coordinates are planar.  All expressions are Spark SQL higher-order
functions, so they run inside whole-stage code generation without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
GEOMETRY = T.ArrayType(POLYGON)


def closed_ring_sql(r: str) -> str:
    """SQL: the ring with its first vertex appended when it is not closed."""
    return (
        f"CASE WHEN size({r}) > 1 AND ({r}[0].x != {r}[size({r}) - 1].x OR {r}[0].y != {r}[size({r}) - 1].y) "
        f"THEN concat({r}, array({r}[0])) ELSE {r} END"
    )


def ring_area2_sql(r: str) -> str:
    """SQL: twice the signed area of a closed ring (positive = counter-clockwise).

    Trapezoid form with y taken relative to the first vertex, which keeps the
    terms small for projected coordinates of several hundred kilometres.
    """
    return (
        f"CASE WHEN size({r}) < 3 THEN 0D ELSE -aggregate(sequence(0, size({r}) - 2), 0D, "
        f"(acc, i) -> acc + ({r}[i + 1].x - {r}[i].x) * ({r}[i + 1].y + {r}[i].y - 2 * {r}[0].y)) END"
    )


def ring_length_sql(r: str) -> str:
    """SQL: length of a closed ring."""
    return (
        f"CASE WHEN size({r}) < 2 THEN 0D ELSE aggregate(sequence(0, size({r}) - 2), 0D, "
        f"(acc, i) -> acc + hypot({r}[i + 1].x - {r}[i].x, {r}[i + 1].y - {r}[i].y)) END"
    )


def geometry_measures(geometry: str = "geometry") -> dict[str, Column]:
    """Per-row measures of a geometry as delivered.

    area: sum over polygons of |shell| minus |holes| whatever the winding;
    perimeter: total length of all rings (closed); bbox of all vertices.
    """
    g = geometry
    cr = closed_ring_sql("r")
    rings_closed = f"transform({g}, p -> transform(p, r -> {cr}))"
    area_sql = (
        f"aggregate({rings_closed}, 0D, (acc, p) -> acc + CASE WHEN size(p) = 0 THEN 0D ELSE "
        f"abs({ring_area2_sql('p[0]')}) - aggregate(slice(p, 2, greatest(size(p) - 1, 0)), 0D, "
        f"(h, c) -> h + abs({ring_area2_sql('c')})) END) / 2"
    )
    perim_sql = f"aggregate(flatten({rings_closed}), 0D, (acc, c) -> acc + {ring_length_sql('c')})"
    pts = f"flatten(flatten({g}))"
    return {
        "area": F.expr(area_sql),
        "perimeter": F.expr(perim_sql),
        "xmin": F.expr(f"array_min(transform({pts}, q -> q.x))"),
        "ymin": F.expr(f"array_min(transform({pts}, q -> q.y))"),
        "xmax": F.expr(f"array_max(transform({pts}, q -> q.x))"),
        "ymax": F.expr(f"array_max(transform({pts}, q -> q.y))"),
    }


def structure_counts(geometry: str = "geometry") -> dict[str, Column]:
    """Counts of the nested lists and ring defects of a geometry (nulls give 0)."""
    g = geometry
    shells = f"filter(transform(coalesce({g}, array()), p -> get(p, 0)), s -> s IS NOT NULL)"
    shell_area = ring_area2_sql("s")
    rings = f"flatten(coalesce({g}, array()))"
    return {
        "polygons": F.expr(f"size(coalesce({g}, array()))").cast("bigint"),
        "rings": F.expr(f"size({rings})").cast("bigint"),
        "vertices": F.expr(f"aggregate({rings}, 0L, (acc, r) -> acc + size(r))"),
        "open_rings": F.expr(
            f"size(filter({rings}, r -> size(r) < 4 OR r[0].x != r[size(r) - 1].x OR r[0].y != r[size(r) - 1].y))"
        ).cast("bigint"),
        "cw_shells": F.expr(f"size(filter({shells}, s -> {shell_area} < 0))").cast("bigint"),
        "ccw_shells": F.expr(f"size(filter({shells}, s -> {shell_area} > 0))").cast("bigint"),
    }

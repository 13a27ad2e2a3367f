"""Distributed polygon union ("dissolve") for polygon coverages.

The union of a group of polygons that tile without overlap and share their
border vertices is found from directed edges alone:

1. Every ring is oriented (shells counter-clockwise, holes clockwise) and cut
   into directed edges, so the interior always lies on the left.
2. Edges are grouped by (group key, undirected segment).  A segment kept in
   one direction only is on the boundary of the union; a segment seen in both
   directions is a shared border and vanishes.  Repeated polygons therefore
   count once without a separate deduplication.  This aggregation is keyed by
   segment, so a group holding a third of all polygons spreads over all tasks,
   and map-side partial aggregation already cancels borders that meet in the
   same input partition.
3. Boundary edges are linked into closed walks (see :mod:`.walks`): area,
   perimeter and bounding box are sums and extremes over edges, parts and
   holes are counts of positive walks of the region and of its complement,
   and rings are the region's walks ordered by rank.

No step collects a group into one task except the final ring and polygon
lists, which are the output geometry itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import chains
from . import walks as W
from .overlay import outlines

GK = "gk"


def oriented_edges(df: DataFrame, by: Sequence[str], geometry: str = "geometry", carry: Sequence[str] = ()) -> DataFrame:
    """Directed edges (gk, a, b) of every non-null geometry, interior on the left.

    ``gk`` is a struct of the ``by`` columns.  Rings are closed when open, and
    shells wound clockwise or holes wound counter-clockwise are reversed.
    Zero-length edges are dropped.
    """
    gk = F.struct(*[F.col(c) for c in by]).alias(GK) if by else F.struct(F.lit(0).alias("all")).alias(GK)
    carry = list(carry)
    polys = df.filter(F.col(geometry).isNotNull()).select(gk, *carry, F.posexplode(geometry).alias("pi", "poly"))
    # Rings are indexed in place: an open ring gets its closing edge through
    # the modular successor index, so no closed copy of the ring is built.
    rings = polys.select(GK, *carry, F.posexplode("poly").alias("ri", "ring")).select(
        GK, *carry, "ri", "ring",
        F.expr("size(ring) - IF(size(ring) > 1 AND ring[0] = ring[size(ring) - 1], 1, 0)").alias("m"),
    ).filter(F.col("m") >= 3)
    area2 = (
        "-aggregate(sequence(0, m - 1), 0D, (acc, i) -> acc + "
        "(ring[(i + 1) % m].x - ring[i].x) * (ring[(i + 1) % m].y + ring[i].y - 2 * ring[0].y))"
    )
    oriented = rings.select(GK, *carry, "ri", "ring", "m", F.expr(area2).alias("a2")).select(
        GK, *carry, "ring", "m",
        (((F.col("ri") == 0) & (F.col("a2") < 0)) | ((F.col("ri") > 0) & (F.col("a2") > 0))).alias("flip"),
    )
    edges = oriented.select(
        GK, *carry,
        F.expr(
            "inline(transform(sequence(0, m - 1), i -> IF(flip, "
            "named_struct('a', ring[(i + 1) % m], 'b', ring[i]), named_struct('a', ring[i], 'b', ring[(i + 1) % m]))))"
        ),
    )
    return edges.filter((F.col("a.x") != F.col("b.x")) | (F.col("a.y") != F.col("b.y")))


def cancel_shared_edges(edges: DataFrame) -> DataFrame:
    """Boundary edges of the union per group: segments present in one direction only."""
    seg = edges.select(
        GK,
        F.least("a", "b").alias("lo"),
        F.greatest("a", "b").alias("hi"),
        (F.col("a") < F.col("b")).alias("fwd"),
    )
    agg = seg.groupBy(GK, "lo", "hi").agg(
        F.bool_or("fwd").alias("f"), F.bool_or(~F.col("fwd")).alias("r")
    )
    kept = agg.filter(F.col("f") != F.col("r"))
    return kept.select(
        GK,
        F.when(F.col("f"), F.col("lo")).otherwise(F.col("hi")).alias("a"),
        F.when(F.col("f"), F.col("hi")).otherwise(F.col("lo")).alias("b"),
    )


def boundary_edges(df: DataFrame, by: Sequence[str], geometry: str = "geometry", dropna: bool = True) -> DataFrame:
    """Directed boundary edges (gk, a, b) of the union of each group."""
    src = df.dropna(subset=list(by)) if (dropna and by) else df
    return cancel_shared_edges(oriented_edges(src, by, geometry))


def edge_measures(edges: DataFrame) -> DataFrame:
    """Area, perimeter and bounding box per group from its boundary edges."""
    dx = F.col("b.x") - F.col("a.x")
    dy = F.col("b.y") - F.col("a.y")
    return edges.groupBy(GK).agg(
        (-F.sum(dx * (F.col("b.y") + F.col("a.y"))) / 2).alias("area"),
        F.sum(F.hypot(dx, dy)).alias("perimeter"),
        F.min("a.x").alias("xmin"), F.min("a.y").alias("ymin"),
        F.max("a.x").alias("xmax"), F.max("a.y").alias("ymax"),
    )


def dissolve(df: DataFrame, by: Sequence[str], *, geometry: str = "geometry", dropna: bool = True,
             with_geometry: bool = True, method: str = "coverage") -> DataFrame:
    """Union of each group's geometries with its measures.

    Returns the ``by`` columns, ``geometry`` (when ``with_geometry``), and
    area, perimeter, parts, holes, xmin, ymin, xmax, ymax.  ``dropna`` drops
    rows with a null key; otherwise null keys form their own group.  A group
    whose geometries are all null gets an empty list, zero measures and a
    null box.  ``method='coverage'`` (default) expects polygons that do not
    overlap and share border vertices; ``method='overlay'`` takes any polygons,
    also ones that overlap, nest, cross themselves or end within another's edge.
    """
    by = list(by)
    src = df.dropna(subset=by) if (dropna and by) else df
    gk = F.struct(*[F.col(c) for c in by]).alias(GK) if by else F.struct(F.lit(0).alias("all")).alias(GK)
    members = src.select(gk, geometry)
    out = members.select(GK).distinct()
    if method == "coverage":
        out = out.join(chains.outlines(members, geometry, with_geometry), GK, "left")
    elif method == "overlay":
        traced = W.trace(cut_lineage(outlines(members, geometry)))
        out = out.join(W.group_measures(W.walk_stats(traced)), GK, "left")
        if with_geometry:
            out = out.join(W.group_geometry(traced), GK, "left")
    else:
        raise ValueError("method must be 'coverage' or 'overlay'")
    cols = [F.col(f"{GK}.{c}").alias(c) for c in by]
    if with_geometry:
        cols.append(F.coalesce(F.col("geometry"), F.array().cast("array<array<array<struct<x:double,y:double>>>>")).alias("geometry"))
    cols += [
        F.coalesce("area", F.lit(0.0)).alias("area"),
        F.coalesce("perimeter", F.lit(0.0)).alias("perimeter"),
        F.coalesce("parts", F.lit(0).cast("bigint")).alias("parts"),
        F.coalesce("holes", F.lit(0).cast("bigint")).alias("holes"),
        "xmin", "ymin", "xmax", "ymax",
    ]
    return out.select(*cols)

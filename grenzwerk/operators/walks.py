"""Linking boundary edges into closed walks with distributed pointer jumping.

Input: directed boundary edges (gk, a, b) of a union, interior on the left.
Two walk systems are traced together, tagged by ``p``:

* ``p = 0`` follows the edges as given.  At a vertex where several boundary
  pieces meet, an arriving edge continues with the first departing edge
  clockwise from it, i.e. the one bounding the same interior sector.  Parts
  that touch only at a point therefore stay apart, and every interior
  component has exactly one positive (counter-clockwise) walk.
* ``p = 1`` follows the reversed edges with the same rule, which traces the
  complement: every bounded component of the complement (a hole) has exactly
  one positive walk, and holes touching at a point stay apart.

Each walk is labelled by its least edge through pointer doubling: after round
k every edge knows the least edge among its next 2^k edges and the distance
to it, so ceil(log2(longest walk)) self-joins label all walks and rank every
edge inside its walk.  Each round is checkpointed, which keeps plans small and
bounds recomputation after a lost executor to one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

GK = "gk"


def _numbered(edges: DataFrame) -> DataFrame:
    """Edges with a compact unique id, written once so every later step sees the same ids."""
    return cut_lineage(edges.withColumn("id", F.monotonically_increasing_id()))


def _systems(edges: DataFrame) -> DataFrame:
    """(gk, p, id, a, b) for both walk systems.

    The complement system (p = 1, reversed edges, negative ids) differs from
    the region system only at vertices where several boundary pieces meet, so
    it is traced only for groups that have such a vertex; elsewhere holes are
    the region's negative walks.
    """
    pinch = edges.groupBy(GK, "a").count().filter(F.col("count") > 1).select(GK).distinct()
    along = [c for c in ("dx", "dy") if c in edges.columns]
    region = edges.select(GK, F.lit(0).alias("p"), "id", "a", "b", *along)
    comp = edges.join(pinch, GK, "left_semi").select(
        GK, F.lit(1).alias("p"), (-F.col("id") - 1).alias("id"), F.col("b").alias("a"), F.col("a").alias("b"),
        *[(-F.col(c)).alias(c) for c in along],
    )
    return region.unionByName(comp)


def _successors(both: DataFrame) -> DataFrame:
    """(id, nxt): the edge that follows each edge in its walk system.

    At a vertex, an arriving edge continues with the first departing edge
    clockwise from it; the window is per vertex, so it is small and spread
    over all tasks.  Columns dx and dy, where given, are the exact direction of
    edges whose vertices may be rounded.
    """
    dx, dy = (F.col(c) if c in both.columns else F.col(f"b.{c[1]}") - F.col(f"a.{c[1]}") for c in ("dx", "dy"))
    arrivals = both.select(
        GK, "p", F.col("b").alias("v"),
        F.atan2(-dy, -dx).alias("ang"),
        F.lit(0).alias("kind"), "id", F.col("a").alias("start"),
    )
    departures = both.select(
        GK, "p", F.col("a").alias("v"),
        F.atan2(dy, dx).alias("ang"),
        F.lit(1).alias("kind"), "id", F.col("a").alias("start"),
    )
    ev = arrivals.unionByName(departures)
    w = Window.partitionBy(GK, "p", "v").orderBy(F.desc("ang"), F.desc("kind"))
    dep = F.when(F.col("kind") == 1, F.col("id"))
    after = F.first(dep, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    wrap = F.first(dep, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ev.select("kind", "id", "start", F.coalesce(after, wrap).alias("nxt")).filter(F.col("kind") == 0).drop("kind")


def _double(t: DataFrame, step: int) -> DataFrame:
    """One pointer-doubling step on (id, nxt, m, off)."""
    b = t.select(F.col("id").alias("b_id"), F.col("nxt").alias("b_nxt"), F.col("m").alias("b_m"),
                 F.col("off").alias("b_off"))
    j = t.join(b, t["nxt"] == b["b_id"])
    keep = [c for c in ("prev_m",) if c in t.columns]
    return j.select(
        "id", F.col("b_nxt").alias("nxt"), F.least("m", "b_m").alias("m"),
        F.when(F.col("b_m") < F.col("m"), F.lit(step) + F.col("b_off")).otherwise(F.col("off")).alias("off"),
        *keep,
    )


def trace(edges: DataFrame, doublings_per_checkpoint: int = 2, local_linking: bool = True) -> DataFrame:
    """Label walks: (gk, p, id, a, b, m, off, len, rank), written once.

    ``m`` is the walk's least (start x, start y, edge id), ``rank`` numbers
    the edges of a walk from 0 at ``m``.  With ``local_linking`` edges are
    first linked into fragments inside spatial tiles (see :mod:`.fragments`)
    and doubling runs over fragments; otherwise over edges, with
    ``doublings_per_checkpoint`` doublings between lineage cuts.
    """
    both = _systems(_numbered(edges))
    succ = cut_lineage(_successors(both))
    if local_linking:
        from .fragments import fragment_labels

        ext = succ.agg(F.count(F.lit(1)).alias("n"), F.min("start.x").alias("x0"), F.max("start.x").alias("x1"),
                       F.min("start.y").alias("y0"), F.max("start.y").alias("y1")).first()
        n = ext["n"] or 1
        extent = max((ext["x1"] or 0) - (ext["x0"] or 0), (ext["y1"] or 0) - (ext["y0"] or 0), 1e-9)
        tiles = max(1.0, n / 2000.0)
        tile = max(extent / math.sqrt(tiles), 1e-9)
        parts = max(succ.sparkSession.sparkContext.defaultParallelism, int(n // 50000) + 1)
        labels = fragment_labels(succ, tile, parts)
        labelled = both.join(labels, "id")
        sizes = labelled.groupBy("m").agg(F.count(F.lit(1)).alias("len"))
        out = labelled.join(sizes, "m").withColumn("off", F.pmod("raw_off", "len"))
        out = out.withColumn("rank", (F.col("len") - F.col("off")) % F.col("len"))
        return cut_lineage(out.select(GK, "p", "id", "a", "b", "m", "off", "len", "rank"))
    bound = both.groupBy(GK, "p").count().agg(F.max("count")).first()[0] or 1
    rounds = max(0, math.ceil(math.log2(bound)))
    # The label is the walk's least (start vertex, id): rings then start at
    # their smallest vertex whatever the partitioning that numbered the edges.
    label = F.struct(F.col("start.x").alias("x"), F.col("start.y").alias("y"), F.col("id").alias("id"))
    t = cut_lineage(succ.select("id", "nxt", label.alias("m"), F.lit(0).cast("bigint").alias("off")))
    # After a doubling that changes no label every window already covers its
    # walk (while a walk is longer than the window, the edge 2^k before its
    # least edge still gains it), so the loop stops early.
    k = 0
    while k < rounds:
        steps = min(doublings_per_checkpoint, rounds - k)
        for i in range(steps):
            if i == steps - 1:
                t = t.withColumn("prev_m", F.col("m"))
            t = _double(t, 1 << k)
            k += 1
        t = cut_lineage(t)
        if k < rounds and t.filter(F.col("m") != F.col("prev_m")).limit(1).count() == 0:
            break
    labelled = both.join(t.select("id", "m", "off"), "id")
    sizes = labelled.groupBy("m").agg(F.count(F.lit(1)).alias("len"))
    out = labelled.join(sizes, "m").withColumn("rank", (F.col("len") - F.col("off")) % F.col("len"))
    return cut_lineage(out.select(GK, "p", "id", "a", "b", "m", "off", "len", "rank"))


def walk_stats(traced: DataFrame) -> DataFrame:
    """Per walk: signed area, length, edge count, bounding box and its first edge."""
    dx = F.col("b.x") - F.col("a.x")
    dy = F.col("b.y") - F.col("a.y")
    return traced.groupBy(GK, "p", "m").agg(
        (-F.sum(dx * (F.col("b.y") + F.col("a.y"))) / 2).alias("area"),
        F.sum(F.hypot(dx, dy)).alias("length"),
        F.count(F.lit(1)).alias("edges"),
        F.min("a.x").alias("xmin"), F.min("a.y").alias("ymin"),
        F.max("a.x").alias("xmax"), F.max("a.y").alias("ymax"),
        F.min_by(F.struct("a", "b"), "rank").alias("first_edge"),
    )


def group_measures(stats: DataFrame) -> DataFrame:
    """Per group: area, perimeter, parts, holes and bounding box of the union.

    Holes are the positive complement walks where the complement was traced,
    otherwise the negative region walks.
    """
    region = F.col("p") == 0
    m = stats.groupBy(GK).agg(
        F.sum(F.when(region, F.col("area"))).alias("area"),
        F.sum(F.when(region, F.col("length"))).alias("perimeter"),
        F.count(F.when(region & (F.col("area") > 0), 1)).alias("parts"),
        F.count(F.when(~region & (F.col("area") > 0), 1)).alias("c_holes"),
        F.count(F.when(region & (F.col("area") < 0), 1)).alias("r_holes"),
        F.max((~region).cast("int")).alias("traced_complement"),
        F.min(F.when(region, F.col("xmin"))).alias("xmin"),
        F.min(F.when(region, F.col("ymin"))).alias("ymin"),
        F.max(F.when(region, F.col("xmax"))).alias("xmax"),
        F.max(F.when(region, F.col("ymax"))).alias("ymax"),
    )
    holes = F.when(F.col("traced_complement") == 1, F.col("c_holes")).otherwise(F.col("r_holes"))
    return m.select(GK, "area", "perimeter", "parts", holes.alias("holes"), "xmin", "ymin", "xmax", "ymax")


def split_at_touching_points(walks: DataFrame) -> DataFrame:
    """Walks of one system cut into rings that visit no vertex twice; each has a label ``m`` of its own.

    A hole that touches its shell or another hole at a point shares their walk.
    Two visits in a row to a vertex enclose a loop.  As walks never cross
    themselves, loops nest like brackets: an edge belongs to the loop that was
    opened last at its depth.
    """
    touched = walks.groupBy("m", "a").count().filter(F.col("count") > 1).select("m").distinct()
    visits = Window.partitionBy("m", "a").orderBy("rank")
    walk = Window.partitionBy("m").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = Window.partitionBy("m", "depth").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ring = Window.partitionBy("m", "depth", "opened").orderBy("rank")
    opens = F.lead("rank").over(visits).isNotNull()
    closes = F.lag("rank").over(visits).isNotNull()
    cut = (
        walks.join(touched, "m", "left_semi")
        .withColumn("opens", opens).withColumn("closes", closes)
        .withColumn("depth", F.sum(F.col("opens").cast("int") - F.col("closes").cast("int")).over(walk))
        .withColumn("opened", F.when(F.col("depth") > 0, F.last(F.when(F.col("opens"), F.col("rank")), ignorenulls=True).over(level)))
        .withColumn("m", F.first(F.struct(F.col("a.x").alias("x"), F.col("a.y").alias("y"), "id")).over(ring))
    )
    return walks.join(touched, "m", "left_anti").select(*walks.columns).unionByName(cut.select(*walks.columns))


def walk_rings(traced: DataFrame, p: int) -> DataFrame:
    """(gk, m, ring): each walk of system ``p`` as a closed vertex list from its least edge."""
    pts = traced.filter(F.col("p") == p).groupBy(GK, "m").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.struct("a.x", "a.y").alias("pt")))).alias("seq")
    )
    ring = F.transform("seq", lambda s: s["pt"])
    return pts.select(GK, "m", F.concat(ring, F.slice(ring, 1, 1)).alias("ring"))


def assign_inner(traced: DataFrame, stats: DataFrame, p: int) -> DataFrame:
    """(gk, inner, outer): each negative walk of system ``p`` with the smallest
    positive walk of the same group that contains it (by ray crossing parity).

    The test point is the midpoint of the inner walk's least edge.  Positive
    walk edges are replicated into horizontal bands and joined to test points
    on (group, band), so only edges at the point's height are compared.
    """
    s = stats.filter(F.col("p") == p)
    inner = s.filter(F.col("area") < 0).select(
        GK, F.col("m").alias("inner"),
        ((F.col("first_edge.a.x") + F.col("first_edge.b.x")) / 2).alias("px"),
        ((F.col("first_edge.a.y") + F.col("first_edge.b.y")) / 2).alias("py"),
    )
    outer = s.filter(F.col("area") > 0).select(GK, F.col("m").alias("outer"), F.col("area").alias("outer_area"))
    oedges = traced.filter(F.col("p") == p).join(outer.withColumnRenamed("outer", "m"), [GK, "m"]).select(
        GK, F.col("m").alias("outer"), "outer_area", "a", "b"
    )
    height = oedges.agg(F.avg(F.abs(F.col("b.y") - F.col("a.y")))).first()[0] or 1.0
    band_h = max(height * 8.0, 1e-9)
    ylo = F.least("a.y", "b.y")
    yhi = F.greatest("a.y", "b.y")
    banded = oedges.select(
        "*", F.explode(F.sequence(F.floor(ylo / band_h), F.floor(yhi / band_h))).alias("band")
    )
    pts = inner.withColumn("band", F.floor(F.col("py") / band_h))
    j = pts.join(banded, [GK, "band"]).where(
        ((F.col("a.y") > F.col("py")) != (F.col("b.y") > F.col("py")))
        & (F.col("a.x") + (F.col("py") - F.col("a.y")) * (F.col("b.x") - F.col("a.x")) / (F.col("b.y") - F.col("a.y"))
           > F.col("px"))
    )
    crossings = j.groupBy(GK, "inner", "outer", "outer_area").count().filter(F.col("count") % 2 == 1)
    return crossings.groupBy(GK, "inner").agg(F.min_by("outer", "outer_area").alias("outer"))


def group_geometry(traced: DataFrame) -> DataFrame:
    """(gk, geometry): polygons of shell then holes, shells counter-clockwise."""
    traced = cut_lineage(split_at_touching_points(traced.filter(F.col("p") == 0)))
    stats = walk_stats(traced)
    rings = walk_rings(traced, 0)
    s0 = stats.select(GK, "m", "area")
    shells = rings.join(s0.filter(F.col("area") > 0), [GK, "m"]).select(GK, F.col("m").alias("outer"), F.col("ring").alias("shell"))
    owner = assign_inner(traced, stats, 0)
    hole_rings = rings.join(owner.withColumnRenamed("inner", "m"), [GK, "m"]).groupBy(GK, "outer").agg(
        F.array_sort(F.collect_list("ring")).alias("holes")
    )
    polys = shells.join(hole_rings, [GK, "outer"], "left").select(
        GK, F.concat(F.array("shell"), F.coalesce("holes", F.array().cast("array<array<struct<x:double,y:double>>>"))).alias("poly")
    )
    return polys.groupBy(GK).agg(F.array_sort(F.collect_list("poly")).alias("geometry"))


def _complement_system(traced: DataFrame, stats: DataFrame):
    """Complement walks (p = 1) for every group: traced ones where present,
    otherwise the region walks reversed (same edges, negated area)."""
    traced_groups = stats.filter(F.col("p") == 1).select(GK).distinct()
    s = stats.filter(F.col("p") == 1).unionByName(
        stats.filter(F.col("p") == 0).join(traced_groups, GK, "left_anti")
        .withColumn("area", -F.col("area")).withColumn("p", F.lit(1))
    )
    t = traced.filter(F.col("p") == 1).unionByName(
        traced.filter(F.col("p") == 0).join(traced_groups, GK, "left_anti").withColumn("p", F.lit(1))
    )
    return t, s


def complement_components(traced: DataFrame, stats: DataFrame) -> DataFrame:
    """Bounded components of the complement per group: (gk, m, area, perimeter, bbox).

    A component is a positive walk of the complement system minus the islands
    (negative complement walks) it contains.
    """
    t1, s1 = _complement_system(traced, stats)
    owner = assign_inner(t1, s1, 1)
    islands = owner.join(
        s1.select(GK, F.col("m").alias("inner"), F.col("area").alias("i_area"), F.col("length").alias("i_len")),
        [GK, "inner"],
    ).groupBy(GK, "outer").agg(F.sum("i_area").alias("i_area"), F.sum("i_len").alias("i_len"))
    outer = s1.filter(F.col("area") > 0).withColumnRenamed("m", "outer")
    return outer.join(islands, [GK, "outer"], "left").select(
        GK, F.col("outer").alias("m"),
        (F.col("area") + F.coalesce("i_area", F.lit(0.0))).alias("area"),
        (F.col("length") + F.coalesce("i_len", F.lit(0.0))).alias("perimeter"),
        "xmin", "ymin", "xmax", "ymax",
    )

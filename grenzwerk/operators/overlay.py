"""Overlay of polygons that may overlap, nest, cross or touch anywhere.

Every polygon is dealt to the squares of a grid that its border or its interior
meets, as the edges there and one bit per ring for the square's corner (see
:mod:`.plane`).  A square then knows all that covers it, so each task can cut
its edges where they meet, and tell exactly what lies on either side of every
piece.  Squares with many more edges than others are divided further, so a city
full of small polygons is spread over many tasks however far other polygons lie.

Coordinates become whole numbers first: hundredths where all coordinates have
two decimals or fewer, otherwise 1e-11, which tells apart all doubles above
65,536.  A vertex where edges cross is rounded once, at the end.
"""

from __future__ import annotations

import math
import pickle
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from . import plane

GK = "gk"
#: Edges that a square should have, and how many more it may have before it is divided.
EDGES, CROWDED = 4000, 4
#: Points that one task looks up in a square.
POINTS = 20_000
#: Whole numbers in a metre for coordinates with up to two decimals, and for others.
CENTS, FINE = 100, 10**11
POINT = "struct<x:double,y:double,k:bigint>"


def _in_cents(*values: Column) -> Column:
    """Whether all values have two decimals or fewer."""
    return reduce(and_, (F.round(v * 100) / 100 == v for v in values))


def _measure(df: DataFrame, geometry: str, least: int = CENTS) -> tuple[int, int]:
    """(units in a metre, size of squares in half units) that suit the polygons.

    Polygons count one by one, since parts of one geometry may lie far apart.
    """
    rings = F.filter("polygon", lambda ring: ring.isNotNull())
    points = F.filter(F.flatten(rings), lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    stats = df.select(F.explode(geometry).alias("polygon")).select(points.alias("p")).filter(F.size("p") > 0).agg(
        F.min(F.forall("p", lambda p: _in_cents(p["x"], p["y"])).cast("int")).alias("cents"), F.avg(F.size("p")).alias("n"),
        F.avg(F.greatest(*[F.array_max(F.col(f"p.{c}")) - F.array_min(F.col(f"p.{c}")) for c in "xy"])).alias("extent"),
    ).first()
    units = FINE if stats["cents"] == 0 else least
    extent = 2 * units * (stats["extent"] or 0) * math.sqrt(EDGES / max(4, stats["n"] or 4))
    return units, 1 << max(2, math.ceil(math.log2(extent or 4)))


def _whole(value: float, units: int) -> int:
    return 2 * round(value * units)


def _rows(columns, taken: list[int], cells: list[tuple]):
    """A batch of dealt polygons: the columns that they carry, then size, i, j, n and held."""
    import pyarrow as pa

    names = [f.name for f in columns.schema]
    size, i, j, n, held = zip(*cells)
    arrays = [columns.column(k).take(pa.array(taken)) for k in range(len(names))]
    return pa.RecordBatch.from_arrays([*arrays, *(pa.array(c, pa.int64()) for c in (size, i, j, n)), pa.array(held, pa.binary())], [*names, "size", "i", "j", "n", "held"])


def _cell(square: plane.Square, rings: int) -> tuple:
    x, y, size, corner, edges = square
    return size, (x - 1) // size, (y - 1) // size, len(edges), pickle.dumps((corner, edges, rings))


def squares(df: DataFrame, geometry: str = "geometry", least: int = CENTS) -> tuple[DataFrame, int]:
    """(rows, units): a row for each polygon and square, with all other columns of ``df``.

    Null geometries, polygons, rings and corners are skipped.  A ring encloses the
    points that it winds around an odd number of times, so its direction does
    not matter, and one that has collapsed to a line encloses nothing.  There are
    at least ``least`` units in a metre.
    """
    ship_package(df.sparkSession)
    src = df.filter(F.col(geometry).isNotNull())
    units, size = _measure(src, geometry, least)
    carried = [c for c in df.columns if c != geometry]

    def deal(batches):
        for batch in batches:
            taken, cells = [], []
            for row, polygons in enumerate(batch.column(len(carried)).to_pylist()):
                for polygon in polygons:
                    rings = [[(_whole(p["x"], units), _whole(p["y"], units)) for p in ring or [] if p and p["x"] is not None and p["y"] is not None] for ring in polygon or []]
                    edges = plane.ring_edges(rings)
                    if not edges:
                        continue
                    x0, x1 = min(e[0] for e in edges), max(e[2] for e in edges)
                    y0, y1 = min(min(e[1], e[3]) for e in edges), max(max(e[1], e[3]) for e in edges)
                    left, base, top = (x0 - 1) // size * size + 1, (y0 - 1) // size * size + 1, size
                    while max(x1 - left, y1 - base) > top:
                        top *= 2
                    open_ = [(left, base, top, 0, [(*e, m) for e, m in edges.items()])]
                    while open_:
                        one = open_.pop()
                        if one[2] > size:
                            open_ += plane.quarters(one)
                        else:
                            taken.append(row)
                            cells.append(_cell(one, len(rings)))
                if len(taken) >= 5000:
                    yield _rows(batch.select(carried), taken, cells)
                    taken, cells = [], []
            if taken:
                yield _rows(batch.select(carried), taken, cells)

    def divide(batches):
        for batch in batches:
            taken, cells = [], []
            for row, (size, i, j, held) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("size", "i", "j", "held")))):
                corner, edges, rings = pickle.loads(held)
                for part in plane.quarters((i * size + 1, j * size + 1, size, corner, edges)):
                    taken.append(row)
                    cells.append(_cell(part, rings))
            if taken:
                yield _rows(batch.select(carried), taken, cells)

    kinds = {f.name: f.dataType.simpleString() for f in df.schema}
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in carried] + ["size long, i long, j long, n long, held binary"])
    done, rest = None, cut_lineage(src.select(*carried, geometry).mapInArrow(deal, schema))
    while True:
        crowded = rest.groupBy("size", "i", "j").agg(F.sum("n").alias("edges")).filter((F.col("edges") > CROWDED * EDGES) & (F.col("size") > 16))
        crowded = cut_lineage(crowded.drop("edges"))
        if crowded.isEmpty():
            return (rest if done is None else done.unionByName(rest)), units
        calm = rest.join(crowded, ["size", "i", "j"], "left_anti").select(*rest.columns)
        done = calm if done is None else done.unionByName(calm)
        rest = cut_lineage(rest.join(crowded, ["size", "i", "j"], "left_semi").select(*rest.columns).mapInArrow(divide, schema))


class Cover:
    """One square with all polygons dealt to it, and what covers a place by its mask."""

    def __init__(self, size: int, i: int, j: int, held: list[bytes], labels: list):
        corner, shift, edges = 0, 0, {}
        self.polygons: dict[int, tuple] = {}
        for packed, label in zip(held, labels):
            inner, own, rings = pickle.loads(packed)
            corner |= inner << shift
            for *e, mask in own:
                edges[tuple(e)] = edges.get(tuple(e), 0) | mask << shift
            self.polygons[1 << shift] = (((1 << rings) - 2) << shift, label)
            shift += rings
        self.shells = sum(self.polygons)
        self.square = (i * size + 1, j * size + 1, size, corner, [(*e, m) for e, m in edges.items()])
        self.known: dict[int, frozenset] = {}

    def __call__(self, mask: int) -> frozenset:
        """Labels of the polygons whose shell goes around the place, and none of whose holes does."""
        found = self.known.get(mask)
        if found is None:
            labels, shells = set(), mask & self.shells
            while shells:
                low = shells & -shells
                holes, label = self.polygons[low]
                if not mask & holes:
                    labels.add(label)
                shells ^= low
            found = self.known[mask] = frozenset(labels)
        return found

    def beside(self, inside: int, on: int) -> frozenset:
        """Labels of the polygons on whose border a place lies, by the masks of rings around it and of rings through it."""
        return frozenset(
            label for shell, (holes, label) in self.polygons.items()
            if on & (shell | holes) and (inside | on) & shell and not inside & holes & ~on
        )


def _vertex(p: tuple, cut: bool, units: int) -> dict:
    """A point as doubles; ``k`` is 0 for input vertices, over 0 for crossings and below 0 for cuts at a border."""
    x, y, d = p
    k = 0 if d == 1 and not cut else hash(p) & (1 << 62) - 1 | 1
    return {"x": x / (2 * units * d), "y": y / (2 * units * d), "k": -k if cut else k}


def _outline(cover: Cover, units: int) -> list[tuple]:
    """(a, b, dx, dy, line) of the union's border in a square, interior on the left; ``line`` names the input edge."""
    kept = []
    for leaf in plane.leaves(cover.square):
        touched = 0
        for e in leaf[4]:
            touched |= e[4]
        still = leaf[3] & cover.shells & ~touched
        while still:
            low = still & -still
            if not cover.polygons[low][0] & (touched | leaf[3]):
                break
            still ^= low
        if still:
            continue
        for a, b, e, right, left, (cut_a, cut_b) in plane.pieces(leaf):
            inside = bool(cover(left))
            if inside != bool(cover(right)):
                kept.append((a, b, e[:4], cut_a, cut_b) if inside else (b, a, (*e[2:4], *e[:2]), cut_b, cut_a))
    # Pieces that only a border within the square has parted are joined again.
    after = {p[0]: p for p in kept if p[3]}
    reached = {p[1] for p in kept if p[4]}
    out = []
    for a, b, e, cut_a, cut_b in kept:
        if cut_a and a in reached:
            continue
        while cut_b and b in after:
            _, b, _, _, cut_b = after[b]
        out.append((_vertex(a, cut_a, units), _vertex(b, cut_b, units), float(e[2] - e[0]), float(e[3] - e[1]), hash(e)))
    return out


def outlines(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """(gk, a, b, dx, dy): directed border edges of the union of each group ``gk``'s polygons.

    dx and dy give the direction of the input edge that a piece is part of.
    """
    dealt, units = squares(df.select(GK, geometry), geometry)

    def trace(table):
        import pyarrow as pa

        size, i, j = (table.column(c)[0].as_py() for c in ("size", "i", "j"))
        groups: dict[str, list[int]] = {}
        for row, key in enumerate(table.column(GK).to_pylist()):
            groups.setdefault(repr(key), []).append(row)
        held, taken, found = table.column("held").to_pylist(), [], []
        for rows in groups.values():
            border = _outline(Cover(size, i, j, [held[r] for r in rows], [0] * len(rows)), units)
            taken += [rows[0]] * len(border)
            found += border
        point = pa.struct([("x", pa.float64()), ("y", pa.float64()), ("k", pa.int64())])
        columns = [list(c) for c in zip(*found)] or [[]] * 5
        key = table.column(GK).combine_chunks().take(pa.array(taken, pa.int64()))
        return pa.Table.from_arrays([key, *(pa.array(c, t) for c, t in zip(columns, (point, point, pa.float64(), pa.float64(), pa.int64())))], [GK, "a", "b", "dx", "dy", "line"])

    kind = df.schema[GK].dataType.simpleString()
    found = cut_lineage(dealt.groupBy("size", "i", "j").applyInArrow(trace, f"{GK} {kind}, a {POINT}, b {POINT}, dx double, dy double, line long"))
    parted = (F.col("a.k") < 0) | (F.col("b.k") < 0)
    # The pieces of one edge follow each other, so its first start belongs to its first end, and so on.
    ends = [F.sort_array(F.collect_list(F.when(F.col(f"{v}.k") >= 0, F.col(v)))).alias(v) for v in "ab"]
    joined = found.filter(parted).groupBy(GK, "line", "dx", "dy").agg(*ends).select(GK, F.inline(F.arrays_zip("a", "b")), "dx", "dy")
    return found.filter(~parted).drop("line").unionByName(joined)


def shared_ground(df: DataFrame, label: str, geometry: str = "geometry") -> DataFrame:
    """(labels, area): the ground that exactly these labels' polygons cover together, for every set that covers some.

    ``label`` is a column of strings; ``labels`` is sorted.  A label with several
    polygons covers their union.  Whether ground exists is exact, however small it is.
    """
    dealt, units = squares(df.select(F.col(label).alias("label"), geometry), geometry)

    def weigh(table):
        import pyarrow as pa

        size, i, j = (table.column(c)[0].as_py() for c in ("size", "i", "j"))
        cover = Cover(size, i, j, table.column("held").to_pylist(), table.column("label").to_pylist())
        area: dict[frozenset, float] = {}
        for leaf in plane.leaves(cover.square):
            own: dict[frozenset, list] = {}
            for a, b, e, right, left, _ in plane.pieces(leaf, lid=True):
                exact = a[2] == b[2] == 1
                if exact:
                    strip = (a[1] + b[1] - 2 * leaf[1]) * (b[0] - a[0])
                else:
                    strip = ((a[1] - leaf[1] * a[2]) / a[2] + (b[1] - leaf[1] * b[2]) / b[2]) * ((b[0] * a[2] - a[0] * b[2]) / (a[2] * b[2]))
                # What lies right of a piece is below it; the square's lid has nothing above.
                own.setdefault(cover(right), [0, 0.0])[not exact] += strip
                if e[4]:
                    own.setdefault(cover(left), [0, 0.0])[not exact] -= strip
            for labels, (whole, part) in own.items():
                area[labels] = area.get(labels, 0.0) + max(whole + part, 0.0)
        area.pop(frozenset(), None)
        # Rounding may lose ground that is there, but must not make it vanish.
        sizes = [max(v / 2 / (2 * units) ** 2, 5e-324) for v in area.values()]
        return pa.table({"labels": pa.array([sorted(k, key=str.encode) for k in area], pa.list_(pa.string())), "area": pa.array(sizes, pa.float64())})

    return dealt.groupBy("size", "i", "j").applyInArrow(weigh, "labels array<string>, area double").groupBy("labels").agg(F.sum("area").alias("area"))


def raster(df: DataFrame, label: str, cell: int, geometry: str = "geometry") -> DataFrame:
    """(col, row, label) for each cell of a raster whose centre polygons contain, borders included.

    Cells are squares of ``cell`` whole metres, an even number; the one at (0, 0)
    has its lower left corner at the origin.  Of several labels the least in byte
    order counts.
    """
    if cell % 2:
        raise ValueError("cells must have centres at whole metres")
    dealt, units = squares(df.select(F.col(label).alias("label"), geometry), geometry)
    step = 2 * units * cell

    def scan(table):
        import pyarrow as pa

        size, i, j = (table.column(c)[0].as_py() for c in ("size", "i", "j"))
        cover = Cover(size, i, j, table.column("held").to_pylist(), table.column("label").to_pylist())
        cols, rows, labels = [], [], []
        for leaf in plane.leaves(cover.square):
            x0, y0, extent = leaf[:3]
            # Centres are at odd multiples of half a step, and never on a square's border.
            across, up = (range(-((step // 2 - a) // step), (a + extent - step // 2) // step + 1) for a in (x0, y0))
            for col in across:
                for row in up:
                    inside, on = plane.place_mask(leaf, col * step + step // 2, row * step + step // 2)
                    found = cover(inside) | cover.beside(inside, on) if on else cover(inside)
                    if found:
                        cols.append(col)
                        rows.append(row)
                        labels.append(min(found, key=str.encode))
        return pa.table({"col": pa.array(cols, pa.int64()), "row": pa.array(rows, pa.int64()), "label": pa.array(labels, pa.string())})

    return dealt.groupBy("size", "i", "j").applyInArrow(scan, "col long, row long, label string")


def locate(points: DataFrame, shapes: DataFrame, label: str, geometry: str = "geometry") -> DataFrame:
    """(x, y, label) for every different point of ``points``: the polygons that hold it, borders included.

    Of several labels the least in byte order counts; it is null where there is
    no polygon.  Points without x or y are left out.  A square that many points
    lie in is looked up by several tasks.
    """
    points = cut_lineage(points.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).select("x", "y").distinct())
    coarse = points.agg(F.min(_in_cents(F.col("x"), F.col("y")).cast("int"))).first()[0]
    dealt, units = squares(shapes.select(F.col(label).alias("label"), geometry), geometry, FINE if coarse == 0 else CENTS)
    square = ["size", "i", "j"]
    # Sizes are powers of two, so there are few.  A point lies in one square that is there, of any size.
    sizes = [r["size"] for r in dealt.select("size").distinct().collect()]
    whole = points.select("x", "y", *((2 * F.round(F.col(c) * units).cast("long")).alias(f"whole_{c}") for c in "xy"))
    around = [
        F.struct(F.lit(s).cast("long").alias("size"), *(F.shiftright(F.col(f"whole_{c}") - 1, s.bit_length() - 1).alias(n) for c, n in zip("xy", "ij")))
        for s in sizes
    ]
    if not around:
        return points.withColumn("label", F.lit(None).cast("string"))
    placed = whole.select("*", F.explode(F.array(*around)).alias("square")).select("x", "y", "whole_x", "whole_y", "square.*")
    shares = placed.groupBy(*square).agg(F.ceil(F.count("*") / POINTS).alias("shares")).join(dealt.select(*square).distinct(), square, "left_semi")
    shares = cut_lineage(shares)
    keys = [*square, "share"]
    held = dealt.join(shares, square).select(*square, "held", "label", F.explode(F.expr("sequence(0L, shares - 1)")).alias("share"))
    asked = placed.join(shares, square).select("x", "y", "whole_x", "whole_y", *square, F.expr("pmod(xxhash64(x, y), shares)").alias("share"))
    # Both sides come from the same table of shares; new names keep their keys apart.
    asked = asked.withColumnsRenamed({k: f"at_{k}" for k in keys})

    def find(polygons, asked):
        import numpy as np
        import pyarrow as pa

        taken, labels = [], []
        if polygons.num_rows and asked.num_rows:
            cover = Cover(*(polygons.column(c)[0].as_py() for c in square), polygons.column("held").to_pylist(), polygons.column("label").to_pylist())
            xs, ys = (asked.column(c).to_numpy() for c in ("whole_x", "whole_y"))
            for leaf in plane.leaves(cover.square):
                x0, y0, extent = leaf[:3]
                for at in np.flatnonzero((xs >= x0) & (xs < x0 + extent) & (ys >= y0) & (ys < y0 + extent)).tolist():
                    inside, on = plane.place_mask(leaf, int(xs[at]), int(ys[at]))
                    found = cover(inside) | cover.beside(inside, on) if on else cover(inside)
                    if found:
                        taken.append(at)
                        labels.append(min(found, key=str.encode))
        at = pa.array(taken, pa.int64())
        return pa.table({"x": asked.column("x").take(at), "y": asked.column("y").take(at), "label": pa.array(labels, pa.string())})

    found = held.groupBy(*keys).cogroup(asked.groupBy(*(f"at_{k}" for k in keys))).applyInArrow(find, "x double, y double, label string")
    return points.join(found, ["x", "y"], "left")

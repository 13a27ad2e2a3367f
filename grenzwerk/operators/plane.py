"""Exact geometry of the edges within one square, for use inside Spark tasks.

Coordinates are whole numbers: vertices lie on even ones and corners of squares
on odd ones, so that no vertex and no level edge is on a square's border.  A
*mask* has a bit for every ring.  An edge's mask tells whose border it is on, a
place's mask which rings wind around it an odd number of times.  Crossing an
edge toggles the bits of its mask, whichever way the rings run.

Points are (x, y, d) in lowest terms, standing for x / d and y / d.  Every
comparison is one of whole numbers, so nothing depends on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key
from math import gcd

#: Edges up to which a square is not divided further.
FEW = 40

#: x0, y0, size, the mask at the lower left corner, and edges (ax, ay, bx, by, mask) with (ax, ay) < (bx, by).
Square = tuple[int, int, int, int, list]


def ring_edges(rings: list[list[tuple[int, int]]]) -> dict[tuple, int]:
    """Edges of rings with their masks; what a ring runs along twice encloses nothing and cancels."""
    edges: dict[tuple, int] = {}
    for bit, ring in enumerate(rings):
        for a, b in zip(ring, ring[1:] + ring[:1]):
            if a != b:
                key = (*a, *b) if a < b else (*b, *a)
                edges[key] = edges.get(key, 0) ^ (1 << bit)
    return {k: m for k, m in edges.items() if m}


def _side(edge: tuple, x: int, y: int, d: int = 1) -> int:
    """Over 0 where the point (x / d, y / d) lies below the edge's line, or right of one that rises straight up."""
    ax, ay, bx, by = edge[:4]
    return (ay * d - y) * (bx - ax) + (x - ax * d) * (by - ay)


def _passes(edge: tuple, x: int, low: int, high: int) -> bool:
    """Whether the edge lies between heights ``low`` and ``high`` just right of ``x``."""
    if not edge[0] < x < edge[2]:
        return False
    rises = edge[3] > edge[1]
    a, b = _side(edge, x, low), _side(edge, x, high)
    return (a > 0 or (a == 0 and rises)) and not (b > 0 or (b == 0 and rises))


def _crosses_base(edge: tuple, y0: int, x: int, d: int = 1) -> bool:
    """Whether the edge crosses height ``y0`` at ``x / d`` or left of it."""
    if (edge[1] < y0) == (edge[3] < y0):
        return False
    s = _side(edge, x, y0 * d, d)
    return s == 0 or (s > 0) == (edge[3] > edge[1])


def quarters(square: Square) -> Iterator[Square]:
    """The four quarters of a square that hold an edge or lie within a ring."""
    x0, y0, size, corner, edges = square
    half = size // 2
    xm, ym = x0 + half, y0 + half
    right = up = both = corner
    for e in edges:
        mask = e[4]
        if _crosses_base(e, y0, xm) and not _crosses_base(e, y0, x0):
            right ^= mask
            both ^= mask
        if _passes(e, x0, y0, ym):
            up ^= mask
        if _passes(e, xm, y0, ym):
            both ^= mask
    for x, y, mask in ((x0, y0, corner), (xm, y0, right), (x0, ym, up), (xm, ym, both)):
        held = [e for e in edges if _touches(e, x, y, half)]
        if held or mask:
            yield x, y, half, mask, held


def _touches(e: tuple, x: int, y: int, size: int) -> bool:
    ax, ay, bx, by = e[:4]
    if bx < x or ax > x + size or max(ay, by) < y or min(ay, by) > y + size:
        return False
    if ax == bx or ay == by:
        return True
    if by > ay:
        return _side(e, x, y + size) <= 0 <= _side(e, x + size, y)
    return _side(e, x + size, y + size) <= 0 <= _side(e, x, y)


def leaves(square: Square) -> Iterator[Square]:
    """Parts of a square with few edges, or whose edges all meet in one place."""
    open_ = [square]
    while open_:
        one = open_.pop()
        if len(one[4]) > FEW and one[2] >= 4:
            parts = list(quarters(one))
            if sum(len(p[4]) for p in parts) <= 3 * len(one[4]):
                open_ += parts
                continue
        yield one


def _point(x: int, y: int, d: int) -> tuple[int, int, int]:
    if d < 0:
        x, y, d = -x, -y, -d
    g = gcd(x, y, d)
    return (x, y, d) if g == 1 else (x // g, y // g, d // g)


def _meet(e: tuple, f: tuple) -> tuple[list, list]:
    """Points strictly within ``e``, and strictly within ``f``, where the two edges meet."""
    ax, ay, bx, by = e[:4]
    cx, cy, dx, dy = f[:4]
    ux, uy, vx, vy, wx, wy = bx - ax, by - ay, dx - cx, dy - cy, cx - ax, cy - ay
    d = ux * vy - uy * vx
    if not d:
        if wx * uy - wy * ux:
            return [], []
        lo, hi = e[:2], e[2:4]
        return ([(*p, 1) for p in (f[:2], f[2:4]) if lo < p < hi], [(*p, 1) for p in (lo, hi) if f[:2] < p < f[2:4]])
    t, s = wx * vy - wy * vx, wx * uy - wy * ux
    if d < 0:
        t, s, d = -t, -s, -d
    if not (0 <= t <= d and 0 <= s <= d):
        return [], []
    within_e, within_f = 0 < t < d, 0 < s < d
    if not within_e and not within_f:
        return [], []
    p = (cx, cy, 1) if s == 0 else (dx, dy, 1) if s == d else (ax, ay, 1) if t == 0 else (bx, by, 1) if t == d else _point(ax * d + t * ux, ay * d + t * uy, d)
    return [p] if within_e else [], [p] if within_f else []


def _along(p: tuple, q: tuple) -> int:
    return p[0] * q[2] - q[0] * p[2] or p[1] * q[2] - q[1] * p[2]


def pieces(square: Square, lid: bool = False) -> Iterator[tuple]:
    """(a, b, edge, right, left, ends) for all edges, cut wherever they meet each other or the border.

    ``a`` comes before ``b``; ``right`` and ``left`` are the masks on either side
    of the way from a to b.  ``ends`` tells for a and b whether only the border
    cuts there.  With ``lid`` the upper border is cut up too, as an edge of no ring.
    """
    x0, y0, size, corner, edges = square
    x1, y1 = x0 + size, y0 + size
    edges = sorted(edges + [(x0, y1, x1, y1, 0)] * lid)
    cuts: list[list] = [[] for _ in edges]
    for i, e in enumerate(edges):
        low, high = min(e[1], e[3]), max(e[1], e[3])
        for k in range(i + 1, len(edges)):
            f = edges[k]
            if f[0] > e[2]:
                break
            if (f[1] >= low or f[3] >= low) and (f[1] <= high or f[3] <= high):
                on_e, on_f = _meet(e, f)
                cuts[i] += on_e
                cuts[k] += on_f
    found: dict[tuple, list] = {}
    for e, met in zip(edges, cuts):
        ax, ay, bx, by, mask = e
        ux, uy = bx - ax, by - ay
        border = []
        for x in (x0, x1):
            if ax < x < bx:
                border.append(_point(x * ux, ay * ux + (x - ax) * uy, ux))
        for y in (y0, y1):
            if (ay < y) != (by < y) and ay != by:
                border.append(_point(ax * uy + (y - ay) * ux, y * uy, uy))
        points = [(ax, ay, 1), (bx, by, 1)]
        if met or border:
            border = set(border) - set(met)
            points = sorted({*points, *met, *border}, key=cmp_to_key(_along))
        for a, b in zip(points, points[1:]):
            x, y, d = a[0] * b[2] + b[0] * a[2], a[1] * b[2] + b[1] * a[2], 2 * a[2] * b[2]
            if x0 * d <= x <= x1 * d and y0 * d <= y <= y1 * d:
                held = found.setdefault((a, b), [e, 0, a in border, b in border, x, y, d])
                held[1] ^= mask
    base = [(e, _crosses_base(e, y0, x0)) for e in edges if e[4]]
    for (a, b), (edge, mask, cut_a, cut_b, x, y, d) in found.items():
        if not mask and edge[4]:
            continue
        right = corner
        for e, before in base:
            if not before and _crosses_base(e, y0, x, d):
                right ^= e[4]
            if e[0] * d <= x < e[2] * d and _side(e, x, y, d) < 0:
                above_base = _side(e, x, y0 * d, d)
                if above_base > 0 or (above_base == 0 and e[3] > e[1]):
                    right ^= e[4]
        yield a, b, edge, right, right ^ mask, (cut_a, cut_b)


def place_mask(square: Square, x: int, y: int) -> tuple[int, int]:
    """(rings around the point, rings whose border it lies on) for whole numbers within the square."""
    _, y0, _, inside, edges = square
    x0, on = square[0], 0
    for e in edges:
        if e[0] <= x <= e[2] and min(e[1], e[3]) <= y <= max(e[1], e[3]) and _side(e, x, y) == 0:
            on |= e[4]
            continue
        if _crosses_base(e, y0, x) and not _crosses_base(e, y0, x0):
            inside ^= e[4]
        if e[0] <= x < e[2] and _side(e, x, y) < 0:
            above_base = _side(e, x, y0)
            if above_base > 0 or (above_base == 0 and e[3] > e[1]):
                inside ^= e[4]
    return inside, on

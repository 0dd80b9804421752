"""Country outlines: edge tables, subdivision into small pieces, and membership tests.

A shape row is a multipolygon ``geom`` (parts, rings, vertices). It is turned
into directed edges with the region on the left (outer rings
counter-clockwise, holes clockwise), then cut by recursive bisection into
pieces of at most eight vertices. Small pieces have tight bounding boxes, so
grid joins against them meet few candidates, and every exact test or area
integral touches at most seven edges.

Cut edges (the pieces' sides created by bisection) are axis-aligned and
marked. A point on a cut belongs to the piece on its right or top side only.
Where the outline has an inner corner on a cut there can be both, so corners that
two pieces would own are listed with all but the first. Each point inside a shape
is thus claimed by exactly one piece of that shape, and joins never need a
de-duplicating shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.functions.codes import patched_iso
from treeline.operators.shipping import ship_module

ship_module(__name__)

EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x1", "y1", "x2", "y2")])
PIECE_SCHEMA = T.StructType([
    T.StructField("shape_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("iso_a2", T.StringType()), T.StructField("piece_id", T.StringType()),
    T.StructField("xmin", T.DoubleType()), T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()), T.StructField("ymax", T.DoubleType()),
    T.StructField("edges", T.ArrayType(EDGE)), T.StructField("cuts", T.ArrayType(T.BooleanType())),
    T.StructField("ceded", T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))),
])
MAX_VERTICES = 8
MAX_DEPTH = 60


def with_shape_id(shapes: DataFrame) -> DataFrame:
    """Add ``shape_id`` (a hash of the whole row; shape rows are distinct) and patch iso_a2."""
    return (shapes.withColumn("shape_id", F.xxhash64("name", "iso_a2", "iso_a3", "featurecla", "geom"))
                  .withColumn("iso_a2", patched_iso()))


def _cross_products(ring: Column) -> Column:
    """For each edge of a ring both terms of its cross product, seen from the first vertex."""
    origin = F.get(ring, 0)
    pairs = F.arrays_zip(F.slice(ring, 1, F.size(ring) - 1).alias("a"), F.slice(ring, 2, F.size(ring)).alias("b"))
    return F.transform(pairs, lambda p: F.struct(((p["a"]["x"] - origin["x"]) * (p["b"]["y"] - origin["y"])).alias("plus"),
                                                 ((p["b"]["x"] - origin["x"]) * (p["a"]["y"] - origin["y"])).alias("minus")))


def _ring_signed_area(ring: Column) -> Column:
    """Planar shoelace area of a closed ring in lon/lat (positive when counter-clockwise)."""
    return F.aggregate(_cross_products(ring), F.lit(0.0), lambda acc, c: acc + (c["plus"] - c["minus"])) / 2.0


def turn_rings(geom: Column) -> Column:
    """Turn the first ring of every polygon counter-clockwise and the others clockwise.

    A closed ring keeps its first vertex. One without area, but for rounding
    errors, stays as it is.
    """
    def turned(ring: Column, ring_no: Column) -> Column:
        area = _ring_signed_area(ring)
        size = F.aggregate(_cross_products(ring), F.lit(0.0), lambda acc, c: acc + F.abs(c["plus"]) + F.abs(c["minus"]))
        backwards = F.when(ring_no == 0, area < 0).otherwise(area > 0) & (F.abs(area) > 1e-14 * size)
        return F.when(backwards, F.reverse(ring)).otherwise(ring)

    return F.transform(geom, lambda polygon: F.transform(polygon, turned))


def _closed(ring: Column) -> Column:
    first = F.get(ring, 0)
    last = F.get(ring, F.size(ring) - 1)
    same = (first["x"] == last["x"]) & (first["y"] == last["y"])
    return F.when(same, ring).otherwise(F.concat(ring, F.array(first)))


def shape_edges(shapes: DataFrame) -> DataFrame:
    """One row per shape row with all its directed edges, region on the left.

    Rings are closed if needed and re-oriented by the sign of their area:
    the first ring of a part counter-clockwise, later rings (holes) clockwise.
    """
    parts = shapes.select("shape_id", "name", "iso_a2", F.posexplode("geom").alias("part_no", "part"))
    rings = parts.select("shape_id", "name", "iso_a2", "part_no",
                         F.posexplode("part").alias("ring_no", "ring"))
    rings = rings.withColumn("ring", _closed(F.col("ring")))
    area = _ring_signed_area(F.col("ring"))
    want_ccw = F.col("ring_no") == 0
    oriented = F.when((area >= 0) == want_ccw, F.col("ring")).otherwise(F.reverse("ring"))
    rings = rings.withColumn("ring", oriented)
    edges = rings.select(
        "shape_id", "name", "iso_a2",
        F.transform(F.arrays_zip(F.slice("ring", 1, F.size("ring") - 1).alias("a"),
                                 F.slice("ring", 2, F.size("ring")).alias("b")),
                    lambda p: F.struct(p["a"]["x"].alias("x1"), p["a"]["y"].alias("y1"),
                                       p["b"]["x"].alias("x2"), p["b"]["y"].alias("y2"))).alias("edges"))
    edges = edges.withColumn("edges", F.filter("edges", lambda e: (e["x1"] != e["x2"]) | (e["y1"] != e["y2"])))
    return edges.groupBy("shape_id", "name", "iso_a2").agg(F.flatten(F.collect_list("edges")).alias("edges"))


# ---------------------------------------------------------------------------
# Subdivision (plain Python on one shape's edges, run inside mapInPandas)
# ---------------------------------------------------------------------------

def _cross_at(u1, v1, u2, v2, line):
    """Coordinate u where the segment meets ``v = line``.

    Computed from the endpoints in a fixed order, so every caller (either
    piece of a cut, either direction of an edge) gets the identical double.
    """
    if (v1, u1) > (v2, u2):
        u1, v1, u2, v2 = u2, v2, u1, v1
    return u1 + (line - v1) * (u2 - u1) / (v2 - v1)


def _clip_segment(x1, y1, x2, y2, xmin, ymin, xmax, ymax):
    """Liang-Barsky clip of a segment to a closed box; None when outside.

    An endpoint moved onto a side of the box is snapped exactly onto it, so
    the pieces on both sides of a cut share bit-identical vertices.
    """
    t0, t1 = 0.0, 1.0
    s0 = s1 = None
    dx, dy = x2 - x1, y2 - y1
    for side, p, q in (("xmin", -dx, x1 - xmin), ("xmax", dx, xmax - x1),
                       ("ymin", -dy, y1 - ymin), ("ymax", dy, ymax - y1)):
        if p == 0:
            if q < 0:
                return None
        else:
            t = q / p
            if p < 0:
                if t > t1:
                    return None
                if t > t0:
                    t0, s0 = t, side
            else:
                if t < t0:
                    return None
                if t < t1:
                    t1, s1 = t, side
    bounds = {"xmin": xmin, "xmax": xmax, "ymin": ymin, "ymax": ymax}

    def point(side, default):
        if side is None:
            return default
        b = bounds[side]
        if side in ("xmin", "xmax"):
            return b, _cross_at(y1, x1, y2, x2, b)
        return _cross_at(x1, y1, x2, y2, b), b

    a = point(s0, (x1, y1))
    b = point(s1, (x2, y2))
    a = (min(max(a[0], xmin), xmax), min(max(a[1], ymin), ymax))
    b = (min(max(b[0], xmin), xmax), min(max(b[1], ymin), ymax))
    if a == b:
        return None
    return a[0], a[1], b[0], b[1]


def _on_edge(px, py, e):
    x1, y1, x2, y2 = e
    if px < min(x1, x2) or px > max(x1, x2) or py < min(y1, y2) or py > max(y1, y2):
        return False
    return (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0


def _inside(px, py, edges):
    """Even-odd crossing test (boundary points are handled by the caller)."""
    odd = False
    for x1, y1, x2, y2 in edges:
        if (y1 > py) != (y2 > py):
            xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
            if px < xi:
                odd = not odd
    return odd


def _side_cuts(edges, xmin, ymin, xmax, ymax):
    """Sides of the box lying inside the region, as cut edges in box order (CCW)."""
    sides = (
        ((xmin, ymin), (xmax, ymin)),  # bottom, west to east
        ((xmax, ymin), (xmax, ymax)),  # right, south to north
        ((xmax, ymax), (xmin, ymax)),  # top, east to west
        ((xmin, ymax), (xmin, ymin)),  # left, north to south
    )
    out = []
    for (ax, ay), (bx, by) in sides:
        horizontal = ay == by
        lo, hi = (min(ax, bx), max(ax, bx)) if horizontal else (min(ay, by), max(ay, by))
        if lo == hi:
            continue
        stops = {lo, hi}
        line = ay if horizontal else ax
        for x1, y1, x2, y2 in edges:
            u1, v1, u2, v2 = (x1, y1, x2, y2) if horizontal else (y1, x1, y2, x2)
            if v1 == line:
                stops.add(u1)
            if v2 == line:
                stops.add(u2)
            if (v1 - line) * (v2 - line) < 0:
                stops.add(_cross_at(u1, v1, u2, v2, line))
        pts = sorted(s for s in stops if lo <= s <= hi)
        for s0, s1 in zip(pts, pts[1:]):
            if s1 <= s0:
                continue
            m = (s0 + s1) / 2.0
            mx, my = (m, line) if horizontal else (line, m)
            if any(_on_edge(mx, my, e) for e in edges) or not _inside(mx, my, edges):
                continue
            if horizontal:
                seg = (s0, line, s1, line) if ax < bx else (s1, line, s0, line)
            else:
                seg = (line, s0, line, s1) if ay < by else (line, s1, line, s0)
            out.append(seg)
    return out


def _clip_region(edges, cuts, box):
    """Edges (and cut flags) of the region intersected with a closed box."""
    xmin, ymin, xmax, ymax = box
    out_e, out_c = [], []
    for e, c in zip(edges, cuts):
        seg = _clip_segment(*e, xmin, ymin, xmax, ymax)
        if seg is None:
            continue
        x1, y1, x2, y2 = seg
        # An edge lying on a side of the box stays only if the region is on
        # the box's inner side (its direction then matches the box's CCW walk).
        if y1 == y2 == ymin and x2 < x1 or y1 == y2 == ymax and x2 > x1:
            continue
        if x1 == x2 == xmax and y2 < y1 or x1 == x2 == xmin and y2 > y1:
            continue
        out_e.append(seg)
        out_c.append(c)
    for seg in _side_cuts(edges, xmin, ymin, xmax, ymax):
        out_e.append(seg)
        out_c.append(True)
    return out_e, out_c


def _ring_count(edges):
    """Number of closed chains formed by the edges (vertices = edges + rings)."""
    nxt = {}
    for i, (x1, y1, _, _) in enumerate(edges):
        nxt.setdefault((round(x1, 9), round(y1, 9)), []).append(i)
    seen = set()
    rings = 0
    for i in range(len(edges)):
        if i in seen:
            continue
        rings += 1
        j = i
        while j is not None and j not in seen:
            seen.add(j)
            x2, y2 = edges[j][2], edges[j][3]
            cand = [k for k in nxt.get((round(x2, 9), round(y2, 9)), []) if k not in seen]
            j = cand[0] if cand else None
    return rings


def _bbox(edges):
    xs = [v for e in edges for v in (e[0], e[2])]
    ys = [v for e in edges for v in (e[1], e[3])]
    return min(xs), min(ys), max(xs), max(ys)


def subdivide_edges(edges, max_vertices: int = MAX_VERTICES, max_depth: int = MAX_DEPTH):
    """Cut a region (list of directed edges) into pieces of at most ``max_vertices``.

    Vertices count the closing one, so a one-ring piece has at most
    ``max_vertices - 1`` edges. Each step halves the longer side of the
    piece's bounding box; the region is clipped to each half exactly
    (no zero-width bridges), with the half's sides that run inside the region
    added as cut edges. Returns ``[(edges, cuts), ...]``.
    """
    out = []
    stack = [(list(edges), [False] * len(edges), 0)]
    while stack:
        es, cs, depth = stack.pop()
        if not es:
            continue
        if len(es) + _ring_count(es) <= max_vertices or depth >= max_depth:
            out.append((es, cs))
            continue
        xmin, ymin, xmax, ymax = _bbox(es)
        if xmax - xmin >= ymax - ymin:
            mid = (xmin + xmax) / 2.0
            halves = ((xmin, ymin, mid, ymax), (mid, ymin, xmax, ymax))
        else:
            mid = (ymin + ymax) / 2.0
            halves = ((xmin, ymin, xmax, mid), (xmin, mid, xmax, ymax))
        for half in halves:
            e2, c2 = _clip_region(es, cs, half)
            if e2:
                stack.append((e2, c2, depth + 1))
    return out


def _ceded_corners(pieces):
    """For each piece of a shape, its vertices that an earlier piece owns already.

    Only there can two pieces own a point: it ends a cut below one of them and a
    cut left of the other, and the ground between those lies outside the shape.
    """
    owned = set()
    ceded = []
    for edges, cuts in pieces:
        yielding = [e for e, cut in zip(edges, cuts) if cut and (e[0] == e[2] and e[3] > e[1] or e[1] == e[3] and e[2] < e[0])]
        mine = {(e[0], e[1]) for e in edges}
        mine = {p for p in mine if not any(_on_edge(*p, e) for e in yielding)}
        ceded.append(sorted(mine & owned))
        owned |= mine
    return ceded


def _subdivide_batches(max_vertices: int):
    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                edges = [(e["x1"], e["y1"], e["x2"], e["y2"]) for e in rec.edges]
                pieces = subdivide_edges(edges, max_vertices)
                for k, ((es, cs), ceded) in enumerate(zip(pieces, _ceded_corners(pieces))):
                    xmin, ymin, xmax, ymax = _bbox(es)
                    rows.append({
                        "shape_id": rec.shape_id, "name": rec.name, "iso_a2": rec.iso_a2,
                        "piece_id": f"{rec.shape_id}-{k}",
                        "xmin": xmin, "ymin": ymin, "xmax": xmax, "ymax": ymax,
                        "edges": [{"x1": a, "y1": b, "x2": c, "y2": d} for a, b, c, d in es],
                        "cuts": list(cs), "ceded": [{"x": x, "y": y} for x, y in ceded]})
            if rows:
                yield pd.DataFrame(rows)
    return run


def subdivide_polygons(shapes: DataFrame, max_vertices: int = MAX_VERTICES) -> DataFrame:
    """Pieces of every shape row, at most ``max_vertices`` vertices each.

    The outline table is small and fixed; its rows are spread over tasks by
    ``shape_id`` and each shape is cut independently inside ``mapInPandas``.
    Pieces of one shape cover exactly its region, without overlap, so their
    areas add up to the shape's area.
    """
    edges = shape_edges(with_shape_id(shapes))
    n = max(1, min(64, edges.sparkSession.sparkContext.defaultParallelism))
    return edges.repartition(n, "shape_id").mapInPandas(_subdivide_batches(max_vertices), PIECE_SCHEMA)


# ---------------------------------------------------------------------------
# Membership tests as column expressions over a piece's (at most 7) edges
# ---------------------------------------------------------------------------

def _on_segment(px: Column, py: Column, e) -> Column:
    x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return ((cross == 0) & px.between(F.least(x1, x2), F.greatest(x1, x2))
            & py.between(F.least(y1, y2), F.greatest(y1, y2)))


def _crossings_odd(px: Column, py: Column, edges: Column) -> Column:
    def crosses(e):
        x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
        straddles = (y1 > py) != (y2 > py)
        xi = x1 + (py - y1) * F.try_divide(x2 - x1, y2 - y1)
        return F.when(straddles & (px < xi), F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(edges, F.lit(0), lambda acc, e: acc + crosses(e)) % 2 == 1


def piece_claims_point(px: Column, py: Column, edges: Column, cuts: Column, ceded: Column) -> Column:
    """True when the closed piece contains the point and owns it.

    Closed containment: on an edge, or inside by the crossing rule. A point on
    a cut edge that is the piece's right or top side (upward vertical or
    westward horizontal cut) belongs to the neighbouring piece instead, and
    ``ceded`` lists corners of other pieces. So every point of a shape is owned
    by exactly one of its pieces.
    """
    pairs = F.arrays_zip(edges.alias("e"), cuts.alias("c"))
    on_boundary = F.exists(edges, lambda e: _on_segment(px, py, e))
    yielded = F.exists(pairs, lambda p: p["c"] & _on_segment(px, py, p["e"]) & (
        ((p["e"]["x1"] == p["e"]["x2"]) & (p["e"]["y2"] > p["e"]["y1"]))
        | ((p["e"]["y1"] == p["e"]["y2"]) & (p["e"]["x2"] < p["e"]["x1"]))))
    elsewhere = F.exists(ceded, lambda p: (p["x"] == px) & (p["y"] == py))
    return (on_boundary | _crossings_odd(px, py, edges)) & ~yielded & ~elsewhere


def box_touches_edges(xmin: Column, ymin: Column, xmax: Column, ymax: Column, edges: Column) -> Column:
    """Some edge of the piece shares a point with the closed box (exact, cross products only)."""
    def edge_meets(e):
        x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
        overlap = ((F.greatest(x1, x2) >= xmin) & (F.least(x1, x2) <= xmax)
                   & (F.greatest(y1, y2) >= ymin) & (F.least(y1, y2) <= ymax))

        def side(cx, cy):
            return (x2 - x1) * (cy - y1) - (y2 - y1) * (cx - x1)

        s = [side(xmin, ymin), side(xmax, ymin), side(xmax, ymax), side(xmin, ymax)]
        all_pos = (s[0] > 0) & (s[1] > 0) & (s[2] > 0) & (s[3] > 0)
        all_neg = (s[0] < 0) & (s[1] < 0) & (s[2] < 0) & (s[3] < 0)
        return overlap & ~all_pos & ~all_neg

    return F.exists(edges, edge_meets)


def corner_inside(xmin: Column, ymin: Column, edges: Column) -> Column:
    """The box's lower-left corner lies inside the piece by the crossing rule."""
    return _crossings_odd(xmin, ymin, edges)


def box_meets_piece(xmin: Column, ymin: Column, xmax: Column, ymax: Column, edges: Column) -> Column:
    """Closed box and closed piece share at least one point.

    Either an edge touches the box (bounding-box overlap, and the box corners
    not all strictly on one side of the edge's line: exact, with cross
    products and no division), or the box lies wholly inside the piece, which
    a crossing test of one corner then settles.
    """
    return box_touches_edges(xmin, ymin, xmax, ymax, edges) | corner_inside(xmin, ymin, edges)

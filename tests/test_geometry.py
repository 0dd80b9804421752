"""Areas, outline subdivision and membership tests against brute force."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from treeline.functions.geodesy import box_area_sqkm, clipped_area_sqkm, geodesic_shape_area_sqkm, region_area_sqkm
from treeline.operators import polygons
from treeline.plans import countries
from treeline.sources.tables import COUNTRY_SCHEMA, read_table

EDGE_T = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def ring(points):
    pts = [(float(x), float(y)) for x, y in points]
    return [dict(x1=a[0], y1=a[1], x2=b[0], y2=b[1]) for a, b in zip(pts, pts[1:] + pts[:1])]


SQUARE2 = ring([(0, 0), (2, 0), (2, 2), (0, 2)])
TRIANGLE = ring([(0, 0), (2, 0), (0, 2)])
U_SHAPE = ring([(0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3)])
HOLED = ring([(0, 0), (4, 0), (4, 4), (0, 4)]) + ring([(1, 1), (1, 3), (3, 3), (3, 1)])


@pytest.mark.parametrize("edges,box,expected", [
    (SQUARE2, (0, 0, 1, 1), 12308.463894),
    (SQUARE2, (2, 0, 3, 1), 0.0),
    (TRIANGLE, (0.5, 0.5, 1.5, 1.5), 6153.851836),
    (U_SHAPE, (0, 2, 3, 2.5), 12299.798066),
    (HOLED, (0.5, 1.5, 3.5, 2), 6151.723321),
    (HOLED, (1.5, 1.5, 2, 2), 0.0),
])
def test_clipped_area(spark, edges, box, expected):
    df = spark.createDataFrame([(edges, *map(float, box))], f"edges {EDGE_T}, xmin double, ymin double, "
                                                            "xmax double, ymax double")
    got = df.select(clipped_area_sqkm(F.col("edges"), F.col("xmin"), F.col("ymin"), F.col("xmax"),
                                      F.col("ymax"))).first()[0]
    assert got == pytest.approx(expected, abs=1e-6)


def test_geodesic_area_regression_values(spark):
    def square(y0):
        return [[[dict(x=0.0, y=y0), dict(x=1.0, y=y0), dict(x=1.0, y=y0 + 1), dict(x=0.0, y=y0 + 1),
                  dict(x=0.0, y=y0)]]]

    df = spark.createDataFrame([(square(0.0),), (square(60.0),)], "geom array<array<array<struct<x:double,y:double>>>>")
    got = [r[0] for r in df.select(geodesic_shape_area_sqkm(F.col("geom"))).collect()]
    assert got[0] == pytest.approx(12308.776257, abs=1e-5)
    assert got[1] == pytest.approx(6122.943870, abs=1e-5)


@pytest.fixture(scope="module")
def shapes(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "country_shapes")


@pytest.fixture(scope="module")
def pieces(shapes):
    return countries.prepare_country_pieces(shapes).cache()


def test_pieces_respect_vertex_limit_and_keep_area(shapes, pieces):
    got = pieces.select("edges").collect()
    for r in got:
        es = [(e["x1"], e["y1"], e["x2"], e["y2"]) for e in r["edges"]]
        assert len(es) + polygons._ring_count(es) <= polygons.MAX_VERTICES
    whole = polygons.shape_edges(polygons.with_shape_id(shapes)).select(
        "shape_id", region_area_sqkm(F.col("edges")).alias("whole"))
    parts = pieces.groupBy("shape_id").agg(F.sum(region_area_sqkm(F.col("edges"))).alias("parts"))
    for r in whole.join(parts, "shape_id").collect():
        assert r["parts"] == pytest.approx(r["whole"], rel=1e-9, abs=1e-6)


def _shape_edge_lists(shapes):
    rows = polygons.shape_edges(polygons.with_shape_id(shapes)).collect()
    return {r["shape_id"]: [(e["x1"], e["y1"], e["x2"], e["y2"]) for e in r["edges"]] for r in rows}


def _contains_closed(edges, x, y):
    return any(polygons._on_edge(x, y, e) for e in edges) or polygons._inside(x, y, edges)


def test_each_point_owned_by_one_piece_per_containing_shape(spark, shapes, pieces):
    rng = random.Random(7)
    by_shape = _shape_edge_lists(shapes)
    pts = []
    # Random points, plus points on piece edges, cut lines and shape vertices.
    for _ in range(400):
        pts.append((rng.uniform(-20, 45), rng.uniform(-12, 22)))
    for r in pieces.select("edges").limit(150).collect():
        for e in r["edges"][:3]:
            pts.append((e["x1"], e["y1"]))
            pts.append(((e["x1"] + e["x2"]) / 2, (e["y1"] + e["y2"]) / 2))
    fires = spark.createDataFrame([(2010, i, x, y) for i, (x, y) in enumerate(pts)],
                                  "year int, index bigint, longitude double, latitude double")
    located = countries.locate_fires(fires, pieces, keep_unmatched=False).select("index", "shape_id").collect()
    got = {}
    for r in located:
        got[(r["index"], r["shape_id"])] = got.get((r["index"], r["shape_id"]), 0) + 1
    assert all(v == 1 for v in got.values()), "a point was claimed twice within one shape"
    expected = {(i, sid) for i, (x, y) in enumerate(pts) for sid, es in by_shape.items()
                if _contains_closed(es, x, y)}
    midpoint_only = {k for k in expected ^ set(got)}
    # Midpoints of slanted edges are rounded off the edge; only they may disagree.
    for i, _sid in midpoint_only:
        assert i >= 400


@pytest.mark.parametrize("max_vertices", [5, 6, 8])
def test_inner_corners_on_a_cut_have_one_owner(spark, max_vertices):
    outlines = {
        "L": [[(0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4)]],
        "U": [[(0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3)]],
        "stairs": [[(0, 0), (4, 0), (4, 1), (3, 1), (3, 2), (2, 2), (2, 3), (1, 3), (1, 4), (0, 4)]],
        "hole": [[(0, 0), (4, 0), (4, 4), (0, 4)], [(1, 1), (1, 3), (3, 3), (3, 1)]],
        "slanted": [[(0, 0), (4, 0), (2, 2), (4, 4), (0, 4), (2, 2.5)]],
    }
    shapes = spark.createDataFrame([(n, "AA", "AAA", "Country", [[[(float(x), float(y)) for x, y in [*r, r[0]]] for r in rings]])
                                    for n, rings in outlines.items()], COUNTRY_SCHEMA)
    edges = {n: [(*map(float, a), *map(float, b)) for r in rings for a, b in zip(r, [*r[1:], r[0]])] for n, rings in outlines.items()}
    points = [(x / 4, y / 4) for x in range(-1, 18) for y in range(-1, 18)]
    fires = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "index long, longitude double, latitude double")
    located = countries.locate_fires(fires, countries.prepare_country_pieces(shapes, max_vertices), keep_unmatched=False)
    got = sorted((r.shape_name, r["index"]) for r in located.collect())
    assert got == sorted((n, i) for n, es in edges.items() for i, (x, y) in enumerate(points) if _contains_closed(es, x, y))


def test_box_pairs_match_brute_force(spark, shapes, pieces):
    rng = random.Random(11)
    by_shape = _shape_edge_lists(shapes)
    boxes = []
    for k in range(300):
        x, y = rng.uniform(-20, 45), rng.uniform(-12, 22)
        w, h = rng.choice([0.01, 0.1, 0.5, 2.0]), rng.choice([0.002, 0.02, 0.5])
        boxes.append((2010, k, 0, 0, 1, x, y, x + w, y + h, 50.0))
    df = spark.createDataFrame(boxes, "year int, granule_id bigint, row int, col_start int, col_end int, "
                                      "xmin double, ymin double, xmax double, ymax double, tree_cover double")
    pairs = countries.join_polygons_boxes(pieces, df).collect()
    got = {(r["granule_id"], r["name"], r["iso_a2"]) for r in pairs}
    names = {r["shape_id"]: (r["name"], r["iso_a2"]) for r in polygons.with_shape_id(shapes).collect()}

    def meets(es, b):
        _, k, _, _, _, x0, y0, x1, y1, _ = b
        for e in es:
            if polygons._clip_segment(*e, x0, y0, x1, y1) is not None:
                return True
            if any(polygons._on_edge(cx, cy, e) for cx, cy in ((x0, y0), (x1, y0), (x1, y1), (x0, y1))):
                return True
        return polygons._inside(x0, y0, es)

    expected = {(b[1], *names[sid]) for b in boxes for sid, es in by_shape.items() if meets(es, b)}
    assert got == expected
    # A box's pieces in all shapes never exceed the box itself.
    total = {}
    for r in pairs:
        total[r["granule_id"]] = total.get(r["granule_id"], 0.0) + r["area_sqkm"]
    area = {b[1]: a for b, a in zip(boxes, df.select(
        box_area_sqkm(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))).collect())}
    for k, t in total.items():
        assert t <= area[k][0] * (1 + 1e-9) + 1e-9

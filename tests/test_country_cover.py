"""Tree cover by country against a test of every place's centre, on small made-up countries."""

from __future__ import annotations

import math

import pytest

from treeline.functions.geodesy import z_of_lat_py
from treeline.operators import polygons
from treeline.plans.country_cover import outline_spans, tree_cover_by_country
from treeline.sources.tables import COUNTRY_SCHEMA

S = 1 / 512
# Rings in places; a half means that edges or vertices lie on the centres of places.
OUTLINES = {
    ("A", "AA"): [[[(0, 0), (9, 0), (9, 6), (0, 6)], [(2, 2), (2, 4), (5, 4), (5, 2)]]],
    ("France", "-99"): [[[(9, 0), (20.3, 1.2), (14, 9.7)]], [[(509.5, 1.5), (514.5, 1.5), (514.5, 3.5), (509.5, 3.5)]]],
    ("C", "CC"): [[[(-3.5, -2.5), (1.5, 2.5), (-3.5, 7.5), (-8.5, 2.5)]], [[(1.5, 2.5), (4.5, 0.5), (4.5, 4.5)]]],
    ("D", "CC"): [[[(0, 0), (3, 0), (3, 3), (0, 3)]]],
    ("Nowhere", "-99"): [[[(0, 0), (30, 0), (30, 9), (0, 9)]]],
}


def shapes(spark):
    return spark.createDataFrame([(n, c, "AAA", "Country", [[[(x * S, y * S) for x, y in [*r, r[0]]] for r in part] for part in parts])
                                  for (n, c), parts in OUTLINES.items()], COUNTRY_SCHEMA)


def inside(parts, px, py):
    x, y = (px + 0.5) * S, (py + 0.5) * S
    for part in parts:
        edges = [(a[0] * S, a[1] * S, b[0] * S, b[1] * S) for r in part for a, b in zip(r, [*r[1:], r[0]])]
        if any(polygons._on_edge(x, y, e) for e in edges) or polygons._inside(x, y, edges):
            return True
    return False


GRID = [(px, py) for px in range(-12, 520) for py in range(-5, 12)]


def test_spans_hold_the_places_whose_centre_is_inside(spark):
    got = sorted((r.iso_a2, 512 * r.degree + i, r.line) for r in outline_spans(shapes(spark)).collect() for i in range(r.first, r.last + 1))
    code = {("France", "-99"): "FR"}
    assert got == sorted((code.get(k, k[1]), *p) for k, parts in OUTLINES.items() for p in GRID if inside(parts, *p))


def test_cover_is_weighted_by_area(spark):
    def value(px, py, year):
        return [0.0, 12.0, 30.0, 50.0, 100.0, 200.0, -200.0][(px * 3 + py + year) % 7]

    rows = [(y, d, py, [value(512 * d + i, py, y) for i in range(512)]) for y in (2010, 2011) for d in (-1, 0, 1) for py in range(-5, 12)]
    mosaic = spark.createDataFrame(rows, "year int, degree int, line int, values array<double>")
    want: dict = {}
    for (name, code), parts in OUTLINES.items():
        for year in (2010, 2011) if name != "Nowhere" else ():
            for px, py in GRID:
                v = value(px, py, year)
                if 0 <= v <= 100 and inside(parts, px, py):
                    area = math.radians(S) * (z_of_lat_py((py + 1) * S) - z_of_lat_py(py * S))
                    sums = want.setdefault((year, "FR" if name == "France" else code), [0.0] * 5)
                    for k, x in enumerate((1, v, v >= 10, v >= 30, v >= 50)):
                        sums[k] += area * x
    got = {(r.year, r.iso_a2): tuple(r)[2:] for r in tree_cover_by_country(mosaic, shapes(spark)).collect()}
    assert got == {k: pytest.approx((n, total / n, *forest)) for k, (n, total, *forest) in want.items()}

"""Ground under overlapping boxes: the cut into separate rectangles and the check of halved areas."""

from __future__ import annotations

import math
import random

import pytest

from treeline.functions.geodesy import z_of_lat_py
from treeline.operators.rectangles import without_overlap
from treeline.plans.countries import double_coverage_check, prepare_country_pieces
from treeline.sources.tables import BOX_SCHEMA, COUNTRY_SCHEMA

CORNERS = "year int, xmin double, ymin double, xmax double, ymax double"


def box(year, xmin, ymin, xmax, ymax, granule=1):
    return year, granule, 0, 0, 1, float(xmin), float(ymin), float(xmax), float(ymax), 50.0


def square(name, code, x, y, size):
    """A square country, made up for the test."""
    ring = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return name, code, code, "Country", [[[(float(a), float(b)) for a, b in ring]]]


def sqkm(xmin, ymin, xmax, ymax):
    return math.radians(xmax - xmin) * (z_of_lat_py(ymax) - z_of_lat_py(ymin))


@pytest.mark.parametrize("unit", [1 / 512, 0.3])
def test_pieces_cover_the_same_ground_once(spark, unit):
    rng = random.Random(8)
    rows, painted = [], {2010: set(), 2011: set()}
    for _ in range(120):
        year, x, y, w, h = rng.choice([2010, 2011]), rng.randint(-30, 30), rng.randint(-20, 20), rng.randint(0, 25), rng.randint(0, 3)
        rows += [(year, x * unit, y * unit, (x + w) * unit, (y + h) * unit)] * rng.choice([1, 1, 3])
        painted[year] |= {(x + i, y + j) for i in range(w) for j in range(h)}
    pieces = without_overlap(spark.createDataFrame(rows, CORNERS)).collect()
    for year, squares in painted.items():
        mine = [p for p in pieces if p.year == year]
        assert sum((p.xmax - p.xmin) * (p.ymax - p.ymin) for p in mine) == pytest.approx(len(squares) * unit ** 2)
        # With equal areas, every painted square's centre lying in exactly one piece rules out gaps and overlaps.
        for i, j in squares:
            x, y = (i + 0.5) * unit, (j + 0.5001) * unit
            assert sum(p.xmin <= x < p.xmax and p.ymin <= y < p.ymax for p in mine) == 1


def checked(spark, shapes, boxes):
    pieces = prepare_country_pieces(spark.createDataFrame(shapes, COUNTRY_SCHEMA))
    return {(r.year, r.iso_a2): (r.forests_sqkm, r.covered_sqkm, r.ratio)
            for r in double_coverage_check(pieces, spark.createDataFrame(boxes, BOX_SCHEMA)).collect()}


def test_halving_is_right_where_all_ground_is_covered_twice(spark):
    shapes = [square("France", "-99", 0, 0, 2), square("Otherland", "OT", 2, 0, 2), square("Nowhere", "-99", 4, 0, 2)]
    twice = [box(2010, 1, 0.5, 3, 1, 1), box(2010, 1, 0.5, 3, 1, 2)]
    found = checked(spark, shapes, twice + [box(2017, 1, 0.5, 3, 1), box(2018, 4, 0, 5, 1)])
    area = sqkm(1, 0.5, 2, 1)
    assert found == {(y, c): pytest.approx((area, area, 1.0)) for y in (2010, 2017) for c in ("FR", "OT")}


def test_storing_a_granule_again_changes_only_the_corrected_area(spark):
    shapes = [square("Otherland", "OT", 0, 0, 2), square("Otherland", "OT", 5, 0, 1)]
    boxes = [box(2010, 0, 0, 1, 1), box(2010, 0.5, 0.5, 1.5, 1.5, 2), box(2010, 5, 0, 6, 1, 3), box(2010, 9, 0, 10, 1, 4)]
    once, again = checked(spark, shapes, boxes)[2010, "OT"], checked(spark, shapes, boxes + boxes[:1])[2010, "OT"]
    covered = sqkm(0, 0, 1, 1) + sqkm(0.5, 0.5, 1.5, 1.5) - sqkm(0.5, 0.5, 1, 1) + sqkm(5, 0, 6, 1)
    assert once[1] == pytest.approx(covered) and again[1] == pytest.approx(covered)
    assert again[0] == pytest.approx(once[0] + sqkm(0, 0, 1, 1) / 2)
    assert once[2] == pytest.approx(once[0] / covered)
    assert checked(spark, shapes, []) == {}

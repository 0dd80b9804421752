"""Points joined with boxes: every way of planning the join gives the pairs of a plain search."""

from __future__ import annotations

import random

import pytest

from treeline.operators import spatial

POINT = "year int, id long, x double, y double"
BOX = "year int, box long, xmin double, ymin double, xmax double, ymax double"


@pytest.mark.parametrize("points, cells", [(500_000, 1_000_000), (0, 1_000_000), (0, 60), (0, 0)])
def test_pairs_match_a_plain_search(spark, monkeypatch, points, cells):
    monkeypatch.setattr(spatial, "MAX_BROADCAST_POINTS", points)
    monkeypatch.setattr(spatial, "MAX_OCCUPIED_CELLS", cells)
    rng = random.Random(12)
    where = [(rng.choice([2010, 2011]), i, rng.randint(-64, 64) / 32, rng.randint(-64, 64) / 32) for i in range(150)]
    where += [(2010, 900, None, 0.0), (2010, 901, float("nan"), 0.0), *where[:3]]
    boxes = [(rng.choice([2010, 2011]), i, x, y, x + rng.randint(0, 30) / 32, y + rng.randint(0, 2) / 32)
             for i, (x, y) in enumerate((rng.randint(-300, 300) / 32, rng.randint(-64, 64) / 32) for _ in range(200))]
    found = spatial.points_in_boxes(spark.createDataFrame(where, POINT), spark.createDataFrame(boxes, BOX))
    assert sorted((r.id, r.box) for r in found.collect()) == sorted(
        (i, b) for y, i, px, py in where if px is not None for year, b, x0, y0, x1, y1 in boxes if y == year and x0 <= px <= x1 and y0 <= py <= y1)


@pytest.mark.parametrize("cells, reach", [(1_000_000, 1), (3, 4)])
def test_boxes_far_from_any_point_are_dropped_before_the_join(spark, monkeypatch, cells, reach):
    monkeypatch.setattr(spatial, "MAX_OCCUPIED_CELLS", cells)
    points = spark.createDataFrame([(2010, x, y) for x in (-1, 0, 9) for y in (0, 1)], "year int, cell_x long, cell_y long")
    boxes = spark.createDataFrame([(y, x, 0) for y in (2010, 2011) for x in range(-40, 40)], "year int, cell_x long, cell_y long")
    kept = spatial.in_occupied_cells(boxes, points, ["year"]).collect()
    assert sorted((r.year, r.cell_x) for r in kept) == [(2010, x) for x in range(-40, 40) if x // reach in {p // reach for p in (-1, 0, 9)}]

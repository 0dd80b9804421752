"""Tree cover at points, the yearly place raster and forest loss on small hand-worked rasters."""

from __future__ import annotations

import math
import random

import pytest

from treeline.operators.places import tree_cover_mosaic
from treeline.plans.cover import tree_cover_at_fires
from treeline.plans.forest_loss import forest_loss_after_fire
from treeline.sources.tables import FIRE_SCHEMA, SCANLINE_SCHEMA

BAND = "Percent_Tree_Cover"
NAN = float("nan")


def line(year, granule, row, x0, y0, step, values, height=4):
    return year, granule, BAND, row, (x0, y0, step, -step, len(values), height), values


def lines_of(spark, rows):
    return spark.createDataFrame(rows, SCANLINE_SCHEMA)


def fires_of(spark, rows):
    """Fire rows from (year, index, longitude, latitude)."""
    return spark.createDataFrame([(y, i, lat, lon) + (None,) * (len(FIRE_SCHEMA) - 4) for y, i, lon, lat in rows], FIRE_SCHEMA)


def measured(df):
    return sorted((r["index"], r.tree_cover, r.granules) for r in df.collect())


def test_point_on_an_edge_belongs_to_the_pixel_east_and_south(spark):
    lines = lines_of(spark, [line(2010, 1, 0, 10.0, 5.0, 0.5, [1.0, 2.0]), line(2010, 1, 1, 10.0, 5.0, 0.5, [3.0, 4.0])])
    points = {1: (10.0, 5.0), 2: (10.5, 5.0), 3: (10.0, 4.5), 4: (10.5, 4.5), 5: (11.0, 4.9), 6: (10.2, 4.0), 7: (9.99, 4.9), 8: (10.99, 4.01)}
    found = measured(tree_cover_at_fires(fires_of(spark, [(2010, i, *p) for i, p in points.items()]), lines))
    assert found == [(1, 1.0, 1), (2, 2.0, 1), (3, 3.0, 1), (4, 4.0, 1), (5, None, 0), (6, None, 0), (7, None, 0), (8, 4.0, 1)]


def test_granules_are_averaged_and_copies_count_once(spark):
    first = line(2010, 1, 0, 0.0, 1.0, 1.0, [10.0, 200.0, NAN, 60.0])
    lines = lines_of(spark, [first, first, line(2010, 2, 0, 0.0, 1.0, 1.0, [40.0, 253.0, None, -200.0]), line(2011, 3, 0, 0.0, 1.0, 1.0, [99.0] * 4)])
    fires = [(2010, 1, 0.5, 0.5), (2010, 1, 0.5, 0.5), (2010, 2, 1.5, 0.5), (2010, 3, 2.5, 0.5), (2010, 4, 3.5, 0.5),
             (2010, 5, None, 0.5), (2010, 6, 0.5, None), (2010, 7, NAN, 0.5), (2012, 8, 0.5, 0.5)]
    assert measured(tree_cover_at_fires(fires_of(spark, fires), lines)) == [
        (1, 25.0, 2), (1, 25.0, 2), (2, None, 0), (3, None, 0), (4, 60.0, 1), (5, None, 0), (6, None, 0), (7, None, 0), (8, None, 0)]


def test_every_point_on_a_tenth_degree_grid_finds_its_pixel(spark):
    # 0.1 has no exact binary form, so many of these points lie within a rounding error of an edge.
    lines = lines_of(spark, [line(2010, 1, r, -0.7, 0.3, 0.1, [10.0 * r + j for j in range(10)], 6) for r in range(6)])
    points = [(i / 10 - 0.9, j / 10 - 0.5) for i in range(14) for j in range(10)]
    want = []
    for n, (x, y) in enumerate(points):
        hit = [10.0 * r + j for r in range(6) for j in range(10)
               if -0.7 + j * 0.1 <= x < -0.7 + (j + 1) * 0.1 and 0.3 + r * -0.1 >= y > 0.3 + (r + 1) * -0.1]
        want.append((n, hit[0] if hit else None, len(hit)))
    assert measured(tree_cover_at_fires(fires_of(spark, [(2010, n, *p) for n, p in enumerate(points)]), lines)) == want


@pytest.mark.parametrize("step", [1 / 512, 1 / 480, 0.0031, 0.0007])
def test_mosaic_puts_each_pixel_in_the_place_of_its_centre(spark, step):
    rng = random.Random(6)
    rows = [line(2010, g, r, x0, y0, step, [rng.choice([5.0, 50.0, 95.5, 200.0, 253.0, -200.0, NAN, None]) for _ in range(700)])
            for g, x0, y0 in ((1, -1.3, 0.004), (2, -0.9 + step / 3, 0.002)) for r in range(4)]
    pixels: dict = {}
    for _, _, _, r, (x0, y0, dx, dy, _, _), values in rows:
        for j, v in enumerate(values):
            pixels.setdefault((math.floor(512 * (y0 + (r + 0.5) * dy)), math.floor(512 * (x0 + (j + 0.5) * dx))), []).append(v)

    def value(found):
        valid = [v for v in found if v is not None and 0 <= v <= 100]
        return sum(valid) / len(valid) if valid else 200.0 if 200.0 in found else -200.0

    want = {(px // 512, py): [value(pixels.get((py, 512 * (px // 512) + i), [])) for i in range(512)] for py, px in pixels}
    got = tree_cover_mosaic(lines_of(spark, rows + rows[:2])).collect()
    assert len(got) == len(want)
    for r in got:
        assert r["values"] == pytest.approx(want[r.degree, r.line])


def test_loss_is_counted_at_the_next_year_a_place_is_seen(spark):
    s = 1 / 512
    # One place a column: lost at once; seen again after a gap; never seen again; never forest; lost, back, kept.
    cover = {2003: [80.0, 80.0, 80.0, 10.0, 40.0], 2004: [5.0, 253.0, NAN, 80.0, 0.0], 2006: [90.0, 29.9, -200.0, 80.0, 30.0], 2009: [None, 50.0, 200.0, 1.0, 100.0]}
    lines = lines_of(spark, [line(y, 1, 0, 7.0, 1.0, s, v) for y, v in cover.items()])
    fires = [(2003, 1, 7.0, 1 - s), (2005, 2, 7 + s, 1 - s / 2), (2005, 2, 7 + s, 1 - s / 2), (2004, 3, 7.0, 1 - s), (2009, 4, 7 + 4 * s, 1 - s),
             (2008, 5, 7 + 3 * s, 1 - s), (2003, 6, None, 1.0)]
    got = {tuple(r) for r in forest_loss_after_fire(fires_of(spark, fires), tree_cover_mosaic(lines)).collect()}
    assert got == {(2003, 2004, True, 1, 1, 1.0), (2003, 2004, False, 1, 1, 1.0), (2003, 2006, True, 1, 1, 1.0), (2004, 2006, False, 1, 0, 0.0),
                   (2006, 2009, True, 1, 1, 1.0), (2006, 2009, False, 1, 0, 0.0)}


def test_without_rows(spark):
    none, fires = lines_of(spark, []), fires_of(spark, [(2010, 1, 0.5, 0.5)])
    assert tree_cover_mosaic(none).count() == 0
    assert measured(tree_cover_at_fires(fires, none)) == [(1, None, 0)]
    assert forest_loss_after_fire(fires, tree_cover_mosaic(none)).count() == 0

"""Country, report and density jobs on a small made-up world whose areas follow from its pixels."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from treeline import jobs
from treeline.functions.geodesy import z_of_lat_py
from treeline.sources.tables import COUNTRY_SCHEMA, FIRE_SCHEMA, SCANLINE_SCHEMA

# Countries two degrees wide, side by side; pixels of half a degree from (0, 1) eastwards and southwards.
COUNTRIES = [("France", "-99", 0), ("Otherland", "OT", 2), ("Nowhere", "-99", 4)]
CODES = {0: "FR", 1: "OT", 2: "-99"}
ROWS = {(2015, 1): [[80, 80, 0, 200, 30, 29, 0, 0, 50, 0], [0, 0, 0, 0, 0, 0, 90, 90, 90, 90]],
        (2015, 2): [[80, 0, 0, 0, 30, 0, 0, 0, 50, 0]], (2016, 1): [[80, 80, 80, 0, 0, 0, 0, 0, 0, 0]],
        (2017, 1): [[60, 0, 0, 0, 60, 60, 60, 0, 0, 0]]}
FIRES = [  # year, index, longitude, latitude, country, name
    (2016, 1, 0.25, 0.75, "FR", "France"), (2016, 2, 1.75, 0.75, "FR", "France"), (2016, 3, 2.25, 0.75, "OT", "Otherland"),
    (2016, 4, 9.0, 9.0, "XX", "Xland"), (2016, 5, None, 0.5, "FR", "France"), (2017, 1, 2.25, 0.75, "OT", "Otherland"),
    (2017, 2, 0.75, 0.6, "FRA", "France"), (2015, 1, 0.1, 0.9, "FR", "France"), (2015, 2, 0.1, 0.9, "FR", "France"),
]


def sqkm(xmin, ymin, xmax, ymax):
    return math.radians(xmax - xmin) * (z_of_lat_py(ymax) - z_of_lat_py(ymin))


def forest_pixels():
    """(year, pixel corner x, y) of every forest pixel, repeats included."""
    for (year, _), rows in ROWS.items():
        for r, values in enumerate(rows):
            yield from ((year, j / 2, 0.5 - r / 2) for j, v in enumerate(values) if v >= 30 and v != 200)


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("world"))
    shapes = [(n, c, "AAA", "Country", [[[(float(x), -1.0), (x + 2.0, -1.0), (x + 2.0, 1.0), (float(x), 1.0), (float(x), -1.0)]]]) for n, c, x in COUNTRIES]
    spark.createDataFrame(shapes, COUNTRY_SCHEMA).write.parquet(f"{base}/country_shapes.parquet")
    lines = [(y, g, "Percent_Tree_Cover", r, (0.0, 1.0, 0.5, -0.5, 10, 2), [float(v) for v in values]) for (y, g), rows in ROWS.items() for r, values in enumerate(rows)]
    spark.createDataFrame(lines, SCANLINE_SCHEMA).write.parquet(f"{base}/tile_rows.parquet")
    names = FIRE_SCHEMA.names
    rows = [[dict(zip(("year", "index", "longitude", "latitude", "country", "full_names"), f)).get(n) for n in names] for f in FIRES]
    spark.createDataFrame(rows, FIRE_SCHEMA).write.parquet(f"{base}/fire_detections.parquet")
    return base


@pytest.fixture(scope="module")
def areas():
    """Forest area by (year, code), every copy in full."""
    total = defaultdict(float)
    for year, x, y in forest_pixels():
        total[year, CODES[int(x // 2)]] += sqkm(x, y, x + 0.5, y + 0.5)
    return dict(total)


@pytest.fixture(scope="module")
def corrected(areas):
    return {(y, c): a if y in (2017, 2018) else a / 2 for (y, c), a in areas.items() if c != "-99"}


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_areas_by_country(spark, world, areas, corrected):
    found = by_key(jobs.forest_area_by_country(spark, world), "year", "iso_a2")
    assert {k: r.forests_sqkm for k, r in found.items()} == pytest.approx(areas)
    merged = by_key(jobs.merge_forest_areas(spark, world), "year", "iso_a2")
    assert {k: r.forests_sqkm for k, r in merged.items()} == pytest.approx({k: a for k, a in areas.items() if k[1] != "-99"})
    halved = by_key(jobs.corrected_forest_areas(spark, world), "year", "iso_a2")
    assert {k: r.forests_sqkm for k, r in halved.items()} == pytest.approx(corrected)
    pairs = defaultdict(float)
    for r in jobs.intersection_area_sqkm(spark, world).collect():
        assert r.area_sqkm > 0
        pairs[r.year, r.iso_a2] += r.area_sqkm
    assert dict(pairs) == pytest.approx(areas)


def test_change_compares_with_the_year_before(spark, world, corrected):
    for (year, code), r in by_key(jobs.forest_area_change(spark, world), "year", "iso_a2").items():
        before = corrected.get((year - 1, code))
        assert r.previous_sqkm == (before if before is None else pytest.approx(before))
        assert r.change_sqkm == (None if before is None else pytest.approx(corrected[year, code] - before))


def test_reports(spark, world, corrected):
    total = {r.name: r.total_sqkm for r in jobs.country_area_sqkm(spark, world).collect()}
    assert total == pytest.approx({n: sqkm(x, -1, x + 2, 1) for n, _, x in COUNTRIES}, rel=1e-3)
    named = {(2015, "FR"): "France", (2016, "FR"): "France", (2016, "OT"): "Otherland", (2017, "OT"): "Otherland"}
    report = jobs.forest_cover_by_year(spark, world).collect()
    assert [(r.year, r.iso_a2) for r in report] == sorted(named)
    for r in report:
        forest = corrected.get((r.year, r.iso_a2), 0.0)
        assert r.full_name == named[r.year, r.iso_a2]
        assert (r.forests_sqkm, r.total_sqkm, r.percentage_forest_cover) == pytest.approx((forest, total[r.full_name], 100 * forest / total[r.full_name]))
    assert jobs.forest_cover_report(spark, world).collect() == [r for r in report if r.year == 2016]


def test_fires_by_location(spark, world, corrected):
    def place(x, y):
        return next((n for n, _, west in COUNTRIES if x is not None and west <= x <= west + 2 and -1 <= y <= 1), None)

    want = Counter((year, place(x, y)) for year, _, x, y, _, _ in FIRES)
    assert {k: r.fires for k, r in by_key(jobs.fire_counts_by_location(spark, world), "year", "shape_name").items()} == want
    density = by_key(jobs.country_fire_density(spark, world), "year", "name")
    assert {k: r.fires for k, r in density.items()} == {k: n for k, n in want.items() if k[1]}
    assert all(r.density == pytest.approx(1000 * r.fires / r.total_sqkm) for r in density.values())
    rates = by_key(jobs.fire_rate_per_forest_area(spark, world), "year", "code")
    assert {k: (r.fires_inside_forest, r.rate) for k, r in rates.items()} == {
        k: (n, pytest.approx(1000 * n / corrected[k]) if k in corrected else None) for k, n in {(2016, "FR"): 1, (2017, "OT"): 1, (2015, "FR"): 2}.items()}


def test_density_and_outlines_of_boxes(spark, world):
    cells = defaultdict(float)
    for year, x, y in forest_pixels():
        cells[year, int(x), math.floor(y)] += sqkm(x, y, x + 0.5, y + 0.5)
    found = by_key(jobs.forest_density_by_cell(spark, world), "year", "cell_x", "cell_y")
    assert {k: r.forest_sqkm for k, r in found.items()} == pytest.approx(dict(cells))
    assert all(r.share == pytest.approx(cells[k] / sqkm(k[1], k[2], k[1] + 1, k[2] + 1)) for k, r in found.items())
    box, = jobs.box_ewkt(spark, world).where("year = 2016").collect()
    corners = [(0, 1), (1.5, 1), (1.5, 0.5), (0, 0.5), (0, 1)]
    assert box.ewkt == "SRID=4326;POLYGON((" + ", ".join(f"{x:.12f} {y:.12f}" for x, y in corners) + "))"


def test_flagged_fires_are_exported_whole(spark, world):
    rows = jobs.export_flagged_fires(spark, world).collect()
    inside = {(2015, 1), (2015, 2), (2016, 1), (2017, 1)}
    assert sorted((int(r.year), int(r["index"]), r.fire_started_in_forest_area) for r in rows) == sorted(
        (f[0], f[1], str(f[:2] in inside).lower()) for f in FIRES)

"""Country outlines from GeoJSON, and fire rows repaired with their help."""

from __future__ import annotations

import json

from treeline import jobs
from treeline.plans.countries import prepare_country_pieces
from treeline.plans.repair import repair_fire_rows
from treeline.sources.tables import COUNTRY_SCHEMA, FIRE_SCHEMA, load_country_outlines

SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]  # counter-clockwise
HOLE = [[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]]  # clockwise


def feature(name, code, kind, coordinates, **more):
    return {"type": "Feature", "properties": {"name": name, "iso_a2": code, "iso_a3": "AAA", "featurecla": "Country", **more},
            "geometry": {"type": kind, "coordinates": coordinates}}


def load(spark, folder, features):
    (folder / "features.json").write_text("\n".join(map(json.dumps, features)), encoding="utf-8")
    rows = load_country_outlines(spark, str(folder / "features.json"), str(folder)).collect()
    return sorted(((r.name, r.iso_a2, r.iso_a3, r.featurecla, [[[[v.x, v.y] for v in ring] for ring in part] for part in r.geom or []]) for r in rows), key=str)


def test_rings_are_turned_and_keep_their_first_vertex(spark, tmp_path):
    right = [SQUARE, HOLE]
    assert load(spark, tmp_path, [feature("A", "AA", "Polygon", [r[::-1] for r in right])])[0][4] == [right]
    flat = [[0, 0], [0.1, 0.3], [0.2, 0.6], [0.7, 2.1], [0, 0]]
    assert load(spark, tmp_path, [feature("A", "AA", "MultiPolygon", [[HOLE, SQUARE], [flat], [flat[::-1], flat]])])[0][4] == [
        [HOLE[::-1], SQUARE[::-1]], [flat], [flat[::-1], flat]]


def test_properties_and_coordinates_stay_exact(spark, tmp_path):
    odd = [[0.1, 1e-17], [179.99999999999997, -0.30000000000000004], [1 / 3, 2 / 3], [0.1, 1e-17]]
    named = [("Côte", "-99"), ("Côte", "NA"), ("B", "BB"), ("B", "BB"), ("", None)]
    rows = load(spark, tmp_path, [feature(n, c, "Polygon", [odd]) for n, c in named])
    assert sorted((r[:2] for r in rows), key=str) == sorted(named, key=str)
    assert all(r[4] == [[odd]] for r in rows)
    other = feature(None, None, "Point", [1, 2], NAME="C", ISO_A2="CC")
    assert load(spark, tmp_path, [other]) == [("C", "CC", "AAA", "Country", [])]


def test_country_jobs_read_the_loaded_table(spark, tmp_path):
    load(spark, tmp_path, [feature("France", "-99", "Polygon", [SQUARE[::-1], HOLE[::-1]])])
    area, = jobs.country_area_sqkm(spark, str(tmp_path)).collect()
    assert area.iso_a2 == "FR" and 180_000 < area.total_sqkm < 185_000


def test_fire_rows_get_their_coordinates_and_codes_back(spark):
    def shape(name, code, *rings):
        return name, code, "AAA", "Country", [[[(float(x), float(y)) for x, y in r] for r in rings]]

    def moved(ring, x, y):
        return [(a + x, b + y) for a, b in ring]

    shapes = spark.createDataFrame([shape("A", "AA", SQUARE, HOLE), shape("Namibia", "NA", moved(SQUARE, 20, 0)), shape("France", "-99", moved(SQUARE, 4, 0)),
                                    shape("Nowhere", "-99", moved(SQUARE, 40, 0))], COUNTRY_SCHEMA)
    # (longitude, latitude, filed code, filed name) -> (longitude, latitude, swapped, code)
    cases = [((1, 3, "AA", None), (1, 3, False, "AA")), ((3, 21, "NA", "Namibia"), (21, 3, True, "NA")), ((3, 21, None, "Namibia"), (21, 3, True, "NA")),
             ((3, 21, " na ", None), (21, 3, True, "NA")), ((3, 21, "XXX", "Xland"), (3, 21, False, None)), ((21, 3, None, None), (21, 3, False, "NA")),
             ((4, 2, None, None), (4, 2, False, "AA")), ((1.5, 1.5, None, None), (1.5, 1.5, False, None)), ((1, 1.5, None, None), (1, 1.5, False, "AA")),
             ((5, 5, "fr", None), (5, 5, False, "FR")), ((41, 1, "-99", "Nowhere"), (41, 1, False, None)), ((None, 2, "AA", None), (None, 2, False, "AA")),
             ((2, None, None, None), (2, None, False, None)), ((2, 5, "FR", None), (5, 2, True, "FR"))]
    names = FIRE_SCHEMA.names
    rows = [[{"year": 2010, "index": i, "longitude": x if x is None else float(x), "latitude": y if y is None else float(y), "country": c, "full_names": n}.get(k)
             for k in names] for i, ((x, y, c, n), _) in enumerate(cases)]
    found = repair_fire_rows(spark.createDataFrame(rows + rows[:3], FIRE_SCHEMA), shapes, prepare_country_pieces(shapes))
    assert found.columns == [*names, "swapped", "code"]
    got = found.orderBy("index").collect()
    assert [(r.longitude, r.latitude, r.swapped, r.code) for r in got] == [want for _, want in cases]
    assert [r.country for r in got] == [c for (_, _, c, _), _ in cases]

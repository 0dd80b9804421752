"""Places within a kilometre of each other, anywhere on earth, against the distance between all of them."""

from __future__ import annotations

import math
import random

from treeline.plans.fire_history import SPHERE_RADIUS_KM, near_places, with_cubes


def km(a, b):
    (x1, y1), (x2, y2) = ((math.radians(v) for v in p) for p in (a, b))
    return 2 * SPHERE_RADIUS_KM * math.asin(math.sqrt(math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2))


def test_near_places_at_the_pole_and_the_date_line(spark):
    rng = random.Random(9)
    centres = [(180.0, 12.0, 0.01), (-180.0, 12.0, 0.01), (0.0, 0.0, 0.01), (100.0, 89.995, 180.0), (-30.0, -65.0, 0.02)]
    places = sorted({(max(-180.0, min(180.0, x + rng.uniform(-w, w))), min(90.0, y + rng.uniform(-0.01, 0.005))) for x, y, w in centres for _ in range(40)})
    got = {tuple(r) for r in near_places(spark.createDataFrame(places, "longitude double, latitude double")).collect()}
    want = {(*a, *b) for a in places for b in places if km(a, b) <= 1}
    assert got == want and len(want) > 2 * len(places)
    assert any(a * c < 0 and abs(a) > 179 for a, _, c, _ in want)


def test_most_places_have_one_cube_within_reach(spark):
    """Copies for other cubes are what the search stores, so their number must stay small."""
    rng = random.Random(4)
    places = spark.createDataFrame([(rng.uniform(-180, 180), rng.uniform(-80, 80)) for _ in range(3000)], "longitude double, latitude double")
    assert with_cubes(places).count() == 3000
    assert with_cubes(places, around=True).count() < 2.2 * 3000

"""The nearest box of each point against a plain search, and in dense forest."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from treeline.operators import nearest

POINT = "year int, index long, x double, y double"
BOX = "year int, xmin double, ymin double, xmax double, ymax double"


@pytest.mark.parametrize("part_points", [500_000, 7])
def test_distances_match_a_plain_search(spark, monkeypatch, part_points):
    monkeypatch.setattr(nearest, "PART_POINTS", part_points)
    rng = random.Random(9)
    points = [(rng.choice([2010, 2011]), i, rng.uniform(-3, 3), rng.uniform(-3, 3)) for i in range(300)]
    points += [*points[:20], (2012, 900, 0.0, 0.0), (2010, 901, 50.0, 0.0), (None, 902, 0.0, 0.0), (2010, 903, None, 0.0), (2010, 904, 0.0, float("nan"))]
    boxes = [(rng.choice([2010, 2011, None]), x, y, x + rng.random() / 4, y + 1 / 32)
             for x, y in ((rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(150))]

    def distance(year, x, y):
        found = [math.sqrt(max(x0 - x, 0.0, x - x1) ** 2 + max(y0 - y, 0.0, y - y1) ** 2) for b, x0, y0, x1, y1 in boxes if b == year and b]
        return min((d for d in found if d <= 0.5), default=None)

    got = nearest.distance_to_boxes(spark.createDataFrame(points, POINT), spark.createDataFrame(boxes + boxes[:30], BOX), 0.5)
    want = [(i, distance(year, x, y)) for year, i, x, y in points if i < 903]
    assert sorted(((r["index"], r.distance_deg) for r in got.collect()), key=str) == sorted(want, key=str)


def test_many_fires_beside_dense_forest(spark):
    """Every one of 30,000 fires has 260,000 boxes in the half degree beside it: too many to compare each pair."""
    n = F.col("id")
    fires = spark.range(30_000).select(F.lit(2016).alias("year"), n.alias("index"), (n % 256 / 1024).alias("x"), (n / 2**16).alias("y"))
    boxes = spark.range(512 * 512).select(F.lit(2016).alias("year"), (0.5 + n % 512 / 1024).alias("xmin"), (F.floor(n / 512) / 512).alias("ymin")) \
        .withColumns({"xmax": F.col("xmin") + 1 / 2048, "ymax": F.col("ymin") + 1 / 512})
    got = nearest.distance_to_boxes(fires, boxes, 0.5)
    right = F.col("distance_deg") == 0.5 - F.col("index") % 256 / 1024
    assert got.agg(F.count_if(right), F.count(F.lit(1))).first() == (30_000, 30_000)

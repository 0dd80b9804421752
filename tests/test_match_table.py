"""The stored table of fires in forest: updates by late granules, restarts and repeated runs."""

from __future__ import annotations

import math
import os

import pytest
from treeline.plans import boxes, match_table
from treeline.sources.tables import FIRE_SCHEMA, RAW_SCANLINE_SCHEMA, SCANLINE_SCHEMA

RADIUS = 6371007.181


def lines(spark, granules):
    """One scanline a granule: forest from its west end to one degree east."""
    rows = [(y, g, "Percent_Tree_Cover", 0, (west, 1.0, 1.0, -1.0, 2, 1), [60.0, 0.0]) for y, g, west in granules]
    return spark.createDataFrame(rows, SCANLINE_SCHEMA)


def fires(spark, points):
    return spark.createDataFrame([(y, i, 0.5, x) + (None,) * (len(FIRE_SCHEMA) - 4) for y, i, x in points], FIRE_SCHEMA)


POINTS = [(2016, 1, 0.5), (2016, 2, 4.0), (2016, 3, 4.5), (2016, 3, 0.0), (2016, 4, 9.0), (2016, 5, None), (2017, 2, 4.5), (2016, 2, 4.0)]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def files(folder):
    return sorted(f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


def test_late_granules_add_only_their_own_matches(spark, tmp_path):
    store, points = str(tmp_path), fires(spark, POINTS)
    first = match_table.add_granules(spark, points, lines(spark, [(2016, 1, 0.0), (2016, 1, 0.0)]), store, late=False)
    assert rows(first) == [(2016, 1, False), (2016, 3, False)]
    both = lines(spark, [(2016, 1, 0.0), (2016, 2, 4.0), (2017, 3, 4.0)])
    expected = [(2016, 1, False), (2016, 2, True), (2016, 3, False), (2017, 2, True)]
    assert rows(match_table.add_granules(spark, points, both, store, late=True)) == expected
    recorded, stored = files(f"{store}/taken"), files(f"{store}/matches")
    assert rows(match_table.add_granules(spark, points, both, store, late=True)) == expected
    assert (files(f"{store}/taken"), files(f"{store}/matches")) == (recorded, stored)
    marks = spark.read.parquet(f"{store}/granules").select("year", "granule_id")
    assert rows(marks) == [(2016, 1), (2016, 2), (2017, 3)]


def test_a_stopped_refresh_is_made_up_for(spark, tmp_path, monkeypatch):
    store, points, granule = str(tmp_path), fires(spark, POINTS), lines(spark, [(2016, 1, 0.0)])
    with monkeypatch.context() as stopped:
        # The run stops after its boxes are stored and before their fires are looked up.
        stopped.setattr(match_table, "distinct_fire_ids", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            match_table.add_granules(spark, points, granule, store, late=False)
    assert rows(match_table.stored_matches(spark, store)) == []
    assert rows(match_table.add_granules(spark, points, granule, store, late=True)) == [(2016, 1, True), (2016, 3, True)]


def test_only_missing_granules_are_warped(spark, tmp_path):
    metre = RADIUS * math.pi / 180
    raw = spark.createDataFrame([(2016, g, band, 0, (0.0, metre, metre, -metre, 2, 1), "Byte", bytes([60, 0]))
                                 for g in (1, 2) for band in ("Percent_Tree_Cover", "Quality")], RAW_SCANLINE_SCHEMA)
    late = match_table.late_scanlines(spark, raw, lines(spark, [(2016, 1, 0.0)]), str(tmp_path / "warped")).collect()
    assert [(r.year, r.granule_id, r["values"][0]) for r in late] == [(2016, 2, 60.0)]

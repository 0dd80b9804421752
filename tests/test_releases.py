"""Monthly releases: earlier ones stay as published, stopped runs change nothing, late rows put earlier ones in forest."""

from __future__ import annotations

import datetime

import pytest

from treeline.plans import releases
from treeline.sources.tables import BOX_SCHEMA, FIRE_SCHEMA

JAN, FEB, MAR = (datetime.date(2016, m, 1) for m in (1, 2, 3))


def fires(spark, rows):
    """Fire rows from (index, longitude, month, day of arrival)."""
    return spark.createDataFrame([(2016, i, 0.5, x) + (None,) * (len(FIRE_SCHEMA) - 5) + (datetime.datetime(2016, m, d, 12),)
                                  for i, x, m, d in rows], FIRE_SCHEMA)


def flags(df):
    return sorted((r["index"], r.longitude, r.fire_started_in_forest_area) for r in df.collect())


def test_releases_stay_as_published(spark, tmp_path, monkeypatch):
    store, boxes = str(tmp_path), spark.createDataFrame([(2016, 1, 0, 0, 1, 0.0, 0.0, 1.0, 1.0, 50.0)], BOX_SCHEMA)
    early = [(1, 0.5, 1, 1), (1, 0.5, 1, 1), (2, 7.0, 1, 31), (3, 8.0, 2, 1)]
    releases.publish_releases(spark, fires(spark, early), boxes, store)
    january = [(1, 0.5, True), (2, 7.0, False)]
    february = [*january, (3, 8.0, False)]
    assert flags(releases.read_release(spark, store, JAN)) == january
    assert flags(releases.read_release(spark, store)) == february

    late = fires(spark, [*early, (2, 0.25, 3, 5), (4, 9.0, 3, 6)])
    with monkeypatch.context() as stopped:
        # The run stops after storing its rows and before recording its month.
        stopped.setattr(releases, "points_in_boxes", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            releases.publish_releases(spark, late, boxes, store)
    assert flags(releases.read_release(spark, store)) == february
    for _ in range(2):  # the second run finds nothing new
        releases.publish_releases(spark, late, boxes, store)
        assert flags(releases.read_release(spark, store)) == [(1, 0.5, True), (2, 0.25, True), (2, 7.0, True), (3, 8.0, False), (4, 9.0, False)]
    assert flags(releases.read_release(spark, store, FEB)) == february
    assert sorted(tuple(r) for r in releases.release_figures(spark, store).collect()) == [
        (JAN, 2016, 2, 1, 2, 0), (FEB, 2016, 3, 1, 1, 0), (MAR, 2016, 5, 3, 2, 1)]


def test_nothing_published_yet(spark, tmp_path):
    assert releases.read_release(spark, str(tmp_path)).isEmpty()
    assert releases.release_figures(spark, str(tmp_path)).isEmpty()

"""Burning periods that grow, join through a late row, and survive a stop."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from treeline.sources.tables import FIRE_SCHEMA
from treeline.streaming import episodes


def arrive(spark, base, *rows):
    """Add one file of fire rows from (index, day of January 2016, fire radiative power)."""
    full = [[{"year": 2016, "index": i, "longitude": 0.55, "latitude": -0.05, "acq_date": f"2016-01-{d:02}", "acq_time": "45", "frp": p}.get(n)
             for n in FIRE_SCHEMA.names] for i, d, p in rows]
    spark.createDataFrame(full, FIRE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/fire_detections.parquet")


def test_a_late_row_joins_what_it_connects(spark, tmp_path, monkeypatch):
    base, out, checkpoint = str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run():
        found = episodes.stream_fire_episodes(spark, base, out, checkpoint).orderBy("started_at").collect()
        assert {(r.cell_x, r.cell_y) for r in found} == {(5, -1)}
        return [(r.started_at.day, r.ended_at.day, r.fires, r.max_frp) for r in found]

    arrive(spark, base, (1, 1, 5.0), (1, 1, 5.0), (2, 11, None))
    assert run() == [(1, 1, 1, 5.0), (11, 11, 1, None)]
    arrive(spark, base, (1, 1, 5.0), (3, 17, 2.0), (4, 22, 1.0))
    assert run() == [(1, 1, 1, 5.0), (11, 11, 1, None), (17, 22, 2, 2.0)]
    arrive(spark, base, (5, 6, 9.0))
    with monkeypatch.context() as stopped:
        stopped.setattr(episodes, "upsert", lambda *_: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run()
    for _ in range(2):
        assert run() == [(1, 11, 3, 9.0), (17, 22, 2, 2.0)]

"""Stored results: box ingest with restarts, fire files by column name, quarantine, report and result files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from treeline import jobs
from treeline.operators import fire_rows
from treeline.plans import boxes, report
from treeline.sources.tables import SCANLINE_SCHEMA, read_fire_years

GT = dict(x0=10.0, y0=50.0, dx=0.25, dy=-0.25, width=4, height=1)


def lines(spark, granules):
    return spark.createDataFrame([(y, g, "Percent_Tree_Cover", 0, GT, [50.0, 0.0, 60.0, 70.0]) for y, g in granules],
                                 SCANLINE_SCHEMA)


def keys(df):
    return sorted((r.year, r.granule_id, r.col_start) for r in df.collect())


def test_ingest_restarts_after_a_stop_and_adds_nothing_twice(spark, tmp_path, monkeypatch):
    store, first = str(tmp_path), lines(spark, [(2016, 1), (2017, 1)])
    with monkeypatch.context() as stopped:
        # The run stops after writing boxes and before recording their granules.
        stopped.setattr(boxes, "granule_stats", lambda df: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            boxes.ingest_forest_boxes(spark, first, store)
    assert boxes.stored_boxes(spark, store).isEmpty()
    expected = [(2016, 1, 0), (2016, 1, 2), (2017, 1, 0), (2017, 1, 2)]
    assert keys(boxes.ingest_forest_boxes(spark, first, store)) == expected
    assert keys(boxes.ingest_forest_boxes(spark, first, store)) == expected
    more = lines(spark, [(2016, 1), (2016, 2), (2018, 1)])
    gate = spark.createDataFrame([(2016, True), (2018, False)], "year int, ok boolean")
    assert keys(boxes.ingest_forest_boxes(spark, more, store, completeness=gate)) == sorted(
        expected + [(2016, 2, 0), (2016, 2, 2)])
    marks = spark.read.parquet(f"{store}/granules").collect()
    assert sorted((m.year, m.granule_id, m.pixels, m.boxes) for m in marks) == [
        (2016, 1, 4, 2), (2016, 2, 4, 2), (2017, 1, 4, 2)]


def test_fire_files_load_by_column_name(spark, tmp_path):
    (tmp_path / "fires_2016.csv").write_text("id,latitude,longitude,country\n0,1.5,20.5,XA\n")
    (tmp_path / "fires_2017.csv").write_text("id,longitude,latitude,note\n0,21.5,2.5,new\n1,5,95,\n")
    fires = read_fire_years(spark, {y: str(tmp_path / f"fires_{y}.csv") for y in (2016, 2017)})
    got = sorted((r.year, r["index"], r.latitude, r.longitude, r.country, r.note) for r in fires.collect())
    assert got == [(2016, 0, 1.5, 20.5, "XA", None), (2017, 0, 2.5, 21.5, None, "new"), (2017, 1, 95.0, 5.0, None, None)]
    stored = fire_rows.store_fire_rows(fires, str(tmp_path / "store"))
    assert sorted((r.year, r["index"], r.valid) for r in stored.collect()) == [
        (2016, 0, True), (2017, 0, True), (2017, 1, False)]
    assert [r.latitude for r in spark.read.parquet(str(tmp_path / "store" / "quarantine")).collect()] == [95.0]


def test_report_files_keep_every_record(spark, tmp_path):
    odd = 'Land, "old"\nname'
    rows = spark.createDataFrame(
        [("XB", " b ", 2016, 1.0, 3.0, 100 / 3), ("XA", odd, 2016, 0.0, 0.0, None), ("XB", " b ", 2016, 1.0, 2.0, 50.0)],
        "iso_a2 string, full_name string, year int, forests_sqkm double, total_sqkm double, percentage_forest_cover double")
    unmatched = spark.createDataFrame([(2017, "XC", None)], "year int, iso_a2 string, full_name string")
    years = spark.createDataFrame([(2016,), (2017,), (2017,)], "year int")
    for _ in range(2):  # the second run replaces the files of the first
        report.write_report_files(rows, unmatched, years, str(tmp_path))
    got = {(r.year, r.file, r.record): r for r in report.read_report_files(spark, str(tmp_path)).collect()}
    assert sorted(got) == [(2016, "report", 0), (2016, "report", 1), (2016, "report", 2), (2016, "report", 3),
                           (2016, "unmatched", 0), (2017, "report", 0), (2017, "unmatched", 0), (2017, "unmatched", 1)]
    assert got[2016, "report", 0].text == "iso_a2,full_name,year,forests_sqkm,total_sqkm,percentage_forest_cover"
    assert got[2016, "report", 1].text == 'XA,"Land, ""old""\nname",2016,0.0,0.0,'
    first, last = got[2016, "report", 1], got[2016, "report", 3]
    assert (first.full_name, first.percentage_forest_cover) == (odd, None)
    assert (last.full_name, last.total_sqkm, last.percentage_forest_cover) == (" b ", 3.0, 100 / 3)
    assert got[2017, "unmatched", 1].text == "XC,,2017"


def test_removed_repeats_are_counted(spark):
    fires = spark.createDataFrame([(2016, 1), (2016, 1), (2016, 2), (None, 3), (None, 3)], "year int, index long")
    got = {r.year: (r.rows, r.removed) for r in fire_rows.removed_duplicates_per_year(fires).collect()}
    assert got == {2016: (3, 1), None: (2, 1)}


def test_stored_boxes_follow_the_scanline_files(spark, tmp_path):
    path = f"{tmp_path}/tile_rows.parquet"
    lines(spark, [(2016, 1)]).write.parquet(path)
    assert jobs.build_forest_boxes(spark, str(tmp_path)).count() == 2
    lines(spark, [(2016, 2)]).write.mode("append").parquet(path)
    assert jobs.build_forest_boxes(spark, str(tmp_path)).agg(F.count_distinct("granule_id")).first()[0] == 2

"""Hand-worked small cases: runs, boxes, flags, report rules and granule checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from treeline.operators import raster
from treeline.plans import boxes as box_plans
from treeline.plans import report
from treeline.sources.tables import FIRE_SCHEMA, SCANLINE_SCHEMA

NAN = float("nan")
GT = dict(x0=10.0, y0=50.0, dx=0.25, dy=-0.25, width=6, height=2)

RUN_CASES = [
    ([0, 30, 45, 29, 80, 80], [(1, 3, 29.0), (4, 6, 80.0)]),
    ([50, 50, 50, 50, 50, 50], [(0, 6, 50.0)]),
    ([200, 200, 0, 29, -200, 10], []),
    ([30, 200, 30, 200, 30, 200], [(0, 1, 200.0), (2, 3, 200.0), (4, 5, 200.0)]),
    ([0, 0, 0, 0, 0, 99], [(5, 6, 99.0)]),
    ([101, 253, 200, 0, 0, 0], [(0, 2, 200.0)]),
    ([40, NAN, 40, 0, 0, 0], [(0, 1, NAN), (2, 3, 0.0)]),
    ([], []),
]


def scanlines(spark, rows):
    data = [(2016, 0, "Percent_Tree_Cover", r, GT, [float(v) for v in vals]) for r, vals in enumerate(rows)]
    return spark.createDataFrame(data, SCANLINE_SCHEMA)


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("values,expected", RUN_CASES)
def test_forest_runs(spark, values, expected):
    got = sorted((r.col_start, r.col_end, r.tree_cover)
                 for r in raster.forest_runs(scanlines(spark, [values])).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:2] == e[:2] and same(g[2], e[2])


def test_run_lengths_sum_to_forest_pixels(spark):
    rows = [v for v, _ in RUN_CASES]
    lines = scanlines(spark, rows)
    runs = raster.forest_runs(lines).groupBy("row").agg(F.sum(F.col("col_end") - F.col("col_start")).alias("n"))
    mask = raster.forest_mask(lines).select("row", F.size(F.filter("mask", lambda m: m)).alias("m"))
    joined = mask.join(runs, "row", "left").fillna(0, ["n"]).collect()
    assert all(r.m == r.n for r in joined)


def fires_df(spark, rows):
    full = []
    for idx, lon, lat in rows:
        full.append((2016, idx, lat, lon, 300.0, 1.0, 1.0, "2016-05-01", "1200", "T", "MODIS", 50, "6.1",
                     290.0, 10.0, "D", "XA", "Somewhere", None))
    return spark.createDataFrame(full, FIRE_SCHEMA)


def test_report_rules(spark):
    names = spark.createDataFrame(
        [(2016, "FR", "France"), (2016, "NA", "Namibia"), (2016, "XA", "Bare"), (2016, "XB", "Old name"),
         (2016, "XB", "New name"), (2016, "XC", "Unmapped"), (2016, "XZ", "Zero area")],
        "year int, iso_a2 string, full_name string")
    shape_rows = spark.createDataFrame(
        [("FR", 1000.0), ("NA", 500.0), ("XA", 400.0), ("XB", 100.0), ("XZ", 0.0)], "iso_a2 string, total_sqkm double")
    forest = spark.createDataFrame([(2016, "FR", 100.0), (2016, "NA", 25.0), (2016, "XB", 5.0)],
                                   "year int, iso_a2 string, forests_sqkm double")
    got = {(r.iso_a2, r.full_name): r.percentage_forest_cover
           for r in report.assemble_report(names, shape_rows, forest).collect()}
    assert got == {("FR", "France"): 10.0, ("NA", "Namibia"): 5.0, ("XA", "Bare"): 0.0,
                   ("XB", "Old name"): 5.0, ("XB", "New name"): 5.0, ("XZ", "Zero area"): None}


def test_split_unmatched_keeps_every_outline_row(spark):
    names = spark.createDataFrame([(2016, "XB", "Two outlines"), (2016, "XC", "No outline"), (2016, "XD", "No forest")],
                                  "year int, iso_a2 string, full_name string")
    shape_rows = spark.createDataFrame([("XB", 100.0), ("XB", 300.0), ("XD", 50.0)], "iso_a2 string, total_sqkm double")
    forest = spark.createDataFrame([(2016, "XB", 20.0), (2015, "XD", 7.0)], "year int, iso_a2 string, forests_sqkm double")
    matched, unmatched = report.split_unmatched(report.join_country_areas(names, shape_rows, forest))
    filled = report.percentage_forest_cover(report.fill_missing_forest(matched))
    got = sorted((r.iso_a2, r.total_sqkm, r.forests_sqkm, r.percentage_forest_cover) for r in filled.collect())
    assert got == [("XB", 100.0, 20.0, 20.0), ("XB", 300.0, 20.0, 20.0 / 3), ("XD", 50.0, 0.0, 0.0)]
    assert [(r.iso_a2, r.full_name) for r in unmatched.collect()] == [("XC", "No outline")]


def test_report_names_repair_namibia_and_keep_codes_as_stored(spark):
    rows = [(2016, 1, None, "Namibia"), (2016, 2, "XXX", "Long code"), (2016, 3, None, "Nowhere"),
            (2016, 4, " CV", "Corvania"), (2016, 5, "cv", "Corvania"), (2016, 6, "FR", "France")]
    data = [(y, i, 0.0, 0.0, 300.0, 1.0, 1.0, "2016-01-01", "0000", "T", "MODIS", 50, "6", 290.0, 1.0, "D", c, n, None)
            for y, i, c, n in rows]
    got = {(r.iso_a2, r.full_name) for r in report.report_country_names(spark.createDataFrame(data, FIRE_SCHEMA)).collect()}
    assert got == {("NA", "Namibia"), ("cv", "Corvania"), ("FR", "France")}


def test_scanlines_are_not_shuffled_to_leave_out_finished_granules(spark):
    lines = scanlines(spark, [[50] * 6, [0] * 6])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for done, left in ([(2016, 1)], 2), ([(2016, 0), (2016, 0)], 0):
            new = box_plans.without_granules(lines, spark.createDataFrame(done, "year int, granule_id long"))
            assert new.count() == left
            assert "SortMergeJoin" not in new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

"""Forest boxes: from warped scanlines to a stored, year-partitioned box table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.operators import granules, raster
from treeline.operators.sizes import broadcast_up_to
from treeline.sources.tables import BOX_SCHEMA, read_if_present

BOX_COLUMNS = ["year", "granule_id", "row", "col_start", "col_end",
               "xmin", "ymin", "xmax", "ymax", "tree_cover"]
# Granules (a year and an id) are broadcast up to so many rows.
MAX_BROADCAST_GRANULES = 1_000_000
# One row per finished granule of a stored box table.
MARK_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("granule_id", T.LongType()),
    T.StructField("pixels", T.LongType()), T.StructField("forest_pixels", T.LongType()),
    T.StructField("boxes", T.LongType()), T.StructField("run", T.StringType()),
])


def build_forest_boxes(scanlines: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Forest boxes of every granule, one per maximal horizontal run of forest pixels.

    Every stored scanline counts, so a granule stored twice yields its boxes
    twice (years whose granules cover the land twice are corrected later, by
    halving areas). ``done`` optionally lists ``(year, granule_id)`` pairs
    already converted by an earlier run; their scanlines are skipped with a
    left anti join before any pixel is read.
    """
    lines = raster.tree_cover_scanlines(scanlines)
    if done is not None:
        lines = lines.join(done.select("year", "granule_id").distinct(), ["year", "granule_id"], "left_anti")
    return raster.forest_boxes(lines).select(*BOX_COLUMNS)


def granule_stats(scanlines: DataFrame) -> DataFrame:
    """Pixels read, forest pixels and boxes found per granule, including granules with no boxes.

    Computed per scanline with array functions, then summed per granule: one
    small aggregation, no join back to the box table.
    """
    lines = raster.tree_cover_scanlines(scanlines)
    # The mask gets its own projection so that each pixel is classified once.
    masked = lines.select("year", "granule_id", F.size("values").alias("pixels"),
                          F.transform("values", lambda v: raster.is_forest(v)).alias("_mask"))
    per_row = masked.select(
        "year", "granule_id", "pixels",
        F.size(F.filter("_mask", lambda m: m)).alias("forest_pixels"),
        F.size(raster.runs_of_mask(F.col("_mask"))).alias("boxes"))
    return per_row.groupBy("year", "granule_id").agg(
        F.sum("pixels").cast("long").alias("pixels"),
        F.sum("forest_pixels").cast("long").alias("forest_pixels"),
        F.sum("boxes").cast("long").alias("boxes"))


def done_granules(log: DataFrame) -> DataFrame:
    """Granules whose box extraction finished: a 'boxes' row with status 'done'."""
    return (log.where((F.col("stage") == "boxes") & (F.col("status") == "done"))
               .select("year", "granule_id").distinct())


def ingest_year_report(completeness: DataFrame, stats: DataFrame, done: DataFrame) -> DataFrame:
    """One line per year of a box-ingest run: the download gate, the work found and what is left.

    ``completeness`` is the per-year file check (``found``, ``expected``,
    ``ok``), ``stats`` is :func:`granule_stats` and ``done`` lists granules
    whose box extraction the processing log marks done. Per year: granules
    with scanlines, pixels read, forest pixels and boxes found, how many of
    those granules are already done and how many a resumed run would still
    process. Every input is first reduced to one row per year (partial
    aggregation), so the joins are between tiny tables; years present in any
    input appear, with 0 for missing counts.
    """
    per_year = stats.groupBy("year").agg(
        F.count(F.lit(1)).alias("granules"), F.sum("pixels").alias("pixels"),
        F.sum("forest_pixels").alias("forest_pixels"), F.sum("boxes").alias("boxes"))
    present = stats.select("year", "granule_id")
    done_n = (present.join(done.select("year", "granule_id").distinct(), ["year", "granule_id"], "left_semi")
                     .groupBy("year").agg(F.count(F.lit(1)).alias("granules_done")))
    gate = completeness.select("year", "found", "expected", "ok")
    out = gate.join(per_year, "year", "full").join(done_n, "year", "left")
    zero = F.lit(0).cast("long")
    n_granules = F.coalesce(F.col("granules"), zero)
    finished = F.coalesce(F.col("granules_done"), zero)
    return out.select(
        "year", F.coalesce(F.col("found"), zero).alias("found"), "expected", F.coalesce(F.col("ok"), F.lit(False)).alias("ok"),
        n_granules.alias("granules"), F.coalesce(F.col("pixels"), zero).cast("long").alias("pixels"),
        F.coalesce(F.col("forest_pixels"), zero).cast("long").alias("forest_pixels"),
        F.coalesce(F.col("boxes"), zero).cast("long").alias("boxes"),
        finished.alias("granules_done"), (n_granules - finished).alias("granules_to_run"))


def finished_runs(spark: SparkSession, store: str) -> set[str]:
    """The runs below ``store`` that have recorded their granules."""
    return {r.run for r in read_if_present(spark, f"{store}/granules", MARK_SCHEMA).select("run").distinct().collect()}


def stored_boxes(spark: SparkSession, store: str, runs: Iterable[str] | None = None) -> DataFrame:
    """The boxes of the given or of all finished runs below ``store``; what a stopped run left behind is not among them."""
    folders = [f"{store}/boxes/run={run}" for run in (finished_runs(spark, store) if runs is None else runs)]
    if not folders:
        return spark.createDataFrame([], BOX_SCHEMA)
    return spark.read.schema(BOX_SCHEMA).option("basePath", f"{store}/boxes").parquet(*folders).select(*BOX_COLUMNS)


def without_granules(scanlines: DataFrame, done: DataFrame) -> DataFrame:
    """The scanlines of granules that ``done`` does not list.

    Scanlines are by far the larger side: they are read where they lie, not shuffled.
    """
    done = broadcast_up_to(done.distinct().toDF("_year", "_granule"), MAX_BROADCAST_GRANULES)
    return scanlines.join(done, F.col("year").eqNullSafe(F.col("_year"))
                          & F.col("granule_id").eqNullSafe(F.col("_granule")), "left_anti")


def ingest_forest_boxes(spark: SparkSession, scanlines: DataFrame, store: str, skip: DataFrame | None = None,
                        completeness: DataFrame | None = None) -> DataFrame:
    """Add the boxes of new granules to a stored box table; returns the whole table.

    1. Granules that an earlier run finished, or that ``skip`` lists, are left
       out. With ``completeness`` (``year``, ``ok``), so are years whose
       downloads are not complete.
    2. The other granules' boxes go to a new folder of this run, by year.
    3. Only then are the granules recorded as done, in one file, with the pixels
       read and boxes found in each.

    Boxes count once their granules are recorded. A run that stops earlier leaves
    a folder that nobody reads, and the next run starts those granules again.
    """
    done = read_if_present(spark, f"{store}/granules", MARK_SCHEMA).select("year", "granule_id")
    if skip is not None:
        done = done.union(skip.select("year", "granule_id"))
    lines = without_granules(scanlines, done)
    if completeness is not None:
        lines = lines.join(completeness.where("ok").select("year").distinct(), "year", "left_semi")
    run = f"r{uuid.uuid4().hex}"
    build_forest_boxes(lines).write.partitionBy("year").parquet(f"{store}/boxes/run={run}")
    marks = granule_stats(lines).withColumn("run", F.lit(run))
    marks.select(*MARK_SCHEMA.names).repartition(1).write.mode("append").parquet(f"{store}/granules")
    return stored_boxes(spark, store)


# Reference SQL (DuckDB) for the oracle tests; see treeline.operators.raster.
GRANULE_STATS_SQL = "WITH" + raster.TREE_COVER_PIXELS_CTE + """,
per_granule AS (
  SELECT year, granule_id, CAST(sum(len("values")) AS BIGINT) AS pixels,
         CAST(sum(len(list_filter("values", lambda v: coalesce(v >= 30 AND v <> 200 AND NOT isnan(v), false)))) AS BIGINT)
           AS forest_pixels
  FROM tile_rows WHERE band = 'Percent_Tree_Cover' GROUP BY year, granule_id
),
box_counts AS (SELECT year, granule_id, count(*) AS n FROM boxes GROUP BY year, granule_id)
SELECT p.year, p.granule_id, p.pixels, p.forest_pixels, CAST(coalesce(b.n, 0) AS BIGINT) AS boxes
FROM per_granule p LEFT JOIN box_counts b ON p.year = b.year AND p.granule_id = b.granule_id
"""

RESUME_BOX_INGEST_SQL = "WITH" + raster.TREE_COVER_PIXELS_CTE + """
SELECT b.year, b.granule_id, b."row", b.col_start, b.col_end, b.xmin, b.ymin, b.xmax, b.ymax, b.tree_cover
FROM boxes b
WHERE NOT EXISTS (SELECT 1 FROM granule_log l WHERE l.stage = 'boxes' AND l.status = 'done'
                  AND l.year = b.year AND l.granule_id = b.granule_id)
"""

INGEST_YEAR_REPORT_SQL = """
WITH stats AS (""" + GRANULE_STATS_SQL + """),
gate AS (""" + granules.GRANULE_COMPLETENESS_SQL + """),
per_year AS (SELECT year, count(*) AS granules, sum(pixels) AS pixels, sum(forest_pixels) AS forest_pixels,
                    sum(boxes) AS boxes FROM stats GROUP BY year),
done AS (SELECT DISTINCT year, granule_id FROM granule_log WHERE stage = 'boxes' AND status = 'done'),
done_n AS (SELECT s.year, count(*) AS granules_done FROM stats s
           WHERE EXISTS (SELECT 1 FROM done d WHERE d.year = s.year AND d.granule_id = s.granule_id) GROUP BY s.year)
SELECT coalesce(g.year, p.year) AS year, CAST(coalesce(g.found, 0) AS BIGINT) AS found, g.expected,
       coalesce(g.ok, false) AS ok, CAST(coalesce(p.granules, 0) AS BIGINT) AS granules,
       CAST(coalesce(p.pixels, 0) AS BIGINT) AS pixels, CAST(coalesce(p.forest_pixels, 0) AS BIGINT) AS forest_pixels,
       CAST(coalesce(p.boxes, 0) AS BIGINT) AS boxes, CAST(coalesce(d.granules_done, 0) AS BIGINT) AS granules_done,
       CAST(coalesce(p.granules, 0) - coalesce(d.granules_done, 0) AS BIGINT) AS granules_to_run
FROM gate g FULL JOIN per_year p ON g.year = p.year
LEFT JOIN done_n d ON d.year = coalesce(g.year, p.year)
"""

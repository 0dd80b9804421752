"""A stored table of the fires in forest that is brought up to date when granules arrive late.

The folder that holds the box table also holds the matches. Both grow by runs:
each adds a folder of its own, partitioned by year, and then one record. Rows
count once their run is recorded, so a run that stops halfway changes nothing
and is simply started again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.operators.raster import TREE_COVER_BAND
from treeline.operators.warp import decode_scanlines, reproject_raster
from treeline.plans.boxes import finished_runs, ingest_forest_boxes, stored_boxes
from treeline.plans.fires import distinct_fire_ids
from treeline.sources.tables import read_if_present

MATCH_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("index", T.LongType()), T.StructField("late", T.BooleanType())])
# Which run of matches took in the boxes of which run.
TAKEN_SCHEMA = T.StructType([T.StructField("box_run", T.StringType()), T.StructField("run", T.StringType())])


def stored_matches(spark: SparkSession, store: str) -> DataFrame:
    """``(year, index, late)`` of every fire id found in forest so far."""
    runs = read_if_present(spark, f"{store}/taken", TAKEN_SCHEMA).select("run").distinct().collect()
    if not runs:
        return spark.createDataFrame([], MATCH_SCHEMA)
    return spark.read.schema(MATCH_SCHEMA).option("basePath", f"{store}/matches") \
        .parquet(*[f"{store}/matches/run={r.run}" for r in runs]).select(*MATCH_SCHEMA.names)


def refresh_matches(spark: SparkSession, fires: DataFrame, store: str, late: bool) -> DataFrame:
    """Take in the boxes that were stored since the last refresh; returns the whole match table.

    Fires meet only those boxes, and ids already in the table stay as they are.
    New ones are marked with ``late``.
    """
    taken = {r.box_run for r in read_if_present(spark, f"{store}/taken", TAKEN_SCHEMA).select("box_run").collect()}
    new = sorted(finished_runs(spark, store) - taken)
    if new:
        run = f"r{uuid.uuid4().hex}"
        found = distinct_fire_ids(fires, stored_boxes(spark, store, new))
        found.join(stored_matches(spark, store), ["year", "index"], "left_anti").withColumn("late", F.lit(late)) \
            .write.partitionBy("year").parquet(f"{store}/matches/run={run}")
        spark.createDataFrame([(box_run, run) for box_run in new], TAKEN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/taken")
    return stored_matches(spark, store)


def late_scanlines(spark: SparkSession, raw: DataFrame, scanlines: DataFrame, path: str) -> DataFrame:
    """The granules of ``raw`` that ``scanlines`` lacks, warped to longitude and latitude and stored at ``path``."""
    known = scanlines.select("year", "granule_id").distinct()
    missing = raw.where(F.col("band") == TREE_COVER_BAND).join(known, ["year", "granule_id"], "left_anti")
    reproject_raster(decode_scanlines(missing)).write.mode("overwrite").parquet(path)
    return spark.read.schema(scanlines.schema).parquet(path)


def add_granules(spark: SparkSession, fires: DataFrame, scanlines: DataFrame, store: str, late: bool) -> DataFrame:
    """Convert the granules that the store does not have yet and bring its match table up to date."""
    ingest_forest_boxes(spark, scanlines, store)
    return refresh_matches(spark, fires, store, late)

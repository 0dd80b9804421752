"""Monthly releases of the flagged fires that stay readable as they were published.

A release holds every distinct fire row that had arrived by the end of its month.
It is not stored as a copy of everything: each month adds the rows that arrived in
it and the fire ids that it put in forest. A release is read by putting its month
and all earlier ones together, so storage grows with the data, not with the number
of releases. Months count once they are recorded, all of a run in one small file;
a run that stops earlier leaves the last release as it was.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.operators.raster import TREE_COVER_PIXELS_CTE
from treeline.operators.spatial import points_in_boxes
from treeline.plans.fires import FLAG, flag_fires
from treeline.sources.tables import FIRE_SCHEMA, read_if_present

RELEASED = T.StructField("released", T.DateType())
ROW_SCHEMA = T.StructType([*FIRE_SCHEMA.fields, RELEASED])
ID_SCHEMA = T.StructType([*FIRE_SCHEMA.fields[:2], RELEASED])
PUBLISHED_SCHEMA = T.StructType([RELEASED, T.StructField("run", T.StringType())])
_DAY_MICROS = 86_400_000_000


def month_of(moment: Column) -> Column:
    """The first day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(moment) / _DAY_MICROS).cast("int")), "month")


def _stored(spark: SparkSession, store: str, name: str, schema: T.StructType, released: datetime.date | None) -> DataFrame:
    published = read_if_present(spark, f"{store}/published", PUBLISHED_SCHEMA)
    if released is not None:
        published = published.where(F.col("released") <= F.lit(released))
    runs = sorted(r.run for r in published.select("run").distinct().collect())
    if not runs:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{store}/{name}").parquet(*[f"{store}/{name}/run={run}" for run in runs])
    return (rows if released is None else rows.where(F.col("released") <= F.lit(released))).select(*schema.names)


def read_release(spark: SparkSession, store: str, released: datetime.date | None = None) -> DataFrame:
    """Every fire row of a release with its forest flag; the latest release if none is named."""
    rows, ids = (_stored(spark, store, name, schema, released) for name, schema in (("rows", ROW_SCHEMA), ("ids", ID_SCHEMA)))
    return flag_fires(rows.drop("released"), ids).select(*FIRE_SCHEMA.names, FLAG)


def publish_releases(spark: SparkSession, fires: DataFrame, boxes: DataFrame, store: str) -> None:
    """Publish a release for each month with new rows, later than the last one published."""
    last = read_if_present(spark, f"{store}/published", PUBLISHED_SCHEMA).agg(F.max("released")).first()[0]
    new = fires.select(*FIRE_SCHEMA.names).distinct().withColumn("released", month_of(F.col("loaded_at")))
    if last is not None:
        new = new.where(F.col("released") > F.lit(last))
    run = f"r{uuid.uuid4().hex}"
    # Rebalancing gives each month few files, and a month with very many rows several tasks.
    new.hint("rebalance", "released").write.partitionBy("released").parquet(f"{store}/rows/run={run}")
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{store}/rows/run={run}")
    hits = points_in_boxes(rows.select("year", "index", "longitude", "latitude", "released"), boxes.select("year", "xmin", "ymin", "xmax", "ymax"),
                           point_cols=("longitude", "latitude"))
    known = _stored(spark, store, "ids", ID_SCHEMA, None).select("year", "index")
    hits.groupBy("year", "index").agg(F.min("released").alias("released")).join(known, ["year", "index"], "left_anti") \
        .hint("rebalance", "released").write.partitionBy("released").parquet(f"{store}/ids/run={run}")
    rows.select("released").distinct().withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{store}/published")


def release_figures(spark: SparkSession, store: str) -> DataFrame:
    """Per release and filed year with new rows: all fires and those in forest, the rows added, and earlier rows that late ones put in forest.

    A row is in forest from the release in which it and its id's first hit are both
    there, so each row counts in two months at most and running sums give the rest.
    """
    since = _stored(spark, store, "ids", ID_SCHEMA, None).withColumnRenamed("released", "since")
    rows = _stored(spark, store, "rows", ROW_SCHEMA, None).select("year", "index", "released").join(since, ["year", "index"], "left")
    events = rows.select("year", F.inline(F.array(
        F.struct("released", F.lit(1).alias("added"), F.lit(0).alias("flagged"), F.lit(0).alias("reflagged")),
        F.struct(F.when(F.col("since").isNotNull(), F.greatest("released", "since")).alias("released"), F.lit(0).alias("added"),
                 F.lit(1).alias("flagged"), (F.col("since") > F.col("released")).cast("int").alias("reflagged")))))
    monthly = events.where(F.col("released").isNotNull()).groupBy("released", "year").agg(*[F.sum(c).alias(c) for c in ("added", "flagged", "reflagged")])
    so_far = Window.partitionBy("year").orderBy("released")
    return monthly.select("released", "year", F.sum("added").over(so_far).alias("fires"), F.sum("flagged").over(so_far).alias("in_forest"), "added", "reflagged")


# Reference SQL (DuckDB): every release counted anew over all rows that had arrived.
RELEASE_FIGURES_SQL = "WITH" + TREE_COVER_PIXELS_CTE + """,
arrived AS (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM (SELECT DISTINCT * FROM fire_detections)),
hits AS (
  SELECT a.year, a."index", min(month) AS since FROM arrived a
  JOIN boxes b ON a.year = b.year AND a.longitude BETWEEN b.xmin AND b.xmax AND a.latitude BETWEEN b.ymin AND b.ymax GROUP BY ALL
),
flagged AS (SELECT a.year, a.month, h.since FROM arrived a LEFT JOIN hits h ON a.year = h.year AND a."index" = h."index"),
releases AS (SELECT DISTINCT month AS released, year FROM arrived)
SELECT r.released, r.year, count(*) AS fires, count(*) FILTER (WHERE since <= released) AS in_forest,
       count(*) FILTER (WHERE month = released) AS added, count(*) FILTER (WHERE month < released AND since = released) AS reflagged
FROM releases r JOIN flagged f ON f.year = r.year AND f.month <= r.released GROUP BY ALL
"""

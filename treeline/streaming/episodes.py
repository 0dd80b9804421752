"""Burning periods of every place, kept up to date as fire detections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.functions.timefmt import acquired_at
from treeline.operators.spatial import usable_point
from treeline.sources.tables import FIRE_NAMES
from treeline.sources.versions import read_version, upsert
from treeline.streaming.jobs import _acquired_sql, _run, read_stream

CELL = ["cell_x", "cell_y"]
LONGEST_GAP = "INTERVAL 120 HOURS"
EPISODE_SCHEMA = T.StructType([
    T.StructField("cell_x", T.IntegerType()), T.StructField("cell_y", T.IntegerType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()), T.StructField("fires", T.LongType()), T.StructField("max_frp", T.DoubleType())])


def join_episodes(episodes: DataFrame) -> DataFrame:
    """Put together the episodes of a cell that lie at most ``LONGEST_GAP`` apart.

    Detections inside an episode follow each other closely, so only its first and
    last moment matter for what joins it; a single detection is an episode, too.
    """
    order = Window.partitionBy(*CELL).orderBy("started_at", "ended_at")
    burnt_until = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("started_at") > burnt_until + F.expr(LONGEST_GAP), F.lit(True))
    return episodes.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(order)) \
        .groupBy(*CELL, "number").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                      F.sum("fires").alias("fires"), F.max("max_frp").alias("max_frp")).select(*EPISODE_SCHEMA.names)


def single_fires(fires: DataFrame) -> DataFrame:
    """Each fire row with a place and a time as an episode of its own, on cells of a tenth of a degree."""
    x, y = F.col("longitude"), F.col("latitude")
    return fires.withColumn("at", acquired_at()).where(usable_point(x, y) & F.col("at").isNotNull()).select(
        F.floor(x * 10).cast("int").alias("cell_x"), F.floor(y * 10).cast("int").alias("cell_y"), F.col("at").alias("started_at"),
        F.col("at").alias("ended_at"), F.lit(1).cast("long").alias("fires"), F.col("frp").alias("max_frp"))


def stream_fire_episodes(spark: SparkSession, base_dir: str, out: str, checkpoint: str) -> DataFrame:
    """One row per burning period of a cell: a longest series of detections each at most five days after the one before.

    Exact repeats are dropped by the stream's own state. Each batch joins its
    fires with the stored episodes of their cells, and one new version of the
    table takes the place of all those cells' episodes. So a row counts however
    late it arrives, and a batch that is replayed after a stop counts once.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out}/arrived={batch_id}")
        arrived = session.read.schema(EPISODE_SCHEMA).parquet(f"{out}/arrived={batch_id}")
        stored = read_version(session, out, EPISODE_SCHEMA).join(arrived.select(*CELL).distinct(), CELL, "left_semi")
        upsert(join_episodes(stored.select(*EPISODE_SCHEMA.names).union(arrived)), out, batch_id, CELL)

    fires = single_fires(read_stream(spark, base_dir, "fire_detections").dropDuplicates(FIRE_NAMES))
    _run(fires.writeStream.foreachBatch(step), checkpoint)
    return read_version(spark, out, EPISODE_SCHEMA)


# Reference SQL (DuckDB): all distinct rows in order, cut at every long gap.
STREAM_FIRE_EPISODES_SQL = f"""
WITH timed AS (SELECT *, {_acquired_sql()} AS t FROM (SELECT DISTINCT * FROM fire_detections)),
placed AS (SELECT CAST(floor(longitude * 10) AS INTEGER) AS cell_x, CAST(floor(latitude * 10) AS INTEGER) AS cell_y, t, frp
           FROM timed WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND t IS NOT NULL),
cut AS (SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 120 HOURS, true) AS begins FROM placed WINDOW w AS (PARTITION BY cell_x, cell_y ORDER BY t)),
numbered AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY cell_x, cell_y ORDER BY t) AS number FROM cut)
SELECT cell_x, cell_y, min(t) AS started_at, max(t) AS ended_at, count(*) AS fires, max(frp) AS max_frp
FROM numbered GROUP BY cell_x, cell_y, number
"""

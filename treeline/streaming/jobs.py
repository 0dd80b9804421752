"""Streaming versions of the fire, granule and box jobs.

Sources are file streams over a table folder (new Parquet files are new
rows). Every job keeps its progress in a checkpoint folder, so a restart
resumes after the last committed micro-batch; sinks are either Spark's
exactly-once file sink or ``foreachBatch`` writers that overwrite one folder
per batch id, so a batch replayed after a failure replaces its own output
instead of adding to it. Folders must be on storage shared by the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.functions.codes import repaired_code
from treeline.functions.timefmt import acquired_at, micros_between
from treeline.operators.raster import TREE_COVER_BAND
from treeline.operators.spatial import POINT_CELL_DEG, cell_of, covered_by, explode_extent, usable_point
from treeline.plans.boxes import build_forest_boxes
from treeline.session import checkpoint_root
from treeline.sources.tables import BOX_SCHEMA, FIRE_NAMES, FIRE_SCHEMA, LOG_SCHEMA, TABLE_SCHEMAS, read_if_present
from treeline.sources.versions import read_version, upsert

MOST_BATCHES = 4
LATE_DAYS = 30
LATE_SCHEMA = T.StructType([*FIRE_SCHEMA.fields, T.StructField("delay_days", T.DoubleType())])
COUNTS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("code", T.StringType()),
                              T.StructField("fires", T.LongType())])
_DAY_MICROS = 86_400_000_000


def read_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream the table ``<base_dir>/<name>.parquet``, one file or a folder of files, with its declared schema.

    The table is taken in at most ``MOST_BATCHES`` batches however many files it
    has. Each batch has work of its own, such as reading what is stored so far, so
    with a batch for every file the work would grow with the square of the table.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    files = len(read_if_present(spark, path, TABLE_SCHEMAS[name]).inputFiles())
    # A streamed path may be a single file only if it is a pattern; this one matches nothing but the name itself.
    return (spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", max(1, math.ceil(files / MOST_BATCHES)))
            .parquet(f"{path[:-1]}[t]"))


def _run(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (restartable via the checkpoint)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _prepare(spark: SparkSession, out: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Create the folder of a batch table, so that it can be read before or without any row."""
    spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(*partition_by).parquet(f"{out}/batch=-1")


def read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The rows of all batch folders below ``out``; none if every batch was empty."""
    return spark.read.schema(schema).option("basePath", out).parquet(f"{out}/batch=*").select(*schema.names)


# --- fire flags ---------------------------------------------------------------------

def flag_by_own_point(fires: DataFrame, boxes: DataFrame, cell_deg: float = POINT_CELL_DEG) -> DataFrame:
    """Each fire row with ``in_forest``: does its own point lie in a box of its year?

    Stateless, so it works on a stream. The distinct boxes that touch a grid cell
    are put together in one row, so a fire meets one row at most: one join, no
    repeats however many boxes cover it, and later rows never change emitted ones.
    These rows are stored once, not made again for every batch.
    """
    checkpoint_root(fires.sparkSession)
    lon, lat = F.col("longitude"), F.col("latitude")
    ok = usable_point(lon, lat)
    cells = explode_extent(boxes.select("year", "xmin", "ymin", "xmax", "ymax"), cell_deg) \
        .groupBy(F.col("year").alias("_by"), "cell_x", "cell_y").agg(F.collect_set(F.struct("xmin", "ymin", "xmax", "ymax")).alias("_boxes")).checkpoint()
    here = ((F.col("year") == F.col("_by")) & (F.when(ok, cell_of(lon, cell_deg)) == F.col("cell_x"))
            & (F.when(ok, cell_of(lat, cell_deg)) == F.col("cell_y")))
    inside = F.exists("_boxes", lambda b: covered_by(lon, lat, b["xmin"], b["ymin"], b["xmax"], b["ymax"]))
    return fires.join(cells, here, "left").select(*fires.columns, F.coalesce(inside, F.lit(False)).alias("in_forest"))


def stream_fire_flags(spark: SparkSession, base_dir: str, boxes: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Flag arriving fire rows against a fixed box table; append to a year-partitioned table."""
    flagged = flag_by_own_point(read_stream(spark, base_dir, "fire_detections"), boxes)
    _run(flagged.writeStream.format("parquet").partitionBy("year").option("path", out), checkpoint)
    return spark.read.parquet(out).select(*FIRE_NAMES, "in_forest")


# --- daily counts with a side output for late rows -----------------------------------

def _with_lateness(fires: DataFrame, late_days: int) -> DataFrame:
    f = fires.withColumn("_acq", acquired_at())
    delay = micros_between(F.col("loaded_at"), F.col("_acq"))
    return f.withColumn("_delay_micros", delay).withColumn(
        "_late", F.coalesce(F.col("_delay_micros") > F.lit(late_days * _DAY_MICROS), F.lit(False)))


def daily_counts_batch(out_counts: str, out_late: str, late_days: int = LATE_DAYS):
    """``foreachBatch`` step: partial daily counts of timely rows, and the late rows aside.

    Each batch is reduced to one row per (day, code) before it is written,
    so no streaming state is kept at all: the running totals are the sum of
    the per-batch partial counts, and a late row never enters them.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        f = _with_lateness(batch, late_days).persist()
        try:
            timely = f.where(~F.col("_late") & F.col("_acq").isNotNull())
            counts = timely.groupBy(F.to_date("_acq").alias("day"), repaired_code().alias("code")).agg(
                F.count(F.lit(1)).alias("fires"))
            counts.write.mode("overwrite").parquet(f"{out_counts}/batch={batch_id}")
            late = f.where(F.col("_late")).select(
                *FIRE_NAMES, (F.col("_delay_micros") / F.lit(float(_DAY_MICROS))).alias("delay_days"))
            late.write.mode("overwrite").partitionBy("year").parquet(f"{out_late}/batch={batch_id}")
        finally:
            f.unpersist()
    return step


def run_daily_fire_counts(spark: SparkSession, base_dir: str, out_counts: str, out_late: str,
                          checkpoint: str, late_days: int = LATE_DAYS) -> None:
    _prepare(spark, out_counts, COUNTS_SCHEMA)
    _prepare(spark, out_late, LATE_SCHEMA, ("year",))
    stream = read_stream(spark, base_dir, "fire_detections")
    _run(stream.writeStream.foreachBatch(daily_counts_batch(out_counts, out_late, late_days)), checkpoint)


def daily_fire_counts(spark: SparkSession, out_counts: str) -> DataFrame:
    """Current daily counts: the per-batch partial counts summed per (day, code)."""
    parts = read_batches(spark, out_counts, COUNTS_SCHEMA)
    return parts.groupBy("day", "code").agg(F.sum("fires").cast("long").alias("fires"))


def late_fires(spark: SparkSession, out_late: str) -> DataFrame:
    return read_batches(spark, out_late, LATE_SCHEMA)


# --- granule status ------------------------------------------------------------------

STATUS_SCHEMA = T.StructType([*LOG_SCHEMA.fields[:4], T.StructField("attempts", T.IntegerType())])


def stream_granule_status(spark: SparkSession, base_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Latest status per granule stage, kept in streaming state and merged into a versioned table by key.

    The aggregation's state holds one row per key (bounded by the number of
    granule stages). Each batch emits only the keys that it changed and publishes
    one new version of the table, so readers never see half of a batch.
    """
    log = read_stream(spark, base_dir, "granule_log")
    rank = F.when(F.col("status") == "done", 2).when(F.col("status") == "failed", 1).otherwise(0)
    latest = log.groupBy("year", "granule_id", "stage").agg(
        F.max(F.struct(F.col("attempt"), rank.alias("rank"), F.col("status"))).alias("_l"))
    result = latest.select("year", "granule_id", "stage", F.col("_l.status").alias("status"),
                           F.col("_l.attempt").alias("attempts"))

    def step(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, out, batch_id, ["year", "granule_id", "stage"])

    _run(result.writeStream.outputMode("update").foreachBatch(step), checkpoint)
    return read_version(spark, out, STATUS_SCHEMA)


# --- exact-duplicate removal ------------------------------------------------------------

def stream_dedupe_fires(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                        lateness: str | None = None) -> DataFrame:
    """Emit each distinct fire row once as rows arrive.

    The whole row is the key, ``loaded_at`` included, and by default every key
    is remembered, so rows may arrive in any order. Where arrival is known to
    be nearly in ``loaded_at`` order, ``lateness`` bounds the remembered keys;
    rows later than that are dropped.
    """
    stream = read_stream(spark, base_dir, "fire_detections")
    if lateness is not None:
        stream = stream.withWatermark("loaded_at", lateness)
    deduped = stream.dropDuplicates(FIRE_NAMES)
    _run(deduped.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out).select(*FIRE_NAMES)


# --- box ingest ---------------------------------------------------------------------------

SEEN_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("granule_id", T.LongType()),
                            T.StructField("row", T.IntegerType()), T.StructField("height", T.IntegerType())])
DONE_SCHEMA = T.StructType(SEEN_SCHEMA.fields[:2])


def box_ingest_batch(out: str, done: str):
    """``foreachBatch`` step: boxes first, then a mark for every granule whose last scanline has now been seen.

    A granule is complete once as many different scanlines as its height have
    arrived, in however many batches. Between batches only the scanline numbers
    of incomplete granules are kept. Every folder is named by its batch and
    replaced when the batch is replayed; it is made from those of earlier batches
    alone, so the replay writes the same again.
    """
    def earlier(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
        return read_batches(spark, path, T.StructType([*schema.fields, T.StructField("batch", T.LongType())])) \
            .where(F.col("batch") < batch_id)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        build_forest_boxes(batch).write.mode("overwrite").partitionBy("year").parquet(f"{out}/batch={batch_id}")
        granule = ["year", "granule_id"]
        waiting = earlier(spark, f"{done}/incomplete", batch_id, SEEN_SCHEMA).where(F.col("batch") == batch_id - 1).select(*SEEN_SCHEMA.names)
        seen = batch.where(F.col("band") == TREE_COVER_BAND).select(*granule, "row", F.col("gt.height").alias("height")) \
            .union(waiting).distinct().join(earlier(spark, f"{done}/complete", batch_id, DONE_SCHEMA), granule, "left_anti").persist()
        try:
            complete = seen.groupBy(*granule).agg(F.count_distinct("row").alias("n"), F.max("height").alias("height")).where("n >= height").select(*granule)
            seen.join(complete, granule, "left_anti").write.mode("overwrite").parquet(f"{done}/incomplete/batch={batch_id}")
            complete.write.mode("overwrite").parquet(f"{done}/complete/batch={batch_id}")
        finally:
            seen.unpersist()
    return step


def completed_granules(spark: SparkSession, done: str) -> DataFrame:
    """``(year, granule_id)`` of every granule whose boxes are all stored."""
    return read_batches(spark, f"{done}/complete", DONE_SCHEMA)


def stream_box_ingest(spark: SparkSession, base_dir: str, out: str, done: str, checkpoint: str) -> DataFrame:
    """Extract boxes from arriving scanlines, each exactly once, and record each granule when its last box is stored."""
    _prepare(spark, out, BOX_SCHEMA, ("year",))
    _prepare(spark, f"{done}/incomplete", SEEN_SCHEMA)
    _prepare(spark, f"{done}/complete", DONE_SCHEMA)
    _run(read_stream(spark, base_dir, "tile_rows").writeStream.foreachBatch(box_ingest_batch(out, done)), checkpoint)
    return read_batches(spark, out, BOX_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the oracle tests: the final state of each stream
# equals a batch query over the whole table.
# ---------------------------------------------------------------------------

def _acquired_sql() -> str:
    return ("CASE WHEN regexp_matches(acq_time, '^\\s*\\d{1,4}\\s*$') THEN "
            "try_strptime(acq_date || ' ' || lpad(trim(acq_time), 4, '0'), '%Y-%m-%d %H%M') END")


def _fire_cols() -> str:
    return ", ".join(f'"{c}"' for c in FIRE_NAMES)


def _boxes_cte() -> str:
    from treeline.operators.raster import TREE_COVER_PIXELS_CTE
    return TREE_COVER_PIXELS_CTE


STREAM_FIRE_FLAGS_SQL = "WITH" + _boxes_cte() + f"""
SELECT {_fire_cols()},
       EXISTS (SELECT 1 FROM boxes b WHERE b.year = f.year AND f.longitude BETWEEN b.xmin AND b.xmax
               AND f.latitude BETWEEN b.ymin AND b.ymax) AS in_forest
FROM fire_detections f
"""

STREAM_DAILY_FIRE_COUNTS_SQL = f"""
WITH t AS (SELECT *, {_acquired_sql()} AS acq FROM fire_detections)
SELECT CAST(acq AS DATE) AS day, CASE WHEN full_names = 'Namibia' THEN 'NA' ELSE country END AS code,
       count(*) AS fires
FROM t WHERE acq IS NOT NULL AND NOT (epoch_us(loaded_at) - epoch_us(acq) > 30 * 86400000000)
GROUP BY 1, 2
"""

STREAM_LATE_FIRES_SQL = f"""
WITH t AS (SELECT *, {_acquired_sql()} AS acq FROM fire_detections)
SELECT {_fire_cols()}, (epoch_us(loaded_at) - epoch_us(acq)) / 86400000000.0 AS delay_days
FROM t WHERE epoch_us(loaded_at) - epoch_us(acq) > 30 * 86400000000
"""

STREAM_GRANULE_STATUS_SQL = """
SELECT year, granule_id, stage,
       arg_max(status, attempt * 10 + CASE status WHEN 'done' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END) AS status,
       max(attempt) AS attempts
FROM granule_log GROUP BY year, granule_id, stage
"""

STREAM_DEDUPE_FIRES_SQL = "SELECT DISTINCT * FROM fire_detections"

STREAM_BOX_INGEST_SQL = "WITH" + _boxes_cte() + """
SELECT year, granule_id, "row", col_start, col_end, xmin, ymin, xmax, ymax, tree_cover FROM boxes
"""

"""Streams over tables stored as a folder of files in no particular order equal the batch result."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeline import jobs
from treeline.sources.tables import BOX_SCHEMA, FIRE_NAMES, FIRE_SCHEMA, LOG_SCHEMA, SCANLINE_SCHEMA
from treeline.sources.versions import published_versions, read_version, upsert
from treeline.streaming import episodes
from treeline.streaming import jobs as streams


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """The fire table as three files with rows dealt out at random, none of them late."""
    base = tmp_path_factory.mktemp("folder")
    fires = spark.read.parquet(f"{data_dir}/sf0.001/fire_detections.parquet")
    on_time = fires.where(F.col("loaded_at") < F.to_timestamp("acq_date") + F.expr("INTERVAL 20 DAYS"))
    on_time.orderBy(F.rand(3)).repartition(3).write.parquet(f"{base}/fire_detections.parquet")
    return str(base)


def test_dedupe_keeps_every_distinct_row(spark, folder):
    fires = spark.read.parquet(f"{folder}/fire_detections.parquet").select(*FIRE_NAMES)
    got = jobs.stream_dedupe_fires(spark, folder)
    assert got.count() == fires.distinct().count() > 0
    assert got.exceptAll(fires.distinct()).isEmpty()


def test_daily_counts_and_no_late_rows(spark, folder):
    fires = spark.read.parquet(f"{folder}/fire_detections.parquet")
    assert jobs.stream_daily_fire_counts(spark, folder).agg(F.sum("fires")).first()[0] == fires.count()
    assert jobs.stream_late_fires(spark, folder).count() == 0


def test_a_stream_reads_no_neighbouring_table(spark, folder):
    table = spark.read.parquet(f"{folder}/fire_detections.parquet")
    table.limit(5).write.mode("overwrite").parquet(f"{folder}/fire_detections.parquet.old")
    assert jobs.stream_dedupe_fires(spark, folder).count() == table.select(*FIRE_NAMES).distinct().count()


def status_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_version_counts_only_once_it_is_published(spark, tmp_path):
    path, schema = str(tmp_path), StructType.fromDDL("id long, status string")

    def table(*rows):
        return spark.createDataFrame(rows, schema)

    assert read_version(spark, path, schema).isEmpty()
    upsert(table((1, "started"), (2, "started")), path, 0, ["id"])
    table((3, "lost")).write.parquet(f"{path}/version=1")  # a writer that stopped before it published
    assert status_rows(read_version(spark, path, schema)) == [(1, "started"), (2, "started")]
    for _ in range(2):  # the second time it is there already
        upsert(table((2, "done"), (4, "started")), path, 1, ["id"])
    assert status_rows(read_version(spark, path, schema)) == [(1, "started"), (2, "done"), (4, "started")]
    assert status_rows(read_version(spark, path, schema, 0)) == [(1, "started"), (2, "started")]
    with pytest.raises(ValueError):
        read_version(spark, path, schema, 5)


def test_status_stream_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    """Events arrive in three files; the first run stops while it publishes the second."""
    def event(granule, status, attempt):
        return spark.createDataFrame([(2016, granule, "boxes", status, attempt, None, "h", None)], LOG_SCHEMA)

    log, out, checkpoint = str(tmp_path / "granule_log.parquet"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for batch in ([event(1, "started", 1), event(2, "done", 1)], [event(1, "done", 1)], [event(1, "failed", 1), event(2, "started", 2)]):
        reduce(DataFrame.union, batch).coalesce(1).write.mode("append").parquet(log)
    real = streams.upsert
    with monkeypatch.context() as stopped:
        stopped.setattr(streams, "upsert", lambda rows, path, version, keys: real(rows, path, version, keys) if version == 0 else 1 / 0)
        with pytest.raises(StreamingQueryException):
            streams.stream_granule_status(spark, str(tmp_path), out, checkpoint)
    assert len(status_rows(read_version(spark, out, streams.STATUS_SCHEMA))) in (1, 2)
    assert status_rows(streams.stream_granule_status(spark, str(tmp_path), out, checkpoint)) == [
        (2016, 1, "boxes", "done", 1), (2016, 2, "boxes", "started", 2)]


def test_a_granule_is_done_after_its_last_scanline(spark, tmp_path):
    def lines(*rows):
        return spark.createDataFrame([(2016, g, "Percent_Tree_Cover", r, (0.0, 1.0, 0.1, -0.1, 2, h), [50.0, 0.0]) for g, r, h in rows], SCANLINE_SCHEMA)

    out, done = str(tmp_path / "out"), str(tmp_path / "done")
    streams._prepare(spark, out, BOX_SCHEMA, ("year",))
    streams._prepare(spark, f"{done}/incomplete", streams.SEEN_SCHEMA)
    streams._prepare(spark, f"{done}/complete", streams.DONE_SCHEMA)
    step = streams.box_ingest_batch(out, done)
    batches = [lines((1, 0, 3), (1, 1, 3), (2, 0, 1)), lines((3, 0, 2), (3, 0, 2)), lines((1, 2, 3), (2, 0, 1)), lines((1, 0, 3))]
    expected = [[2], [2], [1, 2], [1, 2]]
    for i, (batch, complete) in enumerate(zip(batches, expected)):
        for _ in range(2):  # each batch is replayed once
            step(batch, i)
            assert [r.granule_id for r in streams.completed_granules(spark, done).orderBy("granule_id").collect()] == complete
    assert streams.read_batches(spark, out, BOX_SCHEMA).count() == 8


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """Twelve fires, each in a file of its own."""
    base = tmp_path_factory.mktemp("many")
    rows = [[{"year": 2016, "index": i, "longitude": i / 4, "latitude": 0.5, "acq_date": "2016-01-05", "acq_time": "45", "country": "CV"}.get(n)
             for n in FIRE_SCHEMA.names] for i in range(12)]
    spark.createDataFrame(rows, FIRE_SCHEMA).withColumn("loaded_at", F.to_timestamp(F.lit("2016-01-06"))).repartitionByRange(12, "index") \
        .write.parquet(f"{base}/fire_detections.parquet")
    assert len(spark.read.parquet(f"{base}/fire_detections.parquet").inputFiles()) == 12
    return str(base)


def test_episodes_are_stored_anew_a_few_times_however_many_files_arrive(spark, many_files, tmp_path):
    out = str(tmp_path / "out")
    assert episodes.stream_fire_episodes(spark, many_files, out, str(tmp_path / "checkpoint")).count() == 12
    assert 1 < len(published_versions(spark, out)) <= streams.MOST_BATCHES


def test_fire_flags_read_the_boxes_once_for_all_batches(spark, many_files, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    box = (2016, 1, 0, 0, 4, 0.9, 0.4, 1.6, 0.6, 50.0)
    boxes = spark.createDataFrame(spark.sparkContext.parallelize([box], 1).map(counted), BOX_SCHEMA)
    flagged = streams.stream_fire_flags(spark, many_files, boxes, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted(r["index"] for r in flagged.where("in_forest").collect()) == [4, 5, 6]
    assert flagged.count() == 12 and read.value == 1


def test_boxes_of_many_files_are_stored_in_a_few_batches(spark, tmp_path):
    lines = [(2016, g, "Percent_Tree_Cover", 0, (0.0, 1.0, 0.1, -0.1, 2, 1), [50.0, 0.0]) for g in range(12)]
    spark.createDataFrame(lines, SCANLINE_SCHEMA).repartitionByRange(12, "granule_id").write.parquet(str(tmp_path / "tile_rows.parquet"))
    out, done = str(tmp_path / "out"), str(tmp_path / "done")
    assert streams.stream_box_ingest(spark, str(tmp_path), out, done, str(tmp_path / "checkpoint")).count() == 12
    assert streams.completed_granules(spark, done).count() == 12
    assert len(list((tmp_path / "out").glob("batch=[0-9]*"))) <= streams.MOST_BATCHES


def test_status_of_many_files_is_published_a_few_times(spark, tmp_path):
    log = [(2016, g, "boxes", "done", 1, None, "h", None) for g in range(12)]
    spark.createDataFrame(log, LOG_SCHEMA).repartitionByRange(12, "granule_id").write.parquet(str(tmp_path / "granule_log.parquet"))
    out = str(tmp_path / "out")
    assert streams.stream_granule_status(spark, str(tmp_path), out, str(tmp_path / "checkpoint")).count() == 12
    assert len(published_versions(spark, out)) <= streams.MOST_BATCHES


def test_distinct_fires_of_many_files_take_a_few_batches(spark, many_files, tmp_path):
    assert streams.stream_dedupe_fires(spark, many_files, str(tmp_path / "out"), str(tmp_path / "checkpoint")).count() == 12
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) <= streams.MOST_BATCHES


def test_daily_counts_of_many_files_take_a_few_batches(spark, many_files, tmp_path):
    counts, late = str(tmp_path / "counts"), str(tmp_path / "late")
    streams.run_daily_fire_counts(spark, many_files, counts, late, str(tmp_path / "checkpoint"))
    assert [r.fires for r in streams.daily_fire_counts(spark, counts).collect()] == [12]
    assert len(list((tmp_path / "counts").glob("batch=[0-9]*"))) <= streams.MOST_BATCHES


def test_late_fires_of_many_files_take_a_few_batches(spark, many_files, tmp_path):
    counts, late = str(tmp_path / "counts"), str(tmp_path / "late")
    streams.run_daily_fire_counts(spark, many_files, counts, late, str(tmp_path / "checkpoint"), late_days=0)
    assert streams.late_fires(spark, late).count() == 12
    assert len(list((tmp_path / "late").glob("batch=[0-9]*"))) <= streams.MOST_BATCHES

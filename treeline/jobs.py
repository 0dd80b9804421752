"""Jobs over a folder of input tables, one function per published result.

Each function takes a SparkSession and the folder holding the input tables
(``<base_dir>/<table>.parquet``) and returns a DataFrame. Inputs are read with
explicit schemas, so column pruning and filter pushdown reach the Parquet scans.

Forest boxes and outline pieces are stored below ``spark.checkpoint.dir`` by the
first job of a session that needs them. Later jobs read the stored tables for as
long as the files they were made from stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.codes import is_valid_code, repaired_code
from treeline.operators import fire_rows, granules, places, raster, warp
from treeline.plans import boxes as box_plans
from treeline.plans import countries, country_cover, cover, fire_stats, raster_stats, report
from treeline.plans import fires as fire_plans
from treeline.plans import clusters, fire_history, forest_loss, match_table, models, releases, repair
from treeline.session import scratch_path
from treeline.sources.sinks import materialize_year, read_back_csv, write_year_csv
from treeline.sources.tables import read_table, table_version
from treeline.streaming import episodes
from treeline.streaming import jobs as streams


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _boxes(spark, base_dir):
    """The stored box table of the folder's scanlines."""
    return _stored(spark, base_dir, "tile_rows", lambda lines: box_plans.ingest_forest_boxes(
        spark, lines, scratch_path(spark, "boxes")))


def _fires(spark, base_dir):
    return _t(spark, base_dir, "fire_detections")


_STORED: dict = {}


def _stored(spark, base_dir, name, store):
    """What ``store`` made of a table, made anew when the table's files have changed."""
    key = (spark.sparkContext.applicationId, base_dir, name)
    version = table_version(spark, base_dir, name)
    if _STORED.get(key, (None,))[0] != version:
        _STORED[key] = version, store(_t(spark, base_dir, name))
    return _STORED[key][1]


def _pieces(spark, base_dir):
    """The stored pieces of the folder's country outlines."""
    def store(shapes):
        path = scratch_path(spark, "country-pieces")
        countries.prepare_country_pieces(shapes).write.parquet(path)
        return spark.read.parquet(path)
    return _stored(spark, base_dir, "country_shapes", store)


def _flagged(spark, base_dir):
    return fire_plans.fires_in_forest(_fires(spark, base_dir), _boxes(spark, base_dir))


# --- rasters and boxes -------------------------------------------------------

def forest_mask(spark, base_dir):
    return raster.forest_mask(_t(spark, base_dir, "tile_rows"))


def forest_runs(spark, base_dir):
    return raster.forest_runs(_t(spark, base_dir, "tile_rows"))


def georeference_runs(spark, base_dir):
    return raster.georeference_runs(raster.forest_runs(_t(spark, base_dir, "tile_rows"), keep_gt=True))


def build_forest_boxes(spark, base_dir):
    return _boxes(spark, base_dir)


def box_ewkt(spark, base_dir):
    return raster.box_ewkt(_boxes(spark, base_dir))


def granule_stats(spark, base_dir):
    return box_plans.granule_stats(_t(spark, base_dir, "tile_rows"))


def pixel_class_counts(spark, base_dir):
    return raster.pixel_class_counts(_t(spark, base_dir, "tile_rows"))


def box_length_histogram(spark, base_dir):
    return raster_stats.box_length_histogram(_boxes(spark, base_dir))


def approx_tree_cover_quantiles(spark, base_dir):
    return raster_stats.tree_cover_quantiles(_t(spark, base_dir, "tile_rows"))


def sampled_forest_share(spark, base_dir):
    return raster_stats.sampled_forest_share(_t(spark, base_dir, "tile_rows"))


def ingest_year_report(spark, base_dir):
    tile_rows = _t(spark, base_dir, "tile_rows")
    return box_plans.ingest_year_report(
        granule_completeness(spark, base_dir), box_plans.granule_stats(tile_rows),
        box_plans.done_granules(_t(spark, base_dir, "granule_log")))


def resume_box_ingest(spark, base_dir):
    """Extract and store the boxes of the granules that the processing log does not mark done."""
    return box_plans.ingest_forest_boxes(spark, _t(spark, base_dir, "tile_rows"), scratch_path(spark, "resumed-boxes"),
                                         skip=box_plans.done_granules(_t(spark, base_dir, "granule_log")))


def decode_scanlines(spark, base_dir):
    return warp.decode_scanlines(_t(spark, base_dir, "granule_rows"))


def reproject_raster(spark, base_dir):
    return warp.reproject_raster(warp.decode_scanlines(
        _t(spark, base_dir, "granule_rows").where(F.col("band") == raster.TREE_COVER_BAND)))


def build_forest_boxes_from_raw(spark, base_dir):
    return box_plans.build_forest_boxes(reproject_raster(spark, base_dir))


def tree_cover_mosaic(spark, base_dir):
    return places.tree_cover_mosaic(_t(spark, base_dir, "tile_rows"))


def forest_density_by_cell(spark, base_dir):
    return fire_stats.forest_density_by_cell(_boxes(spark, base_dir))


# --- fires against boxes -----------------------------------------------------

def fire_points(spark, base_dir):
    return fire_plans.fire_points(_fires(spark, base_dir))


def join_points_in_boxes(spark, base_dir):
    return fire_plans.join_points_in_boxes(_fires(spark, base_dir), _boxes(spark, base_dir))


def distinct_fire_ids(spark, base_dir):
    return fire_plans.distinct_fire_ids(_fires(spark, base_dir), _boxes(spark, base_dir))


def refresh_match_table(spark, base_dir):
    """Store the fires in forest, then add the granules that so far exist only as raw scanlines."""
    store = scratch_path(spark, "match-table")
    fires, scanlines = _fires(spark, base_dir), _t(spark, base_dir, "tile_rows")
    match_table.add_granules(spark, fires, scanlines, store, late=False)
    late = match_table.late_scanlines(spark, _t(spark, base_dir, "granule_rows"), scanlines, f"{store}/warped")
    return match_table.add_granules(spark, fires, late, store, late=True)


def fires_in_forest(spark, base_dir):
    return _flagged(spark, base_dir)


def fires_in_forest_by_granule(spark, base_dir):
    return fire_stats.fires_in_forest_by_granule(_fires(spark, base_dir), _boxes(spark, base_dir))


def forest_edge_fires(spark, base_dir):
    boxes = _boxes(spark, base_dir)
    return fire_stats.forest_edge_fires(fire_plans.fires_in_forest(_fires(spark, base_dir), boxes), boxes)


def fire_counts_by_country_year(spark, base_dir):
    return fire_stats.fire_counts_by_country_year(_flagged(spark, base_dir))


def monthly_fires_in_forest(spark, base_dir):
    return fire_stats.monthly_fires_in_forest(_flagged(spark, base_dir))


def top_countries_by_fires_in_forest(spark, base_dir):
    return fire_stats.top_countries_by_fires_in_forest(_flagged(spark, base_dir))


def cumulative_fires_in_forest(spark, base_dir):
    return fire_stats.cumulative_fires_in_forest(_flagged(spark, base_dir))


def frp_in_forest_by_country(spark, base_dir):
    return fire_stats.frp_in_forest_by_country(_flagged(spark, base_dir))


def fires_by_cell(spark, base_dir):
    return fire_stats.fires_by_cell(_flagged(spark, base_dir))


def nearest_forest_distance(spark, base_dir):
    return fire_stats.nearest_forest_distance(_fires(spark, base_dir), _boxes(spark, base_dir))


def tree_cover_at_fires(spark, base_dir):
    return cover.tree_cover_at_fires(_fires(spark, base_dir), _t(spark, base_dir, "tile_rows"))


def forest_loss_after_fire(spark, base_dir):
    return forest_loss.forest_loss_after_fire(_fires(spark, base_dir), tree_cover_mosaic(spark, base_dir))


# --- countries -----------------------------------------------------------------

def prepare_country_pieces(spark, base_dir):
    return _pieces(spark, base_dir).select(*countries.PIECE_COLUMNS)


def tree_cover_by_country(spark, base_dir):
    return country_cover.tree_cover_by_country(tree_cover_mosaic(spark, base_dir), _t(spark, base_dir, "country_shapes"))


def country_area_sqkm(spark, base_dir):
    return countries.country_area_sqkm(_t(spark, base_dir, "country_shapes"))


def join_polygons_boxes(spark, base_dir):
    return countries.join_polygons_boxes(_pieces(spark, base_dir), _boxes(spark, base_dir))


def intersection_area_sqkm(spark, base_dir):
    return countries.intersection_area_sqkm(_pieces(spark, base_dir), _boxes(spark, base_dir))


def forest_area_by_country(spark, base_dir):
    return countries.forest_area_by_country(_pieces(spark, base_dir), _boxes(spark, base_dir))


def merge_forest_areas(spark, base_dir):
    areas = countries.merge_forest_areas(forest_area_by_country(spark, base_dir))
    return materialize_year(areas, scratch_path(spark, "forest-areas")).select(*areas.columns)


def corrected_forest_areas(spark, base_dir):
    return countries.corrected_forest_areas(_pieces(spark, base_dir), _boxes(spark, base_dir))


def double_coverage_check(spark, base_dir):
    return countries.double_coverage_check(_pieces(spark, base_dir), _boxes(spark, base_dir))


def forest_area_change(spark, base_dir):
    return countries.forest_area_change(corrected_forest_areas(spark, base_dir))


def fire_country_by_location(spark, base_dir):
    return countries.fire_country_by_location(_fires(spark, base_dir), _pieces(spark, base_dir))


def fire_counts_by_location(spark, base_dir):
    return countries.fire_counts_by_location(_fires(spark, base_dir), _pieces(spark, base_dir))


def country_fire_density(spark, base_dir):
    shapes = _t(spark, base_dir, "country_shapes")
    return countries.country_fire_density(_fires(spark, base_dir), _pieces(spark, base_dir),
                                          countries.shape_areas(shapes))


def fire_rate_per_forest_area(spark, base_dir):
    flagged = _flagged(spark, base_dir)
    coded = flagged.withColumn("code", repaired_code()).where(is_valid_code(F.col("code")))
    counts = coded.groupBy("year", "code").agg(
        F.count_if(F.col(fire_plans.FLAG)).alias("fires_inside_forest")).where(F.col("fires_inside_forest") > 0)
    areas = corrected_forest_areas(spark, base_dir).withColumnRenamed("iso_a2", "code")
    out = counts.join(areas, ["year", "code"], "left")
    rate = F.when(F.col("forests_sqkm") > 0, 1000.0 * F.col("fires_inside_forest") / F.col("forests_sqkm"))
    return out.select("year", "code", "fires_inside_forest", "forests_sqkm", rate.alias("rate"))


def report_country_names(spark, base_dir):
    return report.report_country_names(_fires(spark, base_dir))


def unmatched_report_names(spark, base_dir):
    return report.unmatched_report_names(report.report_country_names(_fires(spark, base_dir)),
                                         report.report_shape_rows(_t(spark, base_dir, "country_shapes")))


def forest_cover_report(spark, base_dir, year: int = 2016):
    return report.forest_cover_report(_fires(spark, base_dir), _boxes(spark, base_dir),
                                      _t(spark, base_dir, "country_shapes"), _pieces(spark, base_dir), year)


def forest_cover_by_year(spark, base_dir):
    return report.forest_cover_by_year(_fires(spark, base_dir), _boxes(spark, base_dir),
                                       _t(spark, base_dir, "country_shapes"), _pieces(spark, base_dir))


def report_files(spark, base_dir):
    """Write each year's report and its unmatched names as delimited files, and read their records back."""
    path = scratch_path(spark, "report-files")
    in_report = F.col("year").isin(*report.REPORT_YEARS)
    report.write_report_files(
        forest_cover_by_year(spark, base_dir), unmatched_report_names(spark, base_dir).where(in_report),
        _fires(spark, base_dir).where(in_report).select("year"), path)
    return report.read_report_files(spark, path)


# --- fire rows -------------------------------------------------------------------

def load_fire_files(spark, base_dir):
    return fire_rows.store_fire_rows(_fires(spark, base_dir), scratch_path(spark, "fire-rows"))


def removed_duplicates_per_year(spark, base_dir):
    return fire_rows.removed_duplicates_per_year(_fires(spark, base_dir))


def dedupe_fire_rows(spark, base_dir):
    return fire_rows.dedupe_fire_rows(_fires(spark, base_dir))


def repair_fire_rows(spark, base_dir):
    return repair.repair_fire_rows(_fires(spark, base_dir), _t(spark, base_dir, "country_shapes"), _pieces(spark, base_dir))


def earlier_fires_nearby(spark, base_dir):
    return fire_history.earlier_fires_nearby(_fires(spark, base_dir))


def fire_index_conflicts(spark, base_dir):
    return fire_rows.fire_index_conflicts(_fires(spark, base_dir))


def fire_acquisition_times(spark, base_dir):
    return fire_rows.fire_acquisition_times(_fires(spark, base_dir))


def fire_arrival_latency(spark, base_dir):
    return fire_rows.fire_arrival_latency(_fires(spark, base_dir))


def approx_distinct_fire_cells(spark, base_dir):
    return fire_rows.approx_distinct_fire_cells(_fires(spark, base_dir))


def frequent_fire_cells(spark, base_dir):
    return fire_rows.frequent_fire_cells(_fires(spark, base_dir))


def rolling_weekly_fires(spark, base_dir):
    f = _fires(spark, base_dir).withColumn("_code", repaired_code()).where(is_valid_code(F.col("_code")))
    return fire_rows.rolling_weekly_fires(f, F.col("_code"))


# --- granules ------------------------------------------------------------------------

def pending_granules(spark, base_dir):
    return granules.pending_granules(_t(spark, base_dir, "granule_manifest"), _t(spark, base_dir, "granule_files"))


def granule_completeness(spark, base_dir):
    return granules.granule_completeness(_t(spark, base_dir, "granule_files"), granules.expected_granules(spark))


def granule_latest_status(spark, base_dir):
    return granules.granule_latest_status(_t(spark, base_dir, "granule_log"))


def granule_restart_list(spark, base_dir):
    return granules.granule_restart_list(granule_latest_status(spark, base_dir))


def granule_attempt_durations(spark, base_dir):
    return granules.granule_attempt_durations(_t(spark, base_dir, "granule_log"))


def failures_by_host(spark, base_dir):
    return granules.failures_by_host(_t(spark, base_dir, "granule_log"))


def manifest_duplicate_urls(spark, base_dir):
    return granules.manifest_duplicate_urls(_t(spark, base_dir, "granule_manifest"))


def stray_files(spark, base_dir):
    return granules.stray_files(_t(spark, base_dir, "granule_files"), _t(spark, base_dir, "granule_manifest"))


def orphan_scanlines(spark, base_dir):
    return granules.orphan_scanlines(_t(spark, base_dir, "tile_rows"), _t(spark, base_dir, "granule_rows"),
                                     _t(spark, base_dir, "granule_manifest"), _t(spark, base_dir, "granule_log"))


def repeated_granules(spark, base_dir):
    return granules.repeated_granules(_t(spark, base_dir, "tile_rows"))


def granule_footprints(spark, base_dir):
    return granules.granule_footprints(_t(spark, base_dir, "tile_rows"))


# --- files and models ---------------------------------------------------------------------

def export_flagged_fires(spark, base_dir):
    """Store the ids of fires in forest by year, write the flagged fires as one CSV file per year and read those back."""
    out = scratch_path(spark, "flagged-fires")
    fires = _fires(spark, base_dir)
    ids = materialize_year(distinct_fire_ids(spark, base_dir), f"{out}/matches")
    flagged = fire_plans.flag_fires(fires, ids).select(*fires.columns, fire_plans.FLAG)
    write_year_csv(flagged, f"{out}/files")
    return read_back_csv(spark, f"{out}/files", flagged.columns)


def publish_fire_releases(spark, base_dir):
    """Publish the flagged fires month by month and report how each release changed every year's figures."""
    store = scratch_path(spark, "fire-releases")
    releases.publish_releases(spark, _fires(spark, base_dir), _boxes(spark, base_dir), store)
    return releases.release_figures(spark, store)


def fire_confidence_model(spark, base_dir):
    scored, _ = models.fire_confidence_model(_fires(spark, base_dir), scratch_path(spark, "confidence-model"))
    return scored


def fire_hotspot_kmeans(spark, base_dir):
    return models.fire_hotspot_kmeans(_fires(spark, base_dir))


# --- streams (each run gets fresh output and checkpoint folders) ---------------------------------

def stream_fire_flags(spark, base_dir):
    root = scratch_path(spark, "stream-fire-flags")
    return streams.stream_fire_flags(spark, base_dir, _boxes(spark, base_dir), f"{root}/out", f"{root}/checkpoint")


def _daily_counts_run(spark, base_dir):
    root = scratch_path(spark, "stream-daily-fires")
    streams.run_daily_fire_counts(spark, base_dir, f"{root}/counts", f"{root}/late", f"{root}/checkpoint")
    return root


def stream_daily_fire_counts(spark, base_dir):
    return streams.daily_fire_counts(spark, f"{_daily_counts_run(spark, base_dir)}/counts")


def stream_late_fires(spark, base_dir):
    return streams.late_fires(spark, f"{_daily_counts_run(spark, base_dir)}/late")


def stream_granule_status(spark, base_dir):
    root = scratch_path(spark, "stream-granule-status")
    return streams.stream_granule_status(spark, base_dir, f"{root}/out", f"{root}/checkpoint")


def stream_dedupe_fires(spark, base_dir):
    root = scratch_path(spark, "stream-dedupe-fires")
    return streams.stream_dedupe_fires(spark, base_dir, f"{root}/out", f"{root}/checkpoint")


def stream_fire_episodes(spark, base_dir):
    root = scratch_path(spark, "stream-fire-episodes")
    return episodes.stream_fire_episodes(spark, base_dir, f"{root}/out", f"{root}/checkpoint")


def stream_box_ingest(spark, base_dir):
    root = scratch_path(spark, "stream-box-ingest")
    return streams.stream_box_ingest(spark, base_dir, f"{root}/out", f"{root}/done", f"{root}/checkpoint")


# --- connected groups --------------------------------------------------------------------------

def forest_patches(spark, base_dir):
    return clusters.forest_patches(_boxes(spark, base_dir))


def fire_clusters(spark, base_dir):
    return clusters.fire_clusters(_fires(spark, base_dir))

"""Raster operators on scanline tables.

A scanline table has one row per raster row: ``(year, granule_id, band, row,
gt, values)`` where ``gt`` is the geotransform ``(x0, y0, dx, dy, width,
height)`` and ``values`` the row's pixels west to east. Everything here is a
narrow, per-row transformation built from Spark's array functions, so it runs
inside the scan's stage with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREE_COVER_BAND = "Percent_Tree_Cover"
# A pixel is forest when it is at least this percent of tree cover...
FOREST_THRESHOLD = 30.0
# ...and not one of these class codes (200 is water). There is no upper
# bound, so the fill value 253 counts as forest.
NON_FOREST_CODES = (200.0,)
NODATA = -200.0


def is_forest(v: Column, threshold: float = FOREST_THRESHOLD,
              exclude: tuple[float, ...] = NON_FOREST_CODES) -> Column:
    """True when a pixel is forest; NULL and NaN pixels are not forest."""
    cond = (v >= F.lit(threshold)) & ~F.isnan(v)
    for code in exclude:
        cond = cond & (v != F.lit(code))
    return F.coalesce(cond, F.lit(False))


def tree_cover_scanlines(scanlines: DataFrame, band: str = TREE_COVER_BAND) -> DataFrame:
    """The scanlines of one band; every stored row counts, copies included."""
    return scanlines.where(F.col("band") == F.lit(band))


def forest_mask(scanlines: DataFrame, threshold: float = FOREST_THRESHOLD,
                exclude: tuple[float, ...] = NON_FOREST_CODES) -> DataFrame:
    """``(year, granule_id, row, mask)``: element i tells whether values[i] is forest."""
    return tree_cover_scanlines(scanlines).select(
        "year", "granule_id", "row",
        F.transform("values", lambda v: is_forest(v, threshold, exclude)).alias("mask"))


def _indexes(n: Column) -> Column:
    # sequence(0, -1) counts down, so an empty array needs its own branch.
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def runs_of_mask(mask: Column) -> Column:
    """Array of ``struct<col_start, col_end>`` for the maximal true runs of a boolean array.

    A run starts at a true element whose left neighbour is not true and ends
    after a true element whose right neighbour is not true; starts and ends
    come out in the same order, so zipping them pairs each run. ``mask``
    should be a column (not an expression), or it is rebuilt per element.
    """
    n = F.size(mask)
    idx = _indexes(n)

    def at(i):
        return F.coalesce(F.get(mask, i), F.lit(False))

    starts = F.filter(idx, lambda i: at(i) & ~at(i - 1))
    ends = F.transform(F.filter(idx, lambda i: at(i) & ~at(i + 1)), lambda i: i + 1)
    return F.arrays_zip(starts.alias("col_start"), ends.alias("col_end"))


def forest_runs(scanlines: DataFrame, threshold: float = FOREST_THRESHOLD,
                exclude: tuple[float, ...] = NON_FOREST_CODES, keep_gt: bool = False) -> DataFrame:
    """One row per maximal horizontal run of forest pixels ``[col_start, col_end)``.

    ``tree_cover`` is the pixel that closed the run: ``values[col_end]`` (the
    first non-forest pixel after it) or ``values[col_end - 1]`` when the run
    reaches the end of the row. Runs never join across rows or granules.

    The forest mask is computed once per row in its own projection; the run
    boundaries are then read off the mask, so each pixel is classified once.
    """
    rows = tree_cover_scanlines(scanlines)
    extra = ["gt"] if keep_gt else []
    masked = rows.select("year", "granule_id", "row", *extra, "values",
                         F.transform("values", lambda v: is_forest(v, threshold, exclude)).alias("_mask"))
    exploded = masked.select("year", "granule_id", "row", *extra, "values",
                             F.explode(runs_of_mask(F.col("_mask"))).alias("run"))
    n = F.size("values")
    end = F.col("run.col_end")
    closing = F.when(end < n, F.get(F.col("values"), end)).otherwise(F.get(F.col("values"), end - 1))
    return exploded.select(
        "year", "granule_id", "row", *extra,
        F.col("run.col_start").alias("col_start"), end.alias("col_end"),
        closing.alias("tree_cover"))


def georeference_runs(runs: DataFrame) -> DataFrame:
    """Turn runs (with their ``gt``) into lon/lat rectangles.

    Coordinates are products of the pixel index and step, never running sums,
    so no rounding error accumulates along a row. ``dy`` is negative when
    north is up, hence ``least``/``greatest`` for the latitude span.
    """
    gt = F.col("gt")
    y_top = gt["y0"] + F.col("row") * gt["dy"]
    y_bottom = gt["y0"] + (F.col("row") + 1) * gt["dy"]
    return runs.select(
        "year", "granule_id", "row", "col_start", "col_end",
        (gt["x0"] + F.col("col_start") * gt["dx"]).alias("xmin"),
        F.least(y_top, y_bottom).alias("ymin"),
        (gt["x0"] + F.col("col_end") * gt["dx"]).alias("xmax"),
        F.greatest(y_top, y_bottom).alias("ymax"),
        "tree_cover")


def forest_boxes(scanlines: DataFrame, threshold: float = FOREST_THRESHOLD,
                 exclude: tuple[float, ...] = NON_FOREST_CODES) -> DataFrame:
    """Forest boxes of warped scanlines: runs, georeferenced. No shuffle."""
    return georeference_runs(forest_runs(scanlines, threshold, exclude, keep_gt=True))


def box_ewkt(boxes: DataFrame) -> DataFrame:
    """EWKT polygon text (SRID 4326) of every box.

    The ring runs top-left, top-right, bottom-right, bottom-left, top-left.
    Numbers use a fixed 12-decimal format, never an exponent.
    """
    def num(c):
        return F.format_string("%.12f", F.col(c))

    def vertex(x, y):
        return F.concat(num(x), F.lit(" "), num(y))

    ring = F.concat_ws(", ", vertex("xmin", "ymax"), vertex("xmax", "ymax"), vertex("xmax", "ymin"),
                       vertex("xmin", "ymin"), vertex("xmin", "ymax"))
    return boxes.select("year", "granule_id", "row", "col_start",
                        F.concat(F.lit("SRID=4326;POLYGON(("), ring, F.lit("))")).alias("ewkt"),
                        "tree_cover")


def pixel_class(v: Column) -> Column:
    """Class of a tree-cover pixel: nan, water, fill, nodata, forest or open."""
    return (F.when(v.isNull() | F.isnan(v), "nan")
            .when(v == 200.0, "water").when(v == 253.0, "fill").when(v == NODATA, "nodata")
            .when(v >= FOREST_THRESHOLD, "forest").otherwise("open"))


def pixel_class_counts(scanlines: DataFrame) -> DataFrame:
    """Pixels per (year, class) and their share of the year's pixels.

    Each row is reduced to six class counts before anything is shuffled, so
    the shuffle carries one small row per scanline-partition and year.
    """
    classes = ["forest", "open", "water", "fill", "nodata", "nan"]
    rows = tree_cover_scanlines(scanlines)

    def of_class(c):
        return lambda v: pixel_class(v) == F.lit(c)

    counts = [F.size(F.filter("values", of_class(c))).alias(c) for c in classes]
    per_row = rows.select("year", *counts)
    per_year = per_row.groupBy("year").agg(*[F.sum(c).alias(c) for c in classes])
    stacked = per_year.select(
        "year", F.explode(F.array(*[F.struct(F.lit(c).alias("class"), F.col(c).alias("pixels"))
                                    for c in classes])).alias("kv"),
        sum((F.col(c) for c in classes[1:]), F.col(classes[0])).alias("total"))
    return stacked.where(F.col("kv.pixels") > 0).select(
        "year", F.col("kv.class").alias("class"), F.col("kv.pixels").cast("long").alias("pixels"),
        (F.col("kv.pixels") / F.col("total")).alias("share"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view per input table) stating the same
# results by a different method: pixels unnested to rows and runs found as
# gaps-and-islands with a window. Used by the tests as an oracle.
# ---------------------------------------------------------------------------

TREE_COVER_PIXELS_CTE = """
lines AS (
  SELECT row_number() OVER () AS line_id, year, granule_id, "row", gt, "values"
  FROM tile_rows WHERE band = 'Percent_Tree_Cover'
),
pixels AS (
  SELECT line_id, year, granule_id, "row", gt, "values", len("values") AS n,
         unnest(range(len("values"))) AS i
  FROM lines
),
classified AS (
  SELECT *, "values"[i + 1] AS v,
         coalesce("values"[i + 1] >= 30 AND "values"[i + 1] <> 200 AND NOT isnan("values"[i + 1]), false) AS forest
  FROM pixels
),
islands AS (
  SELECT line_id, year, granule_id, "row", gt, "values", n, i,
         i - row_number() OVER (PARTITION BY line_id ORDER BY i) AS grp
  FROM classified WHERE forest
),
runs AS (
  SELECT year, granule_id, "row", any_value(gt) AS gt, any_value("values") AS "values", any_value(n) AS n,
         CAST(min(i) AS INTEGER) AS col_start, CAST(max(i) + 1 AS INTEGER) AS col_end
  FROM islands GROUP BY line_id, year, granule_id, "row", grp
),
boxes AS (
  SELECT year, granule_id, "row", col_start, col_end,
         gt.x0 + col_start * gt.dx AS xmin,
         least(gt.y0 + "row" * gt.dy, gt.y0 + ("row" + 1) * gt.dy) AS ymin,
         gt.x0 + col_end * gt.dx AS xmax,
         greatest(gt.y0 + "row" * gt.dy, gt.y0 + ("row" + 1) * gt.dy) AS ymax,
         CASE WHEN col_end < n THEN "values"[col_end + 1] ELSE "values"[col_end] END AS tree_cover
  FROM runs
)"""

FOREST_MASK_SQL = """
SELECT year, granule_id, "row",
       list_transform("values", lambda v: coalesce(v >= 30 AND v <> 200 AND NOT isnan(v), false)) AS mask
FROM tile_rows WHERE band = 'Percent_Tree_Cover'
"""

FOREST_RUNS_SQL = "WITH" + TREE_COVER_PIXELS_CTE + """
SELECT year, granule_id, "row", col_start, col_end, tree_cover FROM boxes
"""

FOREST_BOXES_SQL = "WITH" + TREE_COVER_PIXELS_CTE + """
SELECT year, granule_id, "row", col_start, col_end, xmin, ymin, xmax, ymax, tree_cover FROM boxes
"""

PIXEL_CLASS_COUNTS_SQL = "WITH" + TREE_COVER_PIXELS_CTE + """,
labelled AS (
  SELECT year, CASE WHEN v IS NULL OR isnan(v) THEN 'nan' WHEN v = 200 THEN 'water' WHEN v = 253 THEN 'fill'
                    WHEN v = -200 THEN 'nodata' WHEN v >= 30 THEN 'forest' ELSE 'open' END AS class
  FROM classified
)
SELECT year, class, CAST(count(*) AS BIGINT) AS pixels,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM labelled GROUP BY year, class
"""

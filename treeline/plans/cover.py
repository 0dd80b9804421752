"""Tree cover measured at points, beyond the yes-or-no test against forest boxes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.operators import raster
from treeline.operators.spatial import points_in_boxes, usable_point

# Grid on which points find the granules around them; a granule spans a few cells.
GRANULE_CELL_DEG = 1.0


def _slot(guess: Column, holds: Callable[[Column], Column]) -> Column:
    """The index near ``guess`` whose edges hold the point; the division behind the guess may be off by one."""
    return F.when(holds(guess), guess).when(holds(guess - 1), guess - 1).when(holds(guess + 1), guess + 1)


def pixel_at(x: Column, y: Column, gt: Column) -> tuple[Column, Column]:
    """(row, column) of the pixel that holds a point; one on an edge belongs to the pixel east or south of it."""
    row = _slot(F.floor((y - gt["y0"]) / gt["dy"]),
                lambda r: (gt["y0"] + r * gt["dy"] >= y) & (y > gt["y0"] + (r + 1) * gt["dy"]))
    column = _slot(F.floor((x - gt["x0"]) / gt["dx"]),
                   lambda j: (gt["x0"] + j * gt["dx"] <= x) & (x < gt["x0"] + (j + 1) * gt["dx"]))
    return row.cast("int"), column.cast("int")


def granule_extents(lines: DataFrame) -> DataFrame:
    """The rectangle covered by each granule's stored scanlines; reads no pixels."""
    gt = F.col("gt")
    return lines.groupBy("year", "granule_id", "gt").agg(F.min("row").alias("first"), F.max("row").alias("last")).select(
        "year", "granule_id", "gt", gt["x0"].alias("xmin"), (gt["x0"] + gt["width"] * gt["dx"]).alias("xmax"),
        (gt["y0"] + (F.col("last") + 1) * gt["dy"]).alias("ymin"), (gt["y0"] + F.col("first") * gt["dy"]).alias("ymax"))


def tree_cover_at_points(points: DataFrame, scanlines: DataFrame) -> DataFrame:
    """Mean percent tree cover at each distinct (``year``, ``longitude``, ``latitude``) that some granule measured.

    Points first find their granules by extent, which gives the scanline and the
    pixel. Only then are scanlines joined, one row per point and granule, so no
    pixel is ever turned into a row of its own. Codes above 100, nodata, NaN and
    null are no measurements; a granule stored twice counts once.
    """
    lines = raster.tree_cover_scanlines(scanlines)
    place = ["year", "longitude", "latitude"]
    wanted = points.select(*place).where(usable_point(F.col("longitude"), F.col("latitude"))).distinct()
    row, column = pixel_at(F.col("longitude"), F.col("latitude"), F.col("gt"))
    pixels = points_in_boxes(wanted, granule_extents(lines), GRANULE_CELL_DEG, ("longitude", "latitude")) \
        .select(*place, "granule_id", "gt", row.alias("row"), column.alias("column")).where("row IS NOT NULL AND column IS NOT NULL")
    value = F.get("values", F.col("column"))
    return pixels.join(lines.select("year", "granule_id", "gt", "row", "values"), ["year", "granule_id", "gt", "row"]) \
        .select(*place, "granule_id", value.alias("value")).where(F.col("value").between(0, 100)) \
        .groupBy(*place, "granule_id").agg(F.max("value").alias("value")) \
        .groupBy(*place).agg(F.avg("value").alias("tree_cover"), F.count(F.lit(1)).alias("granules"))


def tree_cover_at_fires(fires: DataFrame, scanlines: DataFrame) -> DataFrame:
    """Every fire row with the tree cover at its location in its year and the number of granules that measured it.

    ``tree_cover`` is null and ``granules`` 0 where nothing was measured, as for a missing coordinate.
    """
    kept = fires.select("year", "index", "longitude", "latitude")
    cover = tree_cover_at_points(kept, scanlines).withColumn("_part", F.lit(0))
    # Rows without a usable point match nothing; a number of their own keeps them from meeting in one task.
    part = F.when(usable_point(F.col("longitude"), F.col("latitude")), 0).otherwise(1 + F.pmod(F.hash("index"), F.lit(1000)))
    return kept.withColumn("_part", part).join(cover, ["year", "longitude", "latitude", "_part"], "left") \
        .select(*kept.columns, "tree_cover", F.coalesce("granules", F.lit(0).cast("long")).alias("granules"))


# Reference SQL (DuckDB): every fire against every scanline, and every pixel of those that hold its latitude.
TREE_COVER_AT_FIRES_SQL = """
WITH fires AS (SELECT row_number() OVER () AS id, year, "index", longitude, latitude FROM fire_detections),
lines AS (SELECT DISTINCT year, granule_id, "row", gt, "values" FROM tile_rows WHERE band = 'Percent_Tree_Cover'),
hits AS (
  SELECT f.id, l.granule_id, unnest(list_filter("values", lambda v, i: gt.x0 + (i - 1) * gt.dx <= f.longitude
                                                                      AND f.longitude < gt.x0 + i * gt.dx)) AS v
  FROM fires f JOIN lines l ON f.year = l.year AND l.gt.y0 + l."row" * l.gt.dy >= f.latitude
                           AND f.latitude > l.gt.y0 + (l."row" + 1) * l.gt.dy
),
measured AS (SELECT DISTINCT id, granule_id, v FROM hits WHERE v BETWEEN 0 AND 100),
cover AS (SELECT id, avg(v) AS tree_cover, count(*) AS granules FROM measured GROUP BY id)
SELECT f.year, f."index", f.longitude, f.latitude, c.tree_cover, CAST(coalesce(c.granules, 0) AS BIGINT) AS granules
FROM fires f LEFT JOIN cover c ON f.id = c.id
"""

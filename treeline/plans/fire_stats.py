"""Summaries of flagged fires: per country, month, cell, granule and running totals.

Every summary starts from the flagged fire table and reduces it with one
grouped aggregation (partial aggregation first, so the shuffle carries one
row per group and task). Windows run only on the small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.functions.codes import is_valid_code, repaired_code
from treeline.functions.geodesy import box_area_sqkm
from treeline.operators.nearest import distance_to_boxes
from treeline.operators.spatial import POINT_CELL_DEG, cell_of, covered_by, explode_extent, usable_point
from treeline.plans.fires import FLAG



def _in_forest():
    return F.col(FLAG)


def _coded(flagged: DataFrame) -> DataFrame:
    return flagged.withColumn("code", repaired_code())


def fire_counts_by_country_year(flagged: DataFrame) -> DataFrame:
    """Fires and fires in forest per (year, filed code); NULL code is one group."""
    g = _coded(flagged).groupBy("year", "code").agg(
        F.count(F.lit(1)).alias("fires"), F.count_if(_in_forest()).alias("fires_inside_forest"))
    return g.select("year", "code", "fires", "fires_inside_forest",
                    (F.col("fires_inside_forest") / F.col("fires")).alias("share"))


def monthly_fires_in_forest(flagged: DataFrame) -> DataFrame:
    """Fires and fires in forest per acquisition month ('YYYY-MM'), across all years."""
    return flagged.groupBy(F.substring("acq_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("fires"), F.count_if(_in_forest()).alias("fires_inside_forest"))


def _valid_code_counts(flagged: DataFrame) -> DataFrame:
    coded = _coded(flagged).where(is_valid_code(F.col("code")))
    return coded.groupBy("year", "code").agg(F.count_if(_in_forest()).alias("fires_inside_forest"))


def top_countries_by_fires_in_forest(flagged: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` codes with most fires in forest per year (ties by code, ascending)."""
    counts = _valid_code_counts(flagged)
    w = Window.partitionBy("year").orderBy(F.col("fires_inside_forest").desc(), F.col("code").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", "rank", "code", "fires_inside_forest")


def cumulative_fires_in_forest(flagged: DataFrame) -> DataFrame:
    """Fires in forest per (code, year) and their running total over years."""
    counts = _valid_code_counts(flagged)
    w = Window.partitionBy("code").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("code", "year", "fires_inside_forest",
                         F.sum("fires_inside_forest").over(w).alias("cumulative"))


def frp_in_forest_by_country(flagged: DataFrame) -> DataFrame:
    """Total and mean fire radiative power inside and outside forest, per (year, code)."""
    coded = _coded(flagged).where(is_valid_code(F.col("code")))
    return coded.groupBy("year", "code", _in_forest().alias("in_forest")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("frp").alias("frp_sum"), F.avg("frp").alias("frp_mean"))


def in_range(lon, lat):
    return usable_point(lon, lat) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def fires_by_cell(flagged: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Fires and fires in forest per one-degree cell and year (valid coordinates only)."""
    lon, lat = F.col("longitude"), F.col("latitude")
    f = flagged.where(in_range(lon, lat))
    return f.groupBy("year", cell_of(lon, cell_deg).cast("int").alias("cell_x"),
                     cell_of(lat, cell_deg).cast("int").alias("cell_y")).agg(
        F.count(F.lit(1)).alias("fires"), F.count_if(_in_forest()).alias("fires_inside_forest"))


def fire_point_keys(fires: DataFrame) -> DataFrame:
    """Distinct fire points ``(year, index, longitude, latitude)`` with their multiplicity.

    Repeated rows collapse before any spatial join; results are expanded back
    by ``copies``, so every fire row still counts.
    """
    lon, lat = F.col("longitude"), F.col("latitude")
    return (fires.where(usable_point(lon, lat)).groupBy("year", "index", "longitude", "latitude")
                 .agg(F.count(F.lit(1)).alias("copies")))


def fires_in_forest_by_granule(fires: DataFrame, boxes: DataFrame, cell_deg: float = POINT_CELL_DEG) -> DataFrame:
    """Fire rows lying in at least one box of each granule, per (year, granule_id).

    A point counts once per granule however many of its boxes cover it, and
    for every granule that covers it. Granules with boxes but no fires get 0.
    """
    keys = fire_point_keys(fires)
    pts = keys.withColumn("cell_x", cell_of(F.col("longitude"), cell_deg)) \
              .withColumn("cell_y", cell_of(F.col("latitude"), cell_deg))
    bx = explode_extent(boxes.select("year", "granule_id", "xmin", "ymin", "xmax", "ymax"), cell_deg)
    pairs = pts.join(bx, ["year", "cell_x", "cell_y"]).where(
        covered_by(F.col("longitude"), F.col("latitude"), F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")))
    per_granule = (pairs.select("year", "index", "longitude", "latitude", "copies", "granule_id").distinct()
                        .groupBy("year", "granule_id").agg(F.sum("copies").alias("fires")))
    granules = boxes.select("year", "granule_id").distinct()
    out = granules.join(per_granule, ["year", "granule_id"], "left")
    return out.select("year", "granule_id", F.coalesce(F.col("fires"), F.lit(0)).cast("long").alias("fires"))


def nearest_forest_distance(fires: DataFrame, boxes: DataFrame, max_deg: float = 0.5) -> DataFrame:
    """Planar lon/lat distance from each fire row to the nearest box of its year, if within ``max_deg``."""
    points = fires.select("year", "index", F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    return distance_to_boxes(points, boxes, max_deg)


def near_forest_points(fires: DataFrame, boxes: DataFrame, cell_deg: float = POINT_CELL_DEG) -> DataFrame:
    """Distinct fire points ``(year, longitude, latitude)`` within one pixel of a box of their year.

    A box is grown by one of its own pixels on every side (its width over
    its run length sideways, its row height up and down), so a point counts
    when it falls in a pixel next to, or diagonal to, a forest pixel, edges
    included. Repeated points and repeated box geometries collapse in partial
    aggregation before the grid join, so a hot fire row or a granule stored
    many times adds no join work.
    """
    pw = (F.col("xmax") - F.col("xmin")) / (F.col("col_end") - F.col("col_start"))
    ph = F.col("ymax") - F.col("ymin")
    grown = boxes.select("year", (F.col("xmin") - pw).alias("xmin"), (F.col("ymin") - ph).alias("ymin"),
                         (F.col("xmax") + pw).alias("xmax"), (F.col("ymax") + ph).alias("ymax")).distinct()
    x, y = F.col("longitude"), F.col("latitude")
    pts = fires.where(usable_point(x, y)).select("year", "longitude", "latitude").distinct()
    pts = pts.withColumn("cell_x", cell_of(x, cell_deg)).withColumn("cell_y", cell_of(y, cell_deg))
    pairs = pts.join(explode_extent(grown, cell_deg), ["year", "cell_x", "cell_y"])
    hit = pairs.where(covered_by(x, y, F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")))
    return hit.select("year", "longitude", "latitude").distinct()


def forest_edge_fires(flagged: DataFrame, boxes: DataFrame, cell_deg: float = POINT_CELL_DEG) -> DataFrame:
    """Per (year, filed code): fires, fires in and outside forest, and outside fires at a forest edge.

    An edge fire is a row outside forest (its flag is false) whose point is
    within one pixel of a forest box (:func:`near_forest_points`). These are
    the detections a one-pixel shift of the tree-cover grid could turn into
    forest fires. ``edge_share`` is edge fires over fires outside forest,
    NULL when there are none. NULL codes form one group.
    """
    near = near_forest_points(flagged, boxes, cell_deg).withColumn("_near", F.lit(True))
    rows = _coded(flagged).select("year", "code", "longitude", "latitude", FLAG)
    marked = rows.join(near, ["year", "longitude", "latitude"], "left")
    edge = ~F.col(FLAG) & F.coalesce(F.col("_near"), F.lit(False))
    g = marked.groupBy("year", "code").agg(
        F.count(F.lit(1)).alias("fires"), F.count_if(_in_forest()).alias("fires_inside_forest"),
        F.count_if(edge).alias("edge_fires"))
    outside = F.col("fires") - F.col("fires_inside_forest")
    return g.select("year", "code", "fires", "fires_inside_forest", outside.alias("fires_outside_forest"),
                    "edge_fires", F.when(outside > 0, F.col("edge_fires") / outside).alias("edge_share"))


def forest_density_by_cell(boxes: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Forest box area per one-degree cell and year, and the share of the cell it covers.

    Each box is clipped to every cell it overlaps with positive width and
    height; areas are ellipsoidal and repeats count in full.
    """
    c = cell_deg
    lo_x = cell_of(F.col("xmin"), c)
    hi_x = F.ceil(F.col("xmax") / c) - 1
    lo_y = cell_of(F.col("ymin"), c)
    hi_y = F.ceil(F.col("ymax") / c) - 1
    cells = (boxes.select("year", "xmin", "ymin", "xmax", "ymax")
                  .withColumn("cell_x", F.explode(F.sequence(lo_x, F.greatest(lo_x, hi_x))))
                  .withColumn("cell_y", F.explode(F.sequence(lo_y, F.greatest(lo_y, hi_y)))))
    cx0 = F.col("cell_x") * c
    cy0 = F.col("cell_y") * c
    a = box_area_sqkm(F.greatest(F.col("xmin"), cx0), F.greatest(F.col("ymin"), cy0),
                      F.least(F.col("xmax"), cx0 + c), F.least(F.col("ymax"), cy0 + c))
    w = F.least(F.col("xmax"), cx0 + c) - F.greatest(F.col("xmin"), cx0)
    h = F.least(F.col("ymax"), cy0 + c) - F.greatest(F.col("ymin"), cy0)
    clipped = cells.where((w > 0) & (h > 0)).withColumn("a", a)
    agg = clipped.groupBy("year", "cell_x", "cell_y").agg(F.sum("a").alias("forest_sqkm"))
    cell_area = box_area_sqkm(F.col("cell_x") * c, F.col("cell_y") * c, F.col("cell_x") * c + c,
                              F.col("cell_y") * c + c)
    return agg.where(F.col("forest_sqkm") > 0).select(
        "year", F.col("cell_x").cast("int"), F.col("cell_y").cast("int"), "forest_sqkm",
        (F.col("forest_sqkm") / cell_area).alias("share"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the oracle tests, over the flagged-fire CTE.
# ---------------------------------------------------------------------------

def _flagged_cte() -> str:
    from treeline.plans.fires import FLAGGED_FIRES_CTE
    return FLAGGED_FIRES_CTE


_CODED = """,
coded AS (
  SELECT *, CASE WHEN full_names = 'Namibia' THEN 'NA' ELSE country END AS code FROM flagged
)"""

FIRE_COUNTS_BY_COUNTRY_YEAR_SQL = "WITH" + _flagged_cte() + _CODED + """
SELECT year, code, count(*) AS fires, count(*) FILTER (WHERE fire_started_in_forest_area) AS fires_inside_forest,
       count(*) FILTER (WHERE fire_started_in_forest_area) / count(*) AS share
FROM coded GROUP BY year, code
"""

MONTHLY_FIRES_IN_FOREST_SQL = "WITH" + _flagged_cte() + """
SELECT substr(acq_date, 1, 7) AS month, count(*) AS fires,
       count(*) FILTER (WHERE fire_started_in_forest_area) AS fires_inside_forest
FROM flagged GROUP BY 1
"""

_VALID_COUNTS = _CODED + """,
valid_counts AS (
  SELECT year, code, count(*) FILTER (WHERE fire_started_in_forest_area) AS fires_inside_forest
  FROM coded WHERE length(code) = 2 GROUP BY year, code
)"""

TOP_COUNTRIES_BY_FIRES_IN_FOREST_SQL = "WITH" + _flagged_cte() + _VALID_COUNTS + """
SELECT year, CAST(rank AS INTEGER) AS rank, code, fires_inside_forest FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY fires_inside_forest DESC, code ASC) AS rank
  FROM valid_counts) WHERE rank <= 5
"""

CUMULATIVE_FIRES_IN_FOREST_SQL = "WITH" + _flagged_cte() + _VALID_COUNTS + """
SELECT code, year, fires_inside_forest,
       CAST(sum(fires_inside_forest) OVER (PARTITION BY code ORDER BY year) AS BIGINT) AS cumulative
FROM valid_counts
"""

FRP_IN_FOREST_BY_COUNTRY_SQL = "WITH" + _flagged_cte() + _CODED + """
SELECT year, code, fire_started_in_forest_area AS in_forest, count(*) AS "rows", sum(frp) AS frp_sum,
       avg(frp) AS frp_mean
FROM coded WHERE length(code) = 2 GROUP BY year, code, fire_started_in_forest_area
"""

FIRES_BY_CELL_SQL = "WITH" + _flagged_cte() + """
SELECT year, CAST(floor(longitude) AS INTEGER) AS cell_x, CAST(floor(latitude) AS INTEGER) AS cell_y,
       count(*) AS fires, count(*) FILTER (WHERE fire_started_in_forest_area) AS fires_inside_forest
FROM flagged
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2, 3
"""

FIRES_IN_FOREST_BY_GRANULE_SQL = "WITH" + _flagged_cte() + """,
covered AS (
  SELECT DISTINCT f.rid, b.year, b.granule_id
  FROM (SELECT row_number() OVER () AS rid, * FROM fire_detections) f
  JOIN boxes b ON f.year = b.year AND f.longitude BETWEEN b.xmin AND b.xmax AND f.latitude BETWEEN b.ymin AND b.ymax
),
granules AS (SELECT DISTINCT year, granule_id FROM boxes)
SELECT g.year, g.granule_id, CAST(count(c.rid) AS BIGINT) AS fires
FROM granules g LEFT JOIN covered c ON g.year = c.year AND g.granule_id = c.granule_id
GROUP BY g.year, g.granule_id
"""

NEAREST_FOREST_DISTANCE_SQL = "WITH" + _flagged_cte() + """,
pts AS (SELECT row_number() OVER () AS rid, year, "index", longitude, latitude FROM fire_detections
        WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)),
near AS (
  SELECT p.rid, min(sqrt(greatest(b.xmin - p.longitude, 0, p.longitude - b.xmax) ** 2
                       + greatest(b.ymin - p.latitude, 0, p.latitude - b.ymax) ** 2)) AS d
  FROM pts p JOIN boxes b ON p.year = b.year
   AND p.longitude BETWEEN b.xmin - 0.5 AND b.xmax + 0.5 AND p.latitude BETWEEN b.ymin - 0.5 AND b.ymax + 0.5
  GROUP BY p.rid
)
SELECT p.year, p."index", CASE WHEN n.d <= 0.5 THEN n.d END AS distance_deg
FROM pts p LEFT JOIN near n ON p.rid = n.rid
"""


FOREST_EDGE_FIRES_SQL = "WITH" + _flagged_cte() + _CODED + """,
near AS (
  SELECT DISTINCT f.year, f.longitude, f.latitude
  FROM fire_detections f JOIN boxes b
    ON f.year = b.year
   AND f.longitude BETWEEN b.xmin - (b.xmax - b.xmin) / (b.col_end - b.col_start)
                       AND b.xmax + (b.xmax - b.xmin) / (b.col_end - b.col_start)
   AND f.latitude BETWEEN b.ymin - (b.ymax - b.ymin) AND b.ymax + (b.ymax - b.ymin)
),
marked AS (
  SELECT c.year, c.code, c.fire_started_in_forest_area AS inside,
         NOT c.fire_started_in_forest_area AND n.year IS NOT NULL AS edge
  FROM coded c LEFT JOIN near n ON c.year = n.year AND c.longitude = n.longitude AND c.latitude = n.latitude
)
SELECT year, code, count(*) AS fires, count(*) FILTER (WHERE inside) AS fires_inside_forest,
       count(*) - count(*) FILTER (WHERE inside) AS fires_outside_forest,
       count(*) FILTER (WHERE edge) AS edge_fires,
       CASE WHEN count(*) - count(*) FILTER (WHERE inside) > 0
            THEN count(*) FILTER (WHERE edge) / (count(*) - count(*) FILTER (WHERE inside)) END AS edge_share
FROM marked GROUP BY year, code
"""

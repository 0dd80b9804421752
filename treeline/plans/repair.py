"""Fire rows made fit for analysis: repeats dropped, exchanged coordinates put back, a usable country code for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.functions.codes import drop_unassigned_iso, patched_iso, repaired_code
from treeline.operators.fire_rows import dedupe_fire_rows
from treeline.operators.sizes import broadcast_up_to
from treeline.operators.spatial import covered_by, usable_point
from treeline.plans.countries import locate_fires

# One row per country code, with four numbers for each of its outline rows.
MAX_BROADCAST_CODES = 100_000


def outline_extents(shapes: DataFrame) -> DataFrame:
    """``(filed, extents)``: the lon/lat rectangles around the outline rows of each country code."""
    vertices = F.flatten(F.flatten("geom"))
    x, y = vertices["x"], vertices["y"]
    extent = F.struct(F.array_min(x).alias("xmin"), F.array_min(y).alias("ymin"), F.array_max(x).alias("xmax"), F.array_max(y).alias("ymax"))
    coded = drop_unassigned_iso(shapes.withColumn("iso_a2", patched_iso()))
    return coded.select(F.col("iso_a2").alias("filed"), extent.alias("extent")).groupBy("filed").agg(F.collect_list("extent").alias("extents"))


def _in_some(x: Column, y: Column) -> Column:
    return F.exists("extents", lambda e: covered_by(x, y, e["xmin"], e["ymin"], e["xmax"], e["ymax"]))


def repair_fire_rows(fires: DataFrame, shapes: DataFrame, pieces: DataFrame) -> DataFrame:
    """Every distinct fire row with ``swapped`` and ``code`` added.

    Coordinates were exchanged when the point lies outside all rectangles of its
    filed country and the exchanged point in one of them; they are put back. The
    filed code counts without surrounding spaces and in upper case, if some outline
    has it; the other rows get the code of the outline around them, the least of
    several, or null. ``country`` stays as filed.

    The rectangles settle most rows without looking at an outline. Only the points
    of rows without a usable code are searched for in ``pieces``, each once.
    """
    extents = broadcast_up_to(outline_extents(shapes), MAX_BROADCAST_CODES)
    x, y = F.col("longitude"), F.col("latitude")

    def with_filed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("filed", F.upper(F.trim(repaired_code()))).join(extents, "filed", "left")

    homeless = with_filed(fires.select("longitude", "latitude", "country", "full_names")).where(F.col("extents").isNull() & usable_point(x, y))
    located = locate_fires(homeless.select("longitude", "latitude").distinct(), drop_unassigned_iso(pieces), keep_unmatched=False) \
        .groupBy("longitude", "latitude").agg(F.min("shape_iso_a2").alias("around")).withColumn("_part", F.lit(0))

    # Only rows without a usable code look for their point; the others keep apart by a number of their own.
    part = F.when(F.col("extents").isNull() & usable_point(x, y), 0).otherwise(1 + F.pmod(F.hash("index"), F.lit(1000)))
    swapped = F.coalesce(~_in_some(x, y) & _in_some(y, x), F.lit(False))
    checked = with_filed(dedupe_fire_rows(fires)).withColumn("swapped", swapped).withColumn("_part", part) \
        .join(located, ["longitude", "latitude", "_part"], "left") \
        .withColumn("code", F.when(F.col("extents").isNotNull(), F.col("filed")).otherwise(F.col("around")))
    put_back = {"longitude": F.when(F.col("swapped"), y).otherwise(x).alias("longitude"),
                "latitude": F.when(F.col("swapped"), x).otherwise(y).alias("latitude")}
    return checked.select(*[put_back.get(c, F.col(c)) for c in fires.columns], "swapped", "code")


# Reference SQL (DuckDB): every homeless point against every edge of every outline.
REPAIR_FIRE_ROWS_SQL = """
WITH outlines AS (
  SELECT CASE name WHEN 'France' THEN 'FR' WHEN 'Norway' THEN 'NO' ELSE iso_a2 END AS code, row_number() OVER () AS shape, geom FROM country_shapes
),
parts AS (SELECT code, shape, unnest(range(len(geom))) AS part, unnest(geom) AS rings FROM outlines WHERE code <> '-99'),
rings AS (SELECT code, shape, part, unnest(rings) AS ring FROM parts),
edges AS (SELECT code, shape, part, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
extents AS (SELECT code, shape, min(a.x) AS xmin, max(a.x) AS xmax, min(a.y) AS ymin, max(a.y) AS ymax FROM edges GROUP BY ALL),
fires AS (
  SELECT *, row_number() OVER () AS id, CASE WHEN full_names = 'Namibia' THEN 'NA' ELSE upper(trim(country, ' ')) END AS filed
  FROM (SELECT DISTINCT * FROM fire_detections)
),
tested AS (
  SELECT id, coalesce(bool_or(longitude BETWEEN xmin AND xmax AND latitude BETWEEN ymin AND ymax), false) AS fits,
         coalesce(bool_or(latitude BETWEEN xmin AND xmax AND longitude BETWEEN ymin AND ymax), false) AS fits_exchanged
  FROM fires JOIN extents ON filed = code GROUP BY id
),
homeless AS (SELECT id, longitude AS x, latitude AS y FROM fires WHERE id NOT IN (SELECT id FROM tested)),
met AS (
  SELECT id, code, shape, part,
         count(*) FILTER (WHERE (a.y > y) <> (b.y > y) AND x < a.x + (y - a.y) * (b.x - a.x) / (b.y - a.y)) % 2 = 1
         OR bool_or((b.x - a.x) * (y - a.y) = (b.y - a.y) * (x - a.x) AND x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
                    AND y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)) AS inside
  FROM homeless, edges GROUP BY ALL
),
around AS (SELECT id, min(code) AS code FROM met WHERE inside GROUP BY id)
SELECT f.* EXCLUDE (id, filed) REPLACE (CASE WHEN fits_exchanged AND NOT fits THEN latitude ELSE longitude END AS longitude,
                                        CASE WHEN fits_exchanged AND NOT fits THEN longitude ELSE latitude END AS latitude),
       coalesce(fits_exchanged AND NOT fits, false) AS swapped, CASE WHEN t.id IS NOT NULL THEN filed ELSE a.code END AS code
FROM fires f LEFT JOIN tested t ON f.id = t.id LEFT JOIN around a ON f.id = a.id
"""

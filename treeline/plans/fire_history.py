"""What burned before around each fire."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.functions.timefmt import acquired_at
from treeline.operators.spatial import usable_point
from treeline.sources.tables import FIRE_NAMES
from treeline.streaming.jobs import _acquired_sql

SPHERE_RADIUS_KM = 6371.007181
REACH_KM = 1.0
# Width of the cubes that near places share, in reaches.
CUBE_REACHES = 8
YEAR_MINUTES = 365 * 24 * 60


def with_cubes(points: DataFrame, reach_km: float = REACH_KM, around: bool = False) -> DataFrame:
    """Each point in space, ``x``, ``y`` and ``z`` in km, with the ``cube`` that holds it; with ``around``, once for every cube within reach.

    Cubes are several times as wide as the reach, so most points have only one cube within reach.
    """
    lon, lat = F.radians("longitude"), F.radians("latitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = points.select("*", *[(SPHERE_RADIUS_KM * v).alias(k) for k, v in axes.items()])
    # A little more than the reach, so that rounding loses no point.
    margin, width = 1.001 * reach_km if around else 0.0, CUBE_REACHES * reach_km
    for k in axes:
        placed = placed.withColumn(f"_{k}", F.explode(F.sequence(F.floor((F.col(k) - margin) / width), F.floor((F.col(k) + margin) / width)))) \
            if around else placed.withColumn(f"_{k}", F.floor(F.col(k) / width))
    cube = (F.col("_x") * F.lit(1 << 20) + F.col("_y")) * F.lit(1 << 20) + F.col("_z")
    return placed.withColumn("cube", cube).drop(*[f"_{k}" for k in axes])


def _within_reach(places: DataFrame, others: DataFrame, reach_km: float) -> DataFrame:
    """Every place with each of the ``others`` at most ``reach_km`` away, in the place's ``cube``; names of the others' coordinates begin with ``near_``."""
    around = with_cubes(others, reach_km, around=True).withColumnsRenamed({c: f"near_{c}" for c in ("longitude", "latitude", "x", "y", "z")})
    straight = 2 * SPHERE_RADIUS_KM * math.sin(reach_km / (2 * SPHERE_RADIUS_KM))
    apart = sum((F.col(k) - F.col(f"near_{k}")) ** 2 for k in ("x", "y", "z"))
    return with_cubes(places, reach_km).join(around, "cube").where(apart <= straight ** 2)


def near_places(places: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Every pair of places at most ``reach_km`` apart along the great circle, each with itself too.

    Places, ``longitude`` and ``latitude`` in degrees, are points in space on a
    sphere. Cubes then hold near places together anywhere on earth, at the poles
    and the date line as well.
    """
    places = places.select("longitude", "latitude")
    return _within_reach(places, places, reach_km).select("longitude", "latitude", "near_longitude", "near_latitude")


def earlier_fires_nearby(fires: DataFrame) -> DataFrame:
    """Every distinct fire row with the number of fires within 1 km in the 365 days before it and the hours since the last one ever.

    Rows are never paired with rows. Fires of one place and minute are counted
    first, and each place then gets one timeline of all that burned around it, on
    which both answers are running values. The timelines are made and read in the
    places' own cubes, and only the minutes at which a place itself burned leave them.
    """
    timed = fires.select(*FIRE_NAMES).distinct().withColumn("acquired_at", acquired_at()) \
        .where(usable_point(F.col("longitude"), F.col("latitude")) & F.col("acquired_at").isNotNull()) \
        .select("year", "index", "longitude", "latitude", "acquired_at", F.floor(F.unix_seconds("acquired_at") / 60).alias("minute"))
    place = ["longitude", "latitude"]
    burnt = timed.groupBy(*place, "minute").agg(F.count(F.lit(1)).alias("fires"))
    own = (F.col("longitude") == F.col("near_longitude")) & (F.col("latitude") == F.col("near_latitude"))
    timeline = _within_reach(timed.select(*place).distinct(), burnt, REACH_KM).select("cube", *place, "minute", "fires", own.alias("own"))
    order = Window.partitionBy("cube", *place).orderBy("minute")
    history = timeline.select(*place, "minute", "own", F.sum("fires").over(order.rangeBetween(-YEAR_MINUTES, -1)).alias("before"),
                              F.max("minute").over(order.rangeBetween(Window.unboundedPreceding, -1)).alias("last")).where("own").drop("own")
    return timed.join(history, [*place, "minute"]).select(
        "year", "index", "acquired_at", F.coalesce("before", F.lit(0).cast("long")).alias("fires_365d"),
        ((F.col("minute") - F.col("last")) / 60).alias("hours_since_last"))


# Reference SQL (DuckDB): every fire against every earlier one.
EARLIER_FIRES_NEARBY_SQL = f"""
WITH timed AS (SELECT *, {_acquired_sql()} AS t FROM (SELECT DISTINCT * FROM fire_detections)),
fires AS (SELECT row_number() OVER () AS id, year, "index", t, longitude AS x, latitude AS y FROM timed
          WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND t IS NOT NULL),
earlier AS (
  SELECT a.id, b.t FROM fires a JOIN fires b ON b.t < a.t AND b.y BETWEEN a.y - 0.01 AND a.y + 0.01 AND b.x BETWEEN a.x - 0.5 AND a.x + 0.5
  WHERE 2 * {SPHERE_RADIUS_KM} * asin(sqrt(pow(sin(radians(b.y - a.y) / 2), 2)
        + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2))) <= {REACH_KM}
)
SELECT year, "index", f.t AS acquired_at, count(*) FILTER (WHERE e.t >= f.t - INTERVAL 365 DAYS) AS fires_365d,
       date_diff('minute', max(e.t), f.t) / 60 AS hours_since_last
FROM fires f LEFT JOIN earlier e ON f.id = e.id GROUP BY f.id, year, "index", f.t
"""

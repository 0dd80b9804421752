"""Does forest that burned disappear more often than forest that did not?"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from treeline.operators.places import PER_DEGREE, PLACES_CTE, lists_of, place_of
from treeline.operators.raster import FOREST_THRESHOLD
from treeline.operators.shipping import ship_module
from treeline.operators.spatial import usable_point

ship_module("treeline.operators.places")
ship_module(__name__)

_CHANGE = pa.struct([("from_year", pa.int32()), ("to_year", pa.int32()), ("burned", pa.bool_()), ("places", pa.int64()), ("lost", pa.int64())])


def _count_changes(history: pa.Array, burns: pa.Array) -> pa.Array:
    """Counts of forest places by the next year they are seen, for one line of one degree; runs on executors."""
    rows, entries = lists_of(history)
    years, cover = entries.field("year").to_numpy(), lists_of(entries.field("values"))[1].to_numpy().reshape(-1, PER_DEGREE)
    fires, fire = lists_of(burns)
    fire_year, fire_at = (fire.field(n).to_numpy() for n in ("year", "at"))
    out = []
    for i in range(len(history)):
        order = rows[i] + np.argsort(years[rows[i]:rows[i + 1]])
        when, seen = years[order], (cover[order] >= 0) & (cover[order] <= 100)
        forest = seen & (cover[order] >= FOREST_THRESHOLD)
        burn_year, burn_at = fire_year[fires[i]:fires[i + 1]], fire_at[fires[i]:fires[i + 1]]
        places, lost = Counter(), Counter()
        for a in range(len(when)):
            waiting = forest[a].copy()
            for b in range(a + 1, len(when)):
                if not waiting.any():
                    break
                now = waiting & seen[b]
                burned = np.zeros(PER_DEGREE, bool)
                burned[burn_at[(burn_year >= when[a]) & (burn_year < when[b])]] = True
                for flag, some in ((True, now & burned), (False, now & ~burned)):
                    places[int(when[a]), int(when[b]), flag] += int(some.sum())
                    lost[int(when[a]), int(when[b]), flag] += int((some & ~forest[b]).sum())
                waiting &= ~seen[b]
        out.append([(*k, n, lost[k]) for k, n in places.items() if n])
    return pa.array([[dict(zip(_CHANGE.names, row)) for row in rows] for rows in out], pa.list_(_CHANGE))


_changes_udf = F.arrow_udf(_count_changes, from_arrow_type(pa.list_(_CHANGE)))


def forest_loss_after_fire(fires: DataFrame, mosaic: DataFrame) -> DataFrame:
    """Forest places by the next year in which they were measured, burned in between or not, and how many are forest no more.

    ``mosaic`` is :func:`treeline.operators.places.tree_cover_mosaic`. All years of
    one line of one degree meet in one group, which holds at most one array a
    year, and so do the different places on it that burned. Only counts leave it.
    """
    x, y = F.col("longitude"), F.col("latitude")
    history = mosaic.groupBy("degree", "line").agg(F.collect_list(F.struct("year", "values")).alias("history"))
    burns = fires.where(usable_point(x, y)).select("year", place_of(x).alias("px"), place_of(y).alias("line")) \
        .select("line", F.floor(F.col("px") / PER_DEGREE).cast("int").alias("degree"),
                F.struct("year", F.pmod("px", F.lit(PER_DEGREE)).alias("at")).alias("burn")) \
        .groupBy("degree", "line").agg(F.collect_set("burn").alias("burns"))
    none = F.array().cast("array<struct<year:int, at:int>>")
    changes = history.join(burns, ["degree", "line"], "left") \
        .select(F.inline(_changes_udf("history", F.coalesce("burns", none))))
    return changes.groupBy("from_year", "to_year", "burned").agg(F.sum("places").alias("places"), F.sum("lost").alias("lost")) \
        .withColumn("lost_share", F.col("lost") / F.col("places"))


FOREST_LOSS_AFTER_FIRE_SQL = "WITH" + PLACES_CTE + """,
seen AS (SELECT year, px, py, cover, lead(year) OVER (PARTITION BY px, py ORDER BY year) AS to_year,
                lead(cover) OVER (PARTITION BY px, py ORDER BY year) AS later FROM places WHERE cover BETWEEN 0 AND 100),
burns AS (SELECT DISTINCT year, floor(512 * longitude) AS px, floor(512 * latitude) AS py FROM fire_detections),
steps AS (
  SELECT year AS from_year, to_year, later < 30 AS gone,
         EXISTS (SELECT 1 FROM burns b WHERE b.px = s.px AND b.py = s.py AND b.year >= s.year AND b.year < s.to_year) AS burned
  FROM seen s WHERE cover >= 30 AND to_year IS NOT NULL
)
SELECT from_year, to_year, burned, count(*) AS places, count(*) FILTER (WHERE gone) AS lost, lost / places AS lost_share
FROM steps GROUP BY ALL
"""

"""Distance from each point to the nearest of many boxes.

Points and boxes are dealt to large square blocks, a box to every block within
reach of it. A task searches the boxes of a block with a packed R-tree (Roussopoulos
and Leifker, SIGMOD 1985), so a point is compared with a few dozen boxes
however many lie around it, and is shuffled once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.operators.shipping import ship_module
from treeline.operators.spatial import cell_of, cell_range, usable_point

ship_module(__name__)

BLOCK_DEG = 2.0
# The points of a crowded block are split into parts of about so many, each searched by itself.
PART_POINTS = 500_000
FAN_OUT = 4
SLICE_POINTS = 1 << 14


def _squared_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    d = np.maximum(np.maximum(low - points, points - high), 0.0)
    return d[0] * d[0] + d[1] * d[1]


def _along_z_curve(low: np.ndarray) -> np.ndarray:
    """An order in which boxes that follow each other lie close together."""
    corner = low.min(axis=1, keepdims=True)
    size = np.maximum((low - corner).max(), 1e-9)
    bits = ((low - corner) / size * 0xFFFF).astype(np.int64)
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        bits = (bits | (bits << shift)) & mask
    return np.argsort(bits[0] | (bits[1] << 1))


def nearest_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray, reach: float) -> np.ndarray:
    """Distance of every point to the nearest box; a little more than ``reach`` where none is so near.

    All arrays have a row for x and one for y; ``low`` and ``high`` are the corners of the boxes.
    """
    best = np.full(points.shape[1], (reach * (1 + 1e-9)) ** 2)
    if not low.shape[1]:
        return np.sqrt(best)
    order = _along_z_curve(low)
    # The least and the greatest low corner of each node's boxes, and the same of their high corners.
    levels = [(low[:, order], low[:, order], high[:, order], high[:, order])]
    while (n := levels[-1][0].shape[1]) > FAN_OUT:
        starts = np.arange(0, n, FAN_OUT)
        levels.append(tuple(pick.reduceat(side, starts, axis=1)
                            for pick, side in zip((np.minimum, np.maximum) * 2, levels[-1])))
    for first in range(0, len(best), SLICE_POINTS):
        near, found = points[:, first:first + SLICE_POINTS], best[first:first + SLICE_POINTS]
        who, node = np.arange(near.shape[1]), np.zeros(near.shape[1], np.int64)
        for least_low, most_low, least_high, most_high in reversed(levels):
            who = np.repeat(who, FAN_OUT)
            node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            who, node = who[node < least_low.shape[1]], node[node < least_low.shape[1]]
            if not len(who):
                break
            here = near[:, who]
            # No box of the node is farther than this; on the last level it is the distance itself.
            farthest = _squared_distance(here, most_low[:, node], least_high[:, node])
            starts = np.flatnonzero(np.diff(who, prepend=-1))
            found[who[starts]] = np.minimum(found[who[starts]], np.minimum.reduceat(farthest, starts))
            open_ = _squared_distance(here, least_low[:, node], most_high[:, node]) <= found[who]
            who, node = who[open_], node[open_]
    return np.sqrt(best)


def distance_to_boxes(points: DataFrame, boxes: DataFrame, reach: float) -> DataFrame:
    """``(year, index, distance_deg)`` for every row of ``points`` with usable ``x`` and ``y``.

    The distance to the nearest box of the same year, NULL if it is more than ``reach``.
    """
    def search(points: pa.Table, boxes: pa.Table) -> pa.Table:
        at, low, high = (np.array([t.column(c).to_numpy() for c in names]) for t, names in (
            (points, ("x", "y")), (boxes, ("xmin", "ymin")), (boxes, ("xmax", "ymax"))))
        distance = nearest_distance(at, low, high, reach)
        return points.select(["year", "index"]).append_column("distance_deg", pa.array(distance, mask=distance > reach))

    block = ["year", "block_x", "block_y"]
    pts = points.where(usable_point(F.col("x"), F.col("y"))).select(
        "year", "index", "x", "y", cell_of(F.col("x"), BLOCK_DEG).alias("block_x"), cell_of(F.col("y"), BLOCK_DEG).alias("block_y"))
    parts = pts.groupBy(*block).agg(F.ceil(F.count(F.lit(1)) / PART_POINTS).alias("parts"))
    pts = pts.join(parts, block, "left").withColumn("part", F.monotonically_increasing_id() % F.coalesce("parts", F.lit(1))).drop("parts")
    usable = usable_point(F.col("xmin"), F.col("ymin")) & usable_point(F.col("xmax"), F.col("ymax"))
    around = boxes.where(usable).select("year", "xmin", "ymin", "xmax", "ymax").distinct() \
        .withColumn("block_x", F.explode(cell_range(F.col("xmin") - reach, F.col("xmax") + reach, BLOCK_DEG))) \
        .withColumn("block_y", F.explode(cell_range(F.col("ymin") - reach, F.col("ymax") + reach, BLOCK_DEG))) \
        .join(parts, block).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return pts.groupBy(*block, "part").cogroup(around.groupBy(*block, "part")) \
        .applyInArrow(search, "year int, index long, distance_deg double")

"""Grid-partitioned spatial joins.

Spark has no spatial index, and a bare range predicate plans as a nested-loop
join. Instead space is cut into a regular grid of ``cell_deg`` cells
(Patel and DeWitt, SIGMOD 1996): a point gets the one cell holding it, an
extent is replicated over every cell its closed bounding box touches, and the
join becomes an equi-join on ``(year, cell_x, cell_y)`` that Spark can
hash-partition, sort-merge, split when skewed (adaptive skew join) or
broadcast. The exact test then runs on the few candidates of each cell.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default grid for point-in-box joins: 1/32 degree (about 3.5 km), a few
# forest-box rows tall, so each point meets a handful of candidates while a
# box is replicated over few cells. Powers of two keep cell boundaries exact.
POINT_CELL_DEG = 1.0 / 32.0
# Points (an id, two coordinates and a cell: some 60 bytes) are broadcast up to so many rows.
MAX_BROADCAST_POINTS = 500_000
# A summary of occupied cells is broadcast up to about so many rows of a year and
# two numbers. Each level joins 4 x 4 cells of the one before into one.
MAX_OCCUPIED_CELLS = 1_000_000
SUMMARY_LEVELS = (0, 2, 4, 6, 8)


def cell_of(coord: Column, cell_deg: float) -> Column:
    """Grid index of a coordinate: ``floor(coord / cell_deg)`` (floor, not truncation)."""
    return F.floor(coord / F.lit(cell_deg))


def cell_range(lo: Column, hi: Column, cell_deg: float) -> Column:
    """All cell indexes from the cell of ``lo`` to that of ``hi``, both included."""
    a = cell_of(F.least(lo, hi), cell_deg)
    b = cell_of(F.greatest(lo, hi), cell_deg)
    return F.sequence(a, b)


def explode_extent(df: DataFrame, cell_deg: float, xmin="xmin", ymin="ymin", xmax="xmax",
                   ymax="ymax") -> DataFrame:
    """Replicate each extent over every grid cell its closed bounding box touches.

    Inclusive ranges mean a point lying exactly on the box's top or right
    edge still finds the box in its own cell.
    """
    return (df.withColumn("cell_x", F.explode(cell_range(F.col(xmin), F.col(xmax), cell_deg)))
              .withColumn("cell_y", F.explode(cell_range(F.col(ymin), F.col(ymax), cell_deg))))


def with_point_cell(df: DataFrame, cell_deg: float, x="x", y="y") -> DataFrame:
    return df.withColumn("cell_x", cell_of(F.col(x), cell_deg)).withColumn("cell_y", cell_of(F.col(y), cell_deg))


def in_occupied_cells(extents: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``extents`` whose cell, or a larger one around it, holds a point; both sides have ``cell_x`` and ``cell_y``.

    The points are summarised by the cells that they occupy, on the finest of
    several levels on which these are few enough to broadcast. Extents far from
    any point are thus dropped where they are read, before any shuffle.
    """
    def cell(level: int) -> list[Column]:
        return [F.shiftright("cell_x", level).alias("cell_x"), F.shiftright("cell_y", level).alias("cell_y")]

    counts = points.agg(*[F.approx_count_distinct(F.xxhash64(*keys, *cell(level))) for level in SUMMARY_LEVELS]).first()
    for level, count in zip(SUMMARY_LEVELS, counts):
        if count <= MAX_OCCUPIED_CELLS:
            occupied = points.select(*keys, *cell(level)).distinct().withColumnsRenamed({c: f"_{c}" for c in (*keys, "cell_x", "cell_y")})
            same = [F.col(k) == F.col(f"_{k}") for k in keys] + [here == F.col(f"_{c}") for here, c in zip(cell(level), ("cell_x", "cell_y"))]
            return extents.join(F.broadcast(occupied), reduce(and_, same), "left_semi")
    return extents


def usable_point(x: Column, y: Column) -> Column:
    """Non-null, non-NaN coordinates (a NaN point lies in no closed box)."""
    return x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)


def covered_by(x: Column, y: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Closed-box containment: points on an edge or corner are covered."""
    return x.between(xmin, xmax) & y.between(ymin, ymax)


def points_in_boxes(points: DataFrame, boxes: DataFrame, cell_deg: float = POINT_CELL_DEG,
                    point_cols=("x", "y"), keys=("year",)) -> DataFrame:
    """Inner spatial join: every (point row, box row) pair with the point in the closed box.

    ``points`` carries columns ``x`` and ``y`` (names configurable); ``boxes``
    carries ``xmin, ymin, xmax, ymax``. Both sides may carry any other
    columns; box columns other than the keys are prefixed ``box_`` only when
    they clash. A point has one cell, so no pair is produced twice; repeated
    rows on either side repeat their pairs, as a relational join does.
    """
    px, py = point_cols
    keys = list(keys)
    pts = with_point_cell(points.where(usable_point(F.col(px), F.col(py))), cell_deg, px, py)
    bx = explode_extent(boxes, cell_deg)
    # Few points go to the boxes; else boxes far from any point are dropped first. Either way those boxes are never shuffled.
    if pts.count() <= MAX_BROADCAST_POINTS:
        pts = F.broadcast(pts)
    else:
        bx = in_occupied_cells(bx, pts, keys)
    joined = pts.join(bx, keys + ["cell_x", "cell_y"], "inner")
    return joined.where(covered_by(F.col(px), F.col(py), F.col("xmin"), F.col("ymin"),
                                   F.col("xmax"), F.col("ymax"))).drop("cell_x", "cell_y")

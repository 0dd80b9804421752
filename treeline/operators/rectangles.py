"""The ground that rectangles cover together, as rectangles that do not overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.operators.spatial import cell_range

# Rectangles are cut into cells of this size: low, so that few different edges
# meet in one, and wide, so that long runs of pixels are cut seldom.
CELL_WIDTH, CELL_HEIGHT = 1.0, 1 / 32


def without_overlap(boxes: DataFrame) -> DataFrame:
    """``(year, xmin, ymin, xmax, ymax)``: the union of each year's boxes, cut into pieces without common area.

    Every cell of a grid is swept on its own. The distinct upper and lower edges
    in it split it into latitude bands; a box takes part in each band that it
    crosses, and since edges are shared, it crosses it fully. Along a band, from
    west to east, a box adds only what reaches beyond all before it. This is one
    running maximum, so any number of boxes can lie on top of one another.
    Boxes without area add nothing.
    """
    corners = ["xmin", "ymin", "xmax", "ymax"]
    cells = boxes.select("year", *corners).where("xmin < xmax AND ymin < ymax").distinct() \
        .withColumn("cell_x", F.explode(cell_range(F.col("xmin"), F.col("xmax"), CELL_WIDTH))) \
        .withColumn("cell_y", F.explode(cell_range(F.col("ymin"), F.col("ymax"), CELL_HEIGHT)))
    west, south = F.col("cell_x") * CELL_WIDTH, F.col("cell_y") * CELL_HEIGHT
    cut = cells.select("year", "cell_x", "cell_y", F.greatest("xmin", west).alias("xmin"), F.greatest("ymin", south).alias("ymin"),
                       F.least("xmax", west + CELL_WIDTH).alias("xmax"), F.least("ymax", south + CELL_HEIGHT).alias("ymax")) \
        .where("xmin < xmax AND ymin < ymax")

    cell = ["year", "cell_x", "cell_y"]
    edges = cut.select(*cell, F.explode(F.array("ymin", "ymax")).alias("edge")).groupBy(*cell).agg(F.sort_array(F.collect_set("edge")).alias("edges"))
    first, last = (F.array_position("edges", F.col(c)).cast("int") for c in ("ymin", "ymax"))
    bands = F.arrays_zip(F.slice("edges", first, last - first).alias("low"), F.slice("edges", first + 1, last - first).alias("high"))
    before = Window.partitionBy(*cell, "low").orderBy("xmin", "xmax").rowsBetween(Window.unboundedPreceding, -1)
    return cut.join(edges, cell).select(*cell, "xmin", "xmax", F.inline(bands)).withColumn("reached", F.max("xmax").over(before)) \
        .select("year", F.greatest("xmin", "reached").alias("xmin"), F.col("low").alias("ymin"), "xmax", F.col("high").alias("ymax")) \
        .where("xmin < xmax")

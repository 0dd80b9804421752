"""One tree-cover raster per year, on a grid that all granules and years share.

A place is a square of 1/512 degree, numbered (floor(512 longitude), floor(512
latitude)). A pixel belongs to the place of its centre, whatever the size and
origin of its granule's grid.

Scanlines are cut where they cross a whole degree of longitude. The stretches of
one line of places within one degree then meet in one small group, as arrays:
pixels are never turned into rows, and ground covered by several granules is
averaged once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.operators.raster import NODATA, tree_cover_scanlines
from treeline.operators.shipping import ship_module

ship_module(__name__)

PER_DEGREE = 512
WATER = 200.0


def place_of(coordinate: Column) -> Column:
    return F.floor(coordinate * PER_DEGREE).cast("int")


def lists_of(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Where each row's entries start (one more than rows), and all entries in a row."""
    return column.offsets.to_numpy() - column.offsets[0].as_py(), column.flatten()


def _merge_stretches(degree: pa.Array, stretches: pa.Array) -> pa.Array:
    """The values of one degree's places from the stretches of scanlines that meet there; runs on executors."""
    rows, parts = lists_of(stretches)
    firsts, pixels = lists_of(parts.field("values"))
    pixels = pixels.to_numpy(zero_copy_only=False).astype(np.float64)
    granule, line, start, x0, dx = (parts.field(n).to_numpy() for n in ("granule_id", "row", "start", "x0", "dx"))
    out = np.full((len(degree), PER_DEGREE), NODATA)
    for i, west in enumerate(degree.to_numpy()):
        total, measured, water = np.zeros(PER_DEGREE), np.zeros(PER_DEGREE), np.zeros(PER_DEGREE, bool)
        seen = set()
        for k in range(rows[i], rows[i + 1]):
            if (granule[k], line[k]) in seen:
                continue
            seen.add((granule[k], line[k]))
            values = pixels[firsts[k]:firsts[k + 1]]
            at = np.floor(PER_DEGREE * (x0[k] + (start[k] + np.arange(len(values)) + 0.5) * dx[k])).astype(np.int64) - PER_DEGREE * west
            inside = (at >= 0) & (at < PER_DEGREE)
            water[at[inside & (values == WATER)]] = True
            valid = inside & (values >= 0) & (values <= 100)
            total += np.bincount(at[valid], values[valid], PER_DEGREE)
            measured += np.bincount(at[valid], minlength=PER_DEGREE)
        out[i, water] = WATER
        np.divide(total, measured, out=out[i], where=measured > 0)
    return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * PER_DEGREE, out.ravel())


_merge_udf = F.arrow_udf(_merge_stretches, T.ArrayType(T.DoubleType()))


def tree_cover_mosaic(scanlines: DataFrame) -> DataFrame:
    """``(year, degree, line, values)``: the 512 places of one degree of longitude on one line, west to east.

    A place's value is the mean of all percentages that fall into it; without
    any, 200 if water does, else -200. Fill, nodata, NaN and null pixels count as
    nothing there, and a granule stored twice counts once.
    """
    gt, last = F.col("gt"), F.size("values") - 1

    def centre(j: Column) -> Column:
        return gt["x0"] + (j + 0.5) * gt["dx"]

    degrees = F.sequence(F.floor(centre(F.lit(0))).cast("int"), F.floor(centre(last)).cast("int"))
    cut = tree_cover_scanlines(scanlines).where(F.size("values") > 0).select(
        "year", "granule_id", "row", "gt", "values", place_of(gt["y0"] + (F.col("row") + 0.5) * gt["dy"]).alias("line"),
        F.explode(degrees).alias("degree"))
    # A pixel more on either side; what lies in the next degree is dropped when the stretches are merged.
    start = F.greatest(F.floor((F.col("degree") - gt["x0"]) / gt["dx"]) - 1, F.lit(0)).cast("int")
    stretch = F.slice("values", start + 1, (F.ceil(1 / gt["dx"]) + 3).cast("int"))
    return cut.groupBy("year", "degree", "line").agg(F.collect_set(F.struct(
        "granule_id", "row", start.alias("start"), gt["x0"].alias("x0"), gt["dx"].alias("dx"), stretch.alias("values"))).alias("stretches")) \
        .select("year", "degree", "line", _merge_udf("degree", "stretches").alias("values"))


# Reference SQL (DuckDB): every pixel as a row of its own.
PLACES_CTE = """
lines AS (SELECT DISTINCT year, granule_id, "row", gt, "values" FROM tile_rows WHERE band = 'Percent_Tree_Cover'),
pixels AS (SELECT year, gt, "row", unnest("values") AS v, unnest(range(len("values"))) AS j FROM lines),
places AS (
  SELECT year, CAST(floor(512 * (gt.x0 + (j + 0.5) * gt.dx)) AS INTEGER) AS px,
         CAST(floor(512 * (gt.y0 + ("row" + 0.5) * gt.dy)) AS INTEGER) AS py,
         coalesce(avg(v) FILTER (WHERE v BETWEEN 0 AND 100), max(v) FILTER (WHERE v = 200), -200) AS cover
  FROM pixels GROUP BY ALL
)"""

TREE_COVER_MOSAIC_SQL = "WITH" + PLACES_CTE + """,
degrees AS (SELECT year, CAST(floor(px / 512) AS INTEGER) AS degree, py AS line, list(px) AS pxs, list(cover) AS found FROM places GROUP BY ALL)
SELECT year, degree, line, list_transform(range(512), lambda i: CAST(coalesce(found[list_position(pxs, 512 * degree + i)], -200) AS DOUBLE)) AS "values"
FROM degrees
"""

"""Packed raster scanlines: decoding and warping from the sinusoidal grid to lon/lat.

Raw granules store each scanline as little-endian bytes of one pixel type
in the MODIS sinusoidal projection (x = R lon cos(lat), y = R lat on a
sphere of radius R). Decoding is an Arrow-batched UDF (numpy reads each packed
row of a batch at once); warping is plain Spark array arithmetic. Because y
depends on latitude alone, each warped row reads exactly one source
scanline, so warping needs no shuffle beyond a per-granule extent.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.operators.raster import NODATA, TREE_COVER_BAND
from treeline.operators.shipping import ship_module

ship_module(__name__)

SPHERE_RADIUS_M = 6371007.181
# Granule extent tables (one row per granule) up to this many rows are broadcast.
MAX_BROADCAST_GRANULES = 1_000_000

# Pixel types of the raster product and their little-endian numpy codes.
PIXEL_TYPES = {"Byte": "u1", "UInt16": "<u2", "Int16": "<i2", "UInt32": "<u4", "Int32": "<i4",
               "Float32": "<f4", "Float64": "<f8"}


def _decode_batch(data: pa.Array, dtype: pa.Array) -> pa.Array:
    # Maps each packed row of one Arrow batch to doubles; runs on the executors.
    # The list is built from Arrow buffers directly, so NaN pixels stay NaN
    # (a pandas round trip would turn them into NULL).
    chunks, offsets, valid = [], [0], []
    for buf, kind in zip(data.to_pylist(), dtype.to_pylist()):
        if buf is None or kind not in PIXEL_TYPES:
            valid.append(False)
            offsets.append(offsets[-1])
            continue
        dt = np.dtype(PIXEL_TYPES[kind])
        usable = len(buf) - len(buf) % dt.itemsize
        vals = np.frombuffer(buf[:usable], dtype=dt).astype(np.float64)
        chunks.append(vals)
        valid.append(True)
        offsets.append(offsets[-1] + len(vals))
    flat = pa.array(np.concatenate(chunks) if chunks else np.empty(0, dtype=np.float64), type=pa.float64())
    mask = pa.array([not v for v in valid], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), flat, mask=mask)


_decode_udf = F.arrow_udf(_decode_batch, T.ArrayType(T.DoubleType()))


def decode_scanlines(raw: DataFrame) -> DataFrame:
    """Decode ``data`` by ``dtype`` into ``values array<double>``.

    NaN stays NaN and no value is treated as missing; ``values`` is NULL only
    when ``data`` is NULL or the pixel type is unknown. A trailing partial
    pixel is ignored. Runs as an Arrow-batched UDF: numpy reads each packed
    row without a per-pixel Python loop.
    """
    return raw.select("year", "granule_id", "band", "row", "gt",
                      _decode_udf(F.col("data"), F.col("dtype")).alias("values"))


def reproject_raster(decoded: DataFrame, radius_m: float = SPHERE_RADIUS_M,
                     max_broadcast_granules: int = MAX_BROADCAST_GRANULES) -> DataFrame:
    """Warp sinusoidal tree-cover rows onto a lon/lat grid by nearest neighbour.

    Output row r matches source row r; its centre latitude is
    ``p = (y0 + (r + 0.5) dy) / R``. The granule's west and east bounds are
    the extremes, over its rows, of ``x0 / (R cos p)`` and
    ``(x0 + width dx) / (R cos p)``, clamped to [-180, 180]. The step is
    ``s = |dy| / R`` (degrees) and pixel j takes the source column under its
    centre longitude, or nodata outside the source row.
    """
    rows = decoded.where(F.col("band") == TREE_COVER_BAND)
    R = F.lit(radius_m)
    gt = F.col("gt")
    p = (gt["y0"] + (F.col("row") + 0.5) * gt["dy"]) / R
    cosp = F.cos(p)
    lon_a = F.degrees(gt["x0"] / (R * cosp))
    lon_b = F.degrees((gt["x0"] + gt["width"] * gt["dx"]) / (R * cosp))
    with_p = rows.withColumn("_p", p).withColumn("_w", F.least(lon_a, lon_b)).withColumn("_e", F.greatest(lon_a, lon_b))
    ext = with_p.groupBy("year", "granule_id").agg(
        F.greatest(F.min("_w"), F.lit(-180.0)).alias("W"), F.least(F.max("_e"), F.lit(180.0)).alias("E"))
    # One row per granule: it grows with the number of granules, never with pixels, and is
    # counted (reading only the row geometry) before it is marked for broadcast.
    if ext.count() <= max_broadcast_granules:
        ext = F.broadcast(ext)
    joined = with_p.join(ext, ["year", "granule_id"])
    s = F.degrees(F.abs(gt["dy"]) / R)
    n = F.ceil((F.col("E") - F.col("W")) / s).cast("int")
    j_idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    src_w = F.size("values")

    def pixel(j):
        lon = F.radians(F.col("W") + (j + 0.5) * s)
        col = F.floor((R * lon * F.cos(F.col("_p")) - gt["x0"]) / gt["dx"])
        return F.when((col >= 0) & (col < src_w), F.get(F.col("values"), col.cast("int"))).otherwise(F.lit(NODATA))

    new_gt = F.struct(F.col("W").alias("x0"), F.degrees(gt["y0"] / R).alias("y0"), s.alias("dx"),
                      (-s).alias("dy"), n.alias("width"), gt["height"].alias("height"))
    # Pixels first, then the new geotransform in a separate projection, so the
    # pixel lambda can only see the source geotransform.
    warped = joined.select("year", "granule_id", "band", "row", new_gt.alias("_new_gt"),
                           F.transform(j_idx, pixel).alias("_warped"))
    return warped.select("year", "granule_id", "band", "row", F.col("_new_gt").alias("gt"),
                         F.col("_warped").alias("values"))

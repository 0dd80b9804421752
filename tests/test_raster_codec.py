"""Packed scanline decoding (exact round trip) and the sinusoidal-to-lon/lat warp (inverse check)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from treeline.operators import warp
from treeline.operators.raster import NODATA, TREE_COVER_BAND
from treeline.sources.tables import RAW_SCANLINE_SCHEMA

GT = (0.0, 0.0, 1.0, -1.0, 4, 1)

CODEC_CASES = {
    "Byte": np.array([0, 1, 30, 200, 253, 255], dtype="u1"),
    "UInt16": np.array([0, 1, 65535, 300], dtype="<u2"),
    "Int16": np.array([-32768, -1, 0, 32767], dtype="<i2"),
    "UInt32": np.array([0, 4294967295, 7], dtype="<u4"),
    "Int32": np.array([-2147483648, 2147483647, -200], dtype="<i4"),
    "Float32": np.array([0.5, -1.25, np.nan, np.inf, 3.4e38], dtype="<f4"),
    "Float64": np.array([1e-300, -0.0, np.nan, 42.0], dtype="<f8"),
}


def _same(a, b):
    return (a == b) or (math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("kind", sorted(CODEC_CASES))
def test_decode_round_trip(spark, kind):
    arr = CODEC_CASES[kind]
    rows = [(2016, 1, TREE_COVER_BAND, 0, GT, kind, arr.tobytes()),
            # a trailing partial pixel is ignored
            (2016, 1, TREE_COVER_BAND, 1, GT, kind, arr.tobytes() + b"\x01" * (arr.itemsize - 1)),
            (2016, 1, TREE_COVER_BAND, 2, GT, kind, b"")]
    got = {r.row: r.values for r in warp.decode_scanlines(spark.createDataFrame(rows, RAW_SCANLINE_SCHEMA)).collect()}
    want = [float(v) for v in arr.astype(np.float64)]
    for row in (0, 1):
        assert len(got[row]) == len(want)
        assert all(_same(a, b) for a, b in zip(got[row], want))
    assert got[2] == []


def test_decode_unknown_type_and_missing_data(spark):
    rows = [(2016, 1, TREE_COVER_BAND, 0, GT, "Complex64", b"\x00" * 8),
            (2016, 1, TREE_COVER_BAND, 1, GT, "Byte", None)]
    got = {r.row: r.values for r in warp.decode_scanlines(spark.createDataFrame(rows, RAW_SCANLINE_SCHEMA)).collect()}
    assert got == {0: None, 1: None}


def test_warp_maps_each_pixel_back_to_its_source_column(spark):
    # A made-up sinusoidal granule: 12 rows of 20 columns, 50 km pixels, north of the equator.
    R = warp.SPHERE_RADIUS_M
    x0, y0, d, width, height = 1_000_000.0, 3_000_000.0, 50_000.0, 20, 12
    gt = (x0, y0, d, -d, width, height)
    rows = []
    for r in range(height):
        ids = np.array([r * 1000 + c for c in range(width)], dtype="<i4")
        rows.append((2016, 7, TREE_COVER_BAND, r, gt, "Int32", ids.tobytes()))
    rows.append((2016, 7, "Other_Band", 0, gt, "Int32", np.arange(width, dtype="<i4").tobytes()))
    decoded = warp.decode_scanlines(spark.createDataFrame(rows, RAW_SCANLINE_SCHEMA))
    out = warp.reproject_raster(decoded).collect()
    assert sorted(r.row for r in out) == list(range(height))
    # The same warp when the granule extents are joined without a broadcast.
    joined = warp.reproject_raster(decoded, max_broadcast_granules=0).collect()
    assert sorted(map(repr, joined)) == sorted(map(repr, out))
    inside = 0
    for r in out:
        g = r.gt
        assert g.width == len(r.values) and g.dx == pytest.approx(-g.dy)
        lat = (y0 - (r.row + 0.5) * d) / R
        for j, v in enumerate(r.values):
            lon = math.radians(g.x0 + (j + 0.5) * g.dx)
            x = R * lon * math.cos(lat)
            col = math.floor((x - x0) / d)
            if v == NODATA:
                assert col < 0 or col >= width
            else:
                inside += 1
                assert v == r.row * 1000 + col
    assert inside > 0

"""Ellipsoidal area as Spark column expressions (all JVM-side, no UDFs).

Areas follow the WGS84 ellipsoid. With latitude phi in radians,

    Z(phi) = a^2 (1 - e^2) / 2 * [sin phi / (1 - e^2 sin^2 phi) + atanh(e sin phi) / e]

is the area per radian of longitude between the equator and phi (Snyder,
*Map Projections: A Working Manual*, 1987), so a lon/lat rectangle measures
``(lon2 - lon1) * (Z(lat2) - Z(lat1))``. A region with straight lon/lat edges
measures the integral of dZ dlon, which Green's theorem turns into one term
per edge; the terms of the pieces of a cut region add up to the whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis (km) and flattening.
A_KM = 6378.137
FLATTENING = 1 / 298.257223563
E2 = FLATTENING * (2 - FLATTENING)
E = math.sqrt(E2)
_K = A_KM * A_KM * (1 - E2) / 2.0


def z_of_lat_py(lat_deg: float) -> float:
    """Z(phi) in km^2 per radian of longitude (plain Python, for tests and constants)."""
    s = math.sin(math.radians(lat_deg))
    return _K * (s / (1 - E2 * s * s) + math.atanh(E * s) / E)


# Z at the pole: the squared authalic radius.
Z_POLE = z_of_lat_py(90.0)


def z_of_lat(lat_deg: Column) -> Column:
    """Z(phi) as a column expression, phi in degrees."""
    s = F.sin(F.radians(lat_deg))
    return F.lit(_K) * (s / (F.lit(1.0) - F.lit(E2) * s * s) + F.atanh(F.lit(E) * s) / F.lit(E))


def box_area_sqkm(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Area of a lon/lat rectangle on the ellipsoid, km^2."""
    return F.radians(xmax - xmin) * (z_of_lat(ymax) - z_of_lat(ymin))


def _gauss_mean(h, p: Column, q: Column) -> Column:
    """Mean of h over [p, q] by 3-point Gauss-Legendre quadrature."""
    mid = (p + q) / 2.0
    half = (q - p) / 2.0
    r = math.sqrt(3.0 / 5.0)
    return (h(mid - half * r) * (5.0 / 18.0) + h(mid) * (8.0 / 18.0) + h(mid + half * r) * (5.0 / 18.0))


def clipped_area_sqkm(edges: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column,
                      z_lo: Column | None = None, z_hi: Column | None = None) -> Column:
    """Area of (region bounded by ``edges``) intersected with a lon/lat box, km^2.

    ``edges`` is an array of ``struct<x1, y1, x2, y2>`` forming closed rings,
    outer boundaries counter-clockwise and holes clockwise, straight in
    lon/lat. Each non-vertical edge contributes

        -sign(x2 - x1) * (xb - xa) * mean of H over the edge's clipped span,

    where ``H(phi) = Z(clamp(phi)) - Z(ymin)`` and [xa, xb] is the edge's
    x-range clamped to the box. The mean of H along the edge splits into the
    part inside the box's latitude band (3-point Gauss-Legendre on a smooth
    function) and the part above it (constant ``H(ymax)``). The sum is exact
    for the planar lon/lat region and needs no polygon clipping. ``z_lo`` and
    ``z_hi`` may pass Z(ymin) and Z(ymax) already computed as columns, so
    they are not re-evaluated for every edge.
    """
    z_lo = z_of_lat(ymin) if z_lo is None else z_lo
    z_hi = z_of_lat(ymax) if z_hi is None else z_hi

    def term(e):
        x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
        lo_x = F.least(x1, x2)
        hi_x = F.greatest(x1, x2)
        xa = F.greatest(lo_x, xmin)
        xb = F.least(hi_x, xmax)
        width = xb - xa
        # latitude of the edge line at longitude x
        slope = F.try_divide(y2 - y1, x2 - x1)

        def lat_at(x):
            return y1 + (x - x1) * slope

        ya = lat_at(xa)
        yb = lat_at(xb)
        lo = F.least(ya, yb)
        hi = F.greatest(ya, yb)
        p = F.least(F.greatest(lo, ymin), ymax)
        q = F.least(F.greatest(hi, ymin), ymax)

        def h(lat):
            return z_of_lat(lat) - z_lo

        h_top = z_hi - z_lo
        band_mean = _gauss_mean(h, p, q)
        above = F.greatest(hi - F.greatest(lo, ymax), F.lit(0.0))
        mean_h = F.when(hi == lo, h(p)).otherwise(F.try_divide((q - p) * band_mean + above * h_top, hi - lo))
        sign = F.when(x2 > x1, F.lit(-1.0)).otherwise(F.lit(1.0))
        return F.when((x1 == x2) | (width <= 0), F.lit(0.0)).otherwise(sign * F.radians(width) * mean_h)

    return F.aggregate(edges, F.lit(0.0), lambda acc, e: acc + term(e))


def region_area_sqkm(edges: Column) -> Column:
    """Area of the whole region bounded by ``edges``, edges straight in lon/lat."""
    def term(e):
        x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
        lo = F.least(y1, y2)
        hi = F.greatest(y1, y2)
        mean_z = F.when(hi == lo, z_of_lat(lo)).otherwise(_gauss_mean(z_of_lat, lo, hi))
        return F.when(x1 == x2, F.lit(0.0)).otherwise(-F.radians(x2 - x1) * mean_z)

    return F.aggregate(edges, F.lit(0.0), lambda acc, e: acc + term(e))


def geodesic_ring_area_sqkm(ring: Column) -> Column:
    """Unsigned area of one closed ring whose edges are geodesics, km^2.

    Latitudes are mapped to the authalic sphere (radius^2 = Z at the pole),
    where each edge adds ``2 atan2(tan(dlon/2) (t1 + t2), 1 + t1 t2)`` with
    ``t = tan(beta / 2)`` to the spherical excess between the edge and the
    pole. This approximates geodesic-edge area on the ellipsoid to well within
    0.1% for country-sized rings. Rings must not cross the antimeridian.
    """
    def tan_half_beta(lat):
        beta = F.asin(F.least(F.greatest(z_of_lat(lat) / F.lit(Z_POLE), F.lit(-1.0)), F.lit(1.0)))
        return F.tan(beta / 2.0)

    pairs = F.arrays_zip(F.slice(ring, 1, F.size(ring) - 1).alias("a"),
                         F.slice(ring, 2, F.size(ring)).alias("b"))

    def term(pair):
        a, b = pair["a"], pair["b"]
        t1 = tan_half_beta(a["y"])
        t2 = tan_half_beta(b["y"])
        dlon = F.radians(b["x"] - a["x"])
        return 2.0 * F.atan2(F.tan(dlon / 2.0) * (t1 + t2), F.lit(1.0) + t1 * t2)

    excess = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + term(p))
    return F.abs(excess) * F.lit(Z_POLE)


def geodesic_shape_area_sqkm(geom: Column) -> Column:
    """Area of a multipolygon (parts, rings, vertices): outer rings minus holes."""
    def part_area(part):
        outer = geodesic_ring_area_sqkm(F.get(part, 0))
        holes = F.aggregate(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), F.lit(0.0),
                            lambda acc, r: acc + geodesic_ring_area_sqkm(r))
        return outer - holes

    return F.aggregate(geom, F.lit(0.0), lambda acc, part: acc + part_area(part))

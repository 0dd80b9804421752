"""treeline: satellite tree-cover and fire analytics as Spark DataFrame jobs.

Raster scanlines become forest boxes, fire detections are flagged against
those boxes with grid-partitioned spatial joins, and country forest cover is
measured on the WGS84 ellipsoid. Every job is a function from DataFrames to a
DataFrame, so Catalyst plans the whole pipeline lazily.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

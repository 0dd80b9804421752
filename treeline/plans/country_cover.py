"""Tree cover by country, measured on the places that lie in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.functions.codes import drop_unassigned_iso
from treeline.functions.geodesy import z_of_lat
from treeline.operators.places import PER_DEGREE
from treeline.operators.polygons import shape_edges, with_shape_id
from treeline.operators.sizes import broadcast_up_to

# A span is a code and four numbers. Outlines do not grow with the data.
MAX_BROADCAST_SPANS = 1_000_000
THRESHOLDS = (10, 30, 50)


def _first_centre(coordinate: Column) -> Column:
    """The first place whose centre is not below a coordinate."""
    return F.ceil(coordinate * PER_DEGREE - 0.5)


def outline_spans(shapes: DataFrame) -> DataFrame:
    """``(iso_a2, line, degree, first, last)``: the places in each outline row, as stretches of lines within a degree.

    An outline is cut with the latitude on which the places of a line have their
    centres: between each odd crossing and the next lies ground inside. Centres on
    an edge or a vertex are inside too. Stretches of one outline row never overlap,
    also where its parts touch.
    """
    parts = with_shape_id(shapes).select(F.col("shape_id").alias("row_id"), "name", "iso_a2", F.posexplode("geom").alias("part_no", "part"))
    numbered = parts.select("row_id", "name", "iso_a2", F.xxhash64("row_id", "part_no").alias("shape_id"), F.array("part").alias("geom"))
    edges = shape_edges(numbered).join(numbered.select("shape_id", "row_id"), "shape_id") \
        .select("row_id", "shape_id", "iso_a2", F.inline("edges"))

    low, high = _first_centre(F.least("y1", "y2")), _first_centre(F.greatest("y1", "y2")) - 1
    crossed = edges.where(low <= high).withColumn("line", F.explode(F.sequence(low, high)))
    x = F.col("x1") + ((F.col("line") + 0.5) / PER_DEGREE - F.col("y1")) * F.try_divide(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    xs = F.sort_array(F.collect_list(x))
    inside = crossed.groupBy("row_id", "shape_id", "iso_a2", "line").agg(xs.alias("xs")) \
        .select("row_id", "iso_a2", "line", "xs", F.explode(F.sequence(F.lit(0), F.size("xs") - 2, F.lit(2))).alias("i")) \
        .select("row_id", "iso_a2", "line", F.get("xs", F.col("i")).alias("west"), F.get("xs", F.col("i") + 1).alias("east"))
    level = F.col("y1") == F.col("y2")
    touched = edges.where(_first_centre(F.col("y1")) == F.col("y1") * PER_DEGREE - 0.5).select(
        "row_id", "iso_a2", _first_centre(F.col("y1")).alias("line"),
        F.when(level, F.least("x1", "x2")).otherwise(F.col("x1")).alias("west"), F.when(level, F.greatest("x1", "x2")).otherwise(F.col("x1")).alias("east"))

    before = Window.partitionBy("row_id", "line").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    spans = inside.union(touched).select("row_id", "iso_a2", "line", _first_centre(F.col("west")).alias("first"),
                                         F.floor(F.col("east") * PER_DEGREE - 0.5).alias("last")) \
        .withColumn("first", F.greatest("first", F.max("last").over(before) + 1)).where("first <= last")
    west = F.col("degree") * PER_DEGREE
    return spans.withColumn("degree", F.explode(F.sequence(F.floor(F.col("first") / PER_DEGREE), F.floor(F.col("last") / PER_DEGREE)))) \
        .select("iso_a2", F.col("line").cast("int"), F.col("degree").cast("int"), F.greatest(F.col("first") - west, F.lit(0)).cast("int").alias("first"),
                F.least(F.col("last") - west, F.lit(PER_DEGREE - 1)).cast("int").alias("last"))


def _at_least(values: str, threshold: float) -> Column:
    return F.size(F.filter(values, lambda v: v >= threshold))


def tree_cover_by_country(mosaic: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per (year, iso_a2) the measured ground, its mean tree cover and its forest area by three definitions, km^2.

    ``mosaic`` is :func:`treeline.operators.places.tree_cover_mosaic`, in which
    ground covered twice counts once, so nothing is halved.
    """
    spans = broadcast_up_to(drop_unassigned_iso(outline_spans(shapes)), MAX_BROADCAST_SPANS)
    here = F.slice("values", F.col("first") + 1, F.col("last") - F.col("first") + 1)
    area = F.radians(F.lit(1 / PER_DEGREE)) * (z_of_lat((F.col("line") + 1) / PER_DEGREE) - z_of_lat(F.col("line") / PER_DEGREE))
    measured = mosaic.join(spans, ["line", "degree"]).select("year", "iso_a2", area.alias("area"), F.filter(here, lambda v: v.between(0, 100)).alias("cover"))
    counted = measured.select(
        "year", "iso_a2", "area", F.size("cover").alias("n"), F.aggregate("cover", F.lit(0.0), lambda a, v: a + v).alias("total"),
        *[_at_least("cover", t).alias(f"n{t}") for t in THRESHOLDS])
    return counted.where("n > 0").groupBy("year", "iso_a2").agg(
        F.sum(F.col("area") * F.col("n")).alias("measured_sqkm"), (F.sum(F.col("area") * F.col("total")) / F.sum(F.col("area") * F.col("n"))).alias("mean_cover"),
        *[F.sum(F.col("area") * F.col(f"n{t}")).alias(f"forest{t}_sqkm") for t in THRESHOLDS])

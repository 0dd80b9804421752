"""Country outlines against forest boxes and fire points.

Outlines are a small, fixed table; boxes and fires grow with the data. The
outlines are cut into pieces of at most eight vertices once, replicated over
a coarse grid, and that cell index is broadcast when its measured size is
below a bound (else both sides are shuffled on the cell). Boxes and fires are
never shuffled for these joins, and areas are summed with partial
aggregation, so only one small row per group and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.functions.codes import drop_unassigned_iso, patched_iso
from treeline.functions.geodesy import clipped_area_sqkm, geodesic_shape_area_sqkm, z_of_lat
from treeline.operators import polygons
from treeline.operators.rectangles import without_overlap
from treeline.operators.spatial import cell_of, explode_extent, usable_point

# Grid for joins against country pieces. Pieces far from borders are large,
# so this grid is coarser than the point-in-box grid.
PIECE_CELL_DEG = 0.25
# Broadcast the piece cell index only below this many rows (each row is a
# cell key, names, a bounding box and at most seven edges: some 400 bytes).
MAX_BROADCAST_PIECE_CELLS = 500_000

PIECE_COLUMNS = ["name", "iso_a2", "piece_id", "xmin", "ymin", "xmax", "ymax", "edges"]


def prepare_country_pieces(shapes: DataFrame, max_vertices: int = polygons.MAX_VERTICES) -> DataFrame:
    """Patched outlines cut into pieces of at most ``max_vertices`` vertices.

    Keeps ``shape_id`` and the cut flags used by the joins below; select
    :data:`PIECE_COLUMNS` for the plain piece table.
    """
    return polygons.subdivide_polygons(shapes, max_vertices)


def country_area_sqkm(shapes: DataFrame) -> DataFrame:
    """Area of every outline row on the ellipsoid (geodesic edges), km^2; not grouped."""
    return shapes.select("name", patched_iso().alias("iso_a2"),
                         geodesic_shape_area_sqkm(F.col("geom")).alias("total_sqkm"))


def shape_areas(shapes: DataFrame) -> DataFrame:
    """``(shape_id, name, iso_a2, total_sqkm)`` per outline row."""
    s = polygons.with_shape_id(shapes)
    return s.select("shape_id", "name", "iso_a2", geodesic_shape_area_sqkm(F.col("geom")).alias("total_sqkm"))


def piece_cells(pieces: DataFrame, cell_deg: float = PIECE_CELL_DEG,
                max_broadcast_rows: int = MAX_BROADCAST_PIECE_CELLS) -> DataFrame:
    """Pieces replicated over the grid cells their bounding boxes touch.

    The result is counted first; it is marked for broadcast only when the
    count is within ``max_broadcast_rows``.
    """
    cells = explode_extent(pieces.select("shape_id", "name", "iso_a2", "piece_id", "xmin", "ymin",
                                         "xmax", "ymax", "edges", "cuts", "ceded"), cell_deg)
    cells = cells.withColumnsRenamed({"xmin": "p_xmin", "ymin": "p_ymin", "xmax": "p_xmax", "ymax": "p_ymax"})
    if cells.count() <= max_broadcast_rows:
        return F.broadcast(cells)
    return cells


def piece_box_pairs(pieces: DataFrame, boxes: DataFrame, cell_deg: float = PIECE_CELL_DEG) -> DataFrame:
    """Every (piece, box row) pair whose closed regions meet, with the area of the overlap.

    A pair found in several shared cells is kept only in the cell holding the
    lower-left corner of the overlap of the two bounding boxes (Dittrich and
    Seeger, ICDE 2000), so no de-duplicating shuffle is needed and repeated
    boxes stay repeated.
    """
    cells = piece_cells(pieces, cell_deg)
    bx = explode_extent(boxes, cell_deg)
    joined = bx.join(cells, ["cell_x", "cell_y"], "inner")
    ref_x = F.greatest(F.col("xmin"), F.col("p_xmin"))
    ref_y = F.greatest(F.col("ymin"), F.col("p_ymin"))
    bbox_meet = ((F.col("xmin") <= F.col("p_xmax")) & (F.col("p_xmin") <= F.col("xmax"))
                 & (F.col("ymin") <= F.col("p_ymax")) & (F.col("p_ymin") <= F.col("ymax")))
    kept = joined.where(bbox_meet & (cell_of(ref_x, cell_deg) == F.col("cell_x"))
                        & (cell_of(ref_y, cell_deg) == F.col("cell_y")))
    # A box that touches none of the piece's edges is either wholly inside it
    # (area = the box's own area, no edge integral needed) or wholly outside.
    touches = polygons.box_touches_edges(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), F.col("edges"))
    kept = kept.withColumn("_touch", touches)
    kept = kept.where(F.col("_touch") | polygons.corner_inside(F.col("xmin"), F.col("ymin"), F.col("edges")))
    kept = kept.withColumn("_zlo", z_of_lat(F.col("ymin"))).withColumn("_zhi", z_of_lat(F.col("ymax")))
    clipped = clipped_area_sqkm(F.col("edges"), F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"),
                                F.col("_zlo"), F.col("_zhi"))
    whole = F.radians(F.col("xmax") - F.col("xmin")) * (F.col("_zhi") - F.col("_zlo"))
    area = F.when(F.col("_touch"), clipped).otherwise(whole)
    return kept.withColumn("area_sqkm", area) \
               .drop("cell_x", "cell_y", "edges", "cuts", "ceded", "p_xmin", "p_ymin", "p_xmax", "p_ymax", "_touch",
                     "_zlo", "_zhi")


def join_polygons_boxes(pieces: DataFrame, boxes: DataFrame, cell_deg: float = PIECE_CELL_DEG) -> DataFrame:
    """One row per (outline row, box row) pair whose closed regions meet, with the overlap area.

    Piece results are summed per (outline, box). Repeated box rows are
    identical, so a group holds ``copies x pieces`` rows: the copies are
    recovered as rows / distinct pieces and emitted again, one row each.
    """
    pairs = piece_box_pairs(pieces, boxes, cell_deg)
    key = ["shape_id", "name", "iso_a2", "year", "granule_id", "row", "col_start", "col_end",
           "xmin", "ymin", "xmax", "ymax"]
    grouped = pairs.groupBy(*key).agg(
        F.sum("area_sqkm").alias("_area"), F.count(F.lit(1)).alias("_rows"),
        F.size(F.collect_set("piece_id")).alias("_pieces"))
    copies = (F.col("_rows") / F.col("_pieces")).cast("int")
    out = grouped.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    return out.select("name", "iso_a2", "year", "granule_id", "row", "col_start",
                      (F.col("_area") / copies).alias("area_sqkm"))


def intersection_area_sqkm(pieces: DataFrame, boxes: DataFrame, cell_deg: float = PIECE_CELL_DEG) -> DataFrame:
    """Pairs of :func:`join_polygons_boxes` with a positive overlap area."""
    return join_polygons_boxes(pieces, boxes, cell_deg).where(F.col("area_sqkm") > 0)


def forest_area_by_country(pieces: DataFrame, boxes: DataFrame, cell_deg: float = PIECE_CELL_DEG) -> DataFrame:
    """Forest area per (year, patched iso_a2), summed straight from piece-level overlaps.

    Areas add up over pieces, so no per-(outline, box) grouping is needed:
    partial sums per task, then one small shuffle on ``(year, iso_a2)``.
    Overlapping and repeated boxes each count in full; '-99' is a group here.
    """
    pairs = piece_box_pairs(pieces, boxes, cell_deg)
    return pairs.groupBy("year", "iso_a2").agg(F.sum("area_sqkm").alias("forests_sqkm"))


def merge_forest_areas(areas: DataFrame) -> DataFrame:
    """Stored per-country areas merged across partial results; '-99' and NULL dropped."""
    return drop_unassigned_iso(areas).groupBy("year", "iso_a2").agg(F.sum("forests_sqkm").alias("forests_sqkm"))


def correct_double_coverage(areas: DataFrame, single_years=(2017, 2018)) -> DataFrame:
    """Halve ``forests_sqkm`` in years whose granules cover the land twice."""
    f = F.col("forests_sqkm")
    return areas.withColumn("forests_sqkm", F.when(F.col("year").isin(*single_years), f).otherwise(f * 0.5))


def corrected_forest_areas(pieces: DataFrame, boxes: DataFrame, cell_deg: float = PIECE_CELL_DEG) -> DataFrame:
    return correct_double_coverage(merge_forest_areas(forest_area_by_country(pieces, boxes, cell_deg)))


def double_coverage_check(pieces: DataFrame, boxes: DataFrame, cell_deg: float = PIECE_CELL_DEG) -> DataFrame:
    """Corrected forest area per (year, iso_a2) beside the ground that the boxes really cover there.

    ``covered_sqkm`` counts ground under several boxes once and is never halved,
    so ``ratio`` is 1 where halving is right: where every place is covered twice
    in the years that are halved, and once in the others.
    """
    covered = merge_forest_areas(forest_area_by_country(pieces, without_overlap(boxes), cell_deg)) \
        .withColumnRenamed("forests_sqkm", "covered_sqkm").where(F.col("covered_sqkm") > 0)
    return corrected_forest_areas(pieces, boxes, cell_deg).join(covered, ["year", "iso_a2"]) \
        .select("year", "iso_a2", "forests_sqkm", "covered_sqkm", (F.col("forests_sqkm") / F.col("covered_sqkm")).alias("ratio"))


def forest_area_change(corrected: DataFrame) -> DataFrame:
    """Year-over-year change per code, via a self-join on ``year - 1`` (both sides small)."""
    prev = corrected.select("iso_a2", (F.col("year") + 1).alias("year"), F.col("forests_sqkm").alias("previous_sqkm"))
    out = corrected.join(prev, ["year", "iso_a2"], "left")
    return out.select("year", "iso_a2", "forests_sqkm", "previous_sqkm",
                      (F.col("forests_sqkm") - F.col("previous_sqkm")).alias("change_sqkm"))


def locate_fires(fires: DataFrame, pieces: DataFrame, cell_deg: float = PIECE_CELL_DEG,
                 keep_unmatched: bool = True) -> DataFrame:
    """Each fire row with the outline rows whose closed region holds its point.

    A left join against the (broadcast) piece cells with the exact test in the
    join condition: a point owned by a piece of a shape matches that shape
    once, a point on a border between two shapes matches both, and a point
    in no shape (or with a null coordinate) keeps one row with NULL shape
    fields. Adds ``shape_id``, ``shape_name`` and ``shape_iso_a2``.
    """
    cells = piece_cells(pieces, cell_deg).select(
        "cell_x", "cell_y", "shape_id", F.col("name").alias("shape_name"),
        F.col("iso_a2").alias("shape_iso_a2"), "p_xmin", "p_ymin", "p_xmax", "p_ymax", "edges", "cuts", "ceded")
    x, y = F.col("longitude"), F.col("latitude")
    ok = usable_point(x, y)
    pts = (fires.withColumn("_cx", F.when(ok, cell_of(x, cell_deg)))
                .withColumn("_cy", F.when(ok, cell_of(y, cell_deg))))
    cond = ((pts["_cx"] == cells["cell_x"]) & (pts["_cy"] == cells["cell_y"])
            & x.between(cells["p_xmin"], cells["p_xmax"]) & y.between(cells["p_ymin"], cells["p_ymax"])
            & polygons.piece_claims_point(x, y, cells["edges"], cells["cuts"], cells["ceded"]))
    how = "left" if keep_unmatched else "inner"
    joined = pts.join(cells, cond, how)
    return joined.drop("_cx", "_cy", "cell_x", "cell_y", "p_xmin", "p_ymin", "p_xmax", "p_ymax", "edges", "cuts", "ceded")


def fire_country_by_location(fires: DataFrame, pieces: DataFrame, cell_deg: float = PIECE_CELL_DEG) -> DataFrame:
    """Containing outline of every fire and whether the filed code agrees with it."""
    located = locate_fires(fires.select("year", "index", "country", "longitude", "latitude"), pieces, cell_deg)
    agrees = F.when(F.col("country").isNotNull() & F.col("shape_iso_a2").isNotNull(),
                    F.upper(F.trim(F.col("country"))) == F.col("shape_iso_a2"))
    return located.select("year", "index", "country", "shape_name", "shape_iso_a2", agrees.alias("agrees"))


def fire_counts_by_location(fires: DataFrame, pieces: DataFrame, cell_deg: float = PIECE_CELL_DEG) -> DataFrame:
    """Fires per year and containing outline (name, code); unplaced fires under NULL."""
    located = locate_fires(fires.select("year", "longitude", "latitude"), pieces, cell_deg)
    return located.groupBy("year", "shape_name", "shape_iso_a2").agg(F.count(F.lit(1)).alias("fires"))


def country_fire_density(fires: DataFrame, pieces: DataFrame, areas: DataFrame,
                         cell_deg: float = PIECE_CELL_DEG) -> DataFrame:
    """Fires per thousand km^2 of outline area, per (year, name, iso_a2).

    ``areas`` is :func:`shape_areas`. Outline rows sharing name and code pool
    their fires and their areas.
    """
    located = locate_fires(fires.select("year", "longitude", "latitude"), pieces, cell_deg, keep_unmatched=False)
    counts = located.groupBy("year", "shape_id").agg(F.count(F.lit(1)).alias("fires"))
    with_area = counts.join(areas, "shape_id")
    pooled_area = areas.groupBy("name", "iso_a2").agg(F.sum("total_sqkm").alias("total_sqkm"))
    fires_per = with_area.groupBy("year", "name", "iso_a2").agg(F.sum("fires").alias("fires"))
    out = fires_per.join(pooled_area, ["name", "iso_a2"])
    return out.select("year", "name", "iso_a2", F.col("fires").cast("long"), "total_sqkm",
                      (1000.0 * F.col("fires") / F.col("total_sqkm")).alias("density"))

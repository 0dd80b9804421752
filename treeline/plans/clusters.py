"""Connected groups: forest patches (touching boxes) and fire events (nearby same-day fires).

Both build a sparse edge table with grid-style bucketing, so that no group
of candidates ever grows with the data, then label components with
:func:`treeline.operators.components.connected_components`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.operators.components import connected_components
from treeline.operators.sizes import broadcast_up_to
from treeline.operators.spatial import usable_point
from treeline.session import checkpoint_root

# Column blocks for finding overlapping runs in adjacent rows.
PATCH_BLOCK = 64
_COL_BITS = 21


def forest_patches(boxes: DataFrame, block: int = PATCH_BLOCK) -> DataFrame:
    """Connected forest patches per granule: boxes in adjacent rows whose columns overlap.

    Boxes are first de-duplicated on (year, granule, row, columns). Candidate
    pairs come from an equi-join on (year, granule, row + 1, column block);
    a pair is kept only in the block holding the first shared column, so each
    touching pair gives one edge, and a block meets a bounded number of boxes.
    The node id ``row * 2^21 + col_start`` orders boxes by row, then column,
    so a component's smallest id is its anchor.
    """
    b = boxes.select("year", "granule_id", "row", "col_start", "col_end", "xmin", "ymin", "xmax", "ymax") \
             .dropDuplicates(["year", "granule_id", "row", "col_start", "col_end"])
    b = b.withColumn("node", F.col("row").cast("long") * F.lit(1 << _COL_BITS) + F.col("col_start"))
    blocks = b.select("year", "granule_id", "row", "col_start", "col_end", "node",
                      F.explode(F.sequence(F.floor(F.col("col_start") / block),
                                           F.floor((F.col("col_end") - 1) / block))).alias("blk"))
    upper = blocks.select("year", "granule_id", (F.col("row") + 1).alias("row"), "blk",
                          F.col("col_start").alias("a_start"), F.col("col_end").alias("a_end"),
                          F.col("node").alias("src"))
    lower = blocks.select("year", "granule_id", "row", "blk", F.col("col_start").alias("b_start"),
                          F.col("col_end").alias("b_end"), F.col("node").alias("dst"))
    pairs = upper.join(lower, ["year", "granule_id", "row", "blk"])
    first_shared = F.greatest(F.col("a_start"), F.col("b_start"))
    edges = pairs.where((first_shared < F.least(F.col("a_end"), F.col("b_end")))
                        & (F.floor(first_shared / block) == F.col("blk"))).select("year", "granule_id", "src", "dst")
    keys = ["year", "granule_id"]
    comp = connected_components(edges, keys)
    labelled = b.join(comp, [*keys, "node"], "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("node")))
    g = labelled.groupBy(*keys, "component").agg(
        F.count(F.lit(1)).alias("boxes"), F.sum(F.col("col_end") - F.col("col_start")).cast("long").alias("pixels"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"),
        F.max("ymax").alias("ymax"))
    return g.select(*keys, F.shiftright("component", _COL_BITS).cast("int").alias("anchor_row"),
                    (F.col("component") % F.lit(1 << _COL_BITS)).cast("int").alias("anchor_col"),
                    "boxes", "pixels", "xmin", "ymin", "xmax", "ymax")


# Fire events: same-day fires within LINK_DEG in both coordinates are linked.
LINK_DEG = 0.01
# Fires are binned into cells half the link distance wide (see fire_clusters).
_SHIFT = 1 << 30
# Cells along each side of the blocks in which near cells are found.
CELL_BLOCK = 16
# Cell names of some 50 bytes are broadcast up to so many rows.
MAX_BROADCAST_CELLS = 500_000


def _cell_id(ci, cj):
    return (ci + F.lit(_SHIFT)) * F.lit(1 << 31) + (cj + F.lit(_SHIFT))


def in_blocks(cells: DataFrame, i: str, j: str, reach: int = 0) -> DataFrame:
    """Each cell in its block, or in every block with cells up to ``reach`` to its right and up to ``reach`` above or below.

    Blocks are much wider than the reach, so most cells appear once.
    """
    def blocks(low, high):
        return F.explode(F.sequence(F.floor(low / CELL_BLOCK), F.floor(high / CELL_BLOCK)))

    return cells.withColumn("block_i", blocks(F.col(i), F.col(i) + reach)).withColumn("block_j", blocks(F.col(j) - reach, F.col(j) + reach))


def fire_clusters(fires: DataFrame, link_deg: float = LINK_DEG) -> DataFrame:
    """Fire events: connected sets of same-day fires within ``link_deg`` of each other.

    Exact repeated rows are dropped first. Fires are binned into cells half
    the link distance wide; all fires of a cell are linked, so the graph is
    built on cells, never on all pairs of fires:

    * cells at Chebyshev distance 1 are always linked;
    * cells two or three apart along one axis (and at most one along the
      other) are linked when their facing extremes are within the distance
      (the nearest pair is the pair of extremes);
    * cells two or three apart along both axes are tested on the fires near
      the facing corners only.

    Components of the cell graph are the fire events.
    """
    checkpoint_root(fires.sparkSession)
    cell = link_deg / 2
    lon, lat = F.col("longitude"), F.col("latitude")
    keys = ["year", "acq_date"]
    ci, cj = F.floor(lon / cell), F.floor(lat / cell)
    usable = fires.where(usable_point(lon, lat))
    cells = usable.distinct().groupBy(*keys, ci.alias("ci"), cj.alias("cj")).agg(
        F.min(lon).alias("x0"), F.max(lon).alias("x1"), F.min(lat).alias("y0"), F.max(lat).alias("y1"),
        F.min("index").alias("index"), F.count(F.lit(1)).alias("fires"), F.sum("frp").alias("frp")) \
        .withColumn("cell", _cell_id(F.col("ci"), F.col("cj"))).checkpoint()
    a = cells.select(*keys, F.col("ci").alias("a_i"), F.col("cj").alias("a_j"), F.col("cell").alias("src"),
                     F.col("x0").alias("ax0"), F.col("x1").alias("ax1"), F.col("y0").alias("ay0"),
                     F.col("y1").alias("ay1"))
    b = cells.select(*keys, "ci", "cj", F.col("cell").alias("dst"), "x0", "x1", "y0", "y1")
    di, dj = F.col("ci") - F.col("a_i"), F.col("cj") - F.col("a_j")
    pairs = in_blocks(a, "a_i", "a_j", reach=3).join(in_blocks(b, "ci", "cj"), [*keys, "block_i", "block_j"]) \
        .where(di.between(0, 3) & dj.between(-3, 3) & ((di > 0) | (dj > 0))) \
        .drop("block_i", "block_j").withColumns({"di": di, "dj": dj}).checkpoint()
    adi, adj = F.abs(F.col("di")), F.abs(F.col("dj"))
    x_gap = F.when(F.col("di") > 0, F.col("x0") - F.col("ax1")).otherwise(F.col("ax0") - F.col("x1"))
    y_gap = F.when(F.col("dj") > 0, F.col("y0") - F.col("ay1")).otherwise(F.col("ay0") - F.col("y1"))
    near = F.lit(link_deg)
    full = (adi <= 1) & (adj <= 1)
    x_partial = (adi >= 2) & (adj <= 1) & (F.abs(x_gap) <= near)
    y_partial = (adj >= 2) & (adi <= 1) & (F.abs(y_gap) <= near)
    direct = pairs.where(full | x_partial | y_partial).select(*keys, "src", "dst")
    corners = pairs.where((adi >= 2) & (adj >= 2)).select(*keys, "src", "dst", "a_i", "ci", "a_j", "cj", "dj",
                                                          "ax0", "ax1", "ay0", "ay1", "x0", "x1", "y0", "y1")
    # Corner cells: only fires within the link distance of the other cell's box can link,
    # and only their distinct positions matter (a spot detected many times is one point).
    cornered = corners.select(*keys, F.explode(F.array("src", "dst")).alias("cell")).distinct()
    spots = usable.select(*keys, _cell_id(ci, cj).alias("cell"), "longitude", "latitude") \
        .join(broadcast_up_to(cornered, MAX_BROADCAST_CELLS), [*keys, "cell"], "left_semi").distinct().checkpoint()
    pa = spots.select(*keys, F.col("cell").alias("src"), F.col("longitude").alias("px"), F.col("latitude").alias("py"))
    pb = spots.select(*keys, F.col("cell").alias("dst"), F.col("longitude").alias("qx"), F.col("latitude").alias("qy"))
    ca = corners.join(pa, [*keys, "src"]).where(
        (F.col("px") >= F.col("x0") - near) & (F.col("px") <= F.col("x1") + near)
        & (F.col("py") >= F.col("y0") - near) & (F.col("py") <= F.col("y1") + near))
    cb = corners.join(pb, [*keys, "dst"]).where(
        (F.col("qx") >= F.col("ax0") - near) & (F.col("qx") <= F.col("ax1") + near)
        & (F.col("qy") >= F.col("ay0") - near) & (F.col("qy") <= F.col("ay1") + near))
    # A coordinate difference is computed exactly (Sterbenz) when both cells lie on one side of
    # zero and at least 0.04 degrees from it. The linear dominance test orders spots along such
    # an axis: longitude where it is exact, else latitude. Pairs near both the prime meridian and
    # the equator (a small patch of open sea) compare spot pairs directly.
    def exact(a, b):
        return ((F.least(a, b) * F.lit(cell) >= 4 * link_deg)
                | ((F.greatest(a, b) + 1) * F.lit(cell) <= -4 * link_deg))
    by_x = exact("a_i", "ci")
    by_y = ~by_x & exact("a_j", "cj")
    rest = ~by_x & ~by_y
    dominance = _corner_links_by_dominance(ca.where(by_x), cb.where(by_x), keys, link_deg).unionByName(
        _corner_links_by_dominance(ca.where(by_y), cb.where(by_y), keys, link_deg, order_by_lat=True))
    near_origin = ca.where(rest).join(cb.where(rest).select(*keys, "src", "dst", "qx", "qy"),
                                      [*keys, "src", "dst"]).where(
        (F.abs(F.col("px") - F.col("qx")) <= near) & (F.abs(F.col("py") - F.col("qy")) <= near))
    corner_edges = dominance.unionByName(near_origin.select(*keys, "src", "dst")).distinct()
    edges = direct.unionByName(corner_edges)
    comp = connected_components(edges, keys)
    labelled = cells.join(comp.withColumnRenamed("node", "cell"), [*keys, "cell"], "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("cell")))
    g = labelled.groupBy(*keys, "component").agg(
        F.min("index").alias("anchor_index"), F.sum("fires").alias("fires"), F.sum("frp").alias("frp_sum"),
        F.min("x0").alias("xmin"), F.min("y0").alias("ymin"), F.max("x1").alias("xmax"), F.max("y1").alias("ymax"))
    return g.select(*keys, "anchor_index", "fires", "frp_sum", "xmin", "ymin", "xmax", "ymax")


def _corner_links_by_dominance(ca: DataFrame, cb: DataFrame, keys: list, link_deg: float,
                               order_by_lat: bool = False) -> DataFrame:
    """Corner cell pairs holding at least one linked pair of spots, in time linear in the spots.

    The second cell ``dst`` lies two or three cells to the right of ``src``
    and two or three cells above or below it. Latitudes are mirrored for the
    pairs below, so ``dst`` is up and to the right: a spot p of ``src`` and q
    of ``dst`` link when ``qx - px <= d`` and ``qy - py <= d``. Along the
    ordering axis (longitude, or latitude with ``order_by_lat``) the spots p
    passing that axis's test form a suffix, and the other test is monotone in
    p's other coordinate, so q links with some p exactly when it links with
    the suffix's largest value there: a running maximum in a window ordered
    along the axis. The suffix starts at ``t = q - d``; a spot at exactly
    ``t`` belongs to it only when ``q - t <= d``, which decides the order of
    ties. This matches the direct test whenever differences along the
    ordering axis are computed exactly.
    """
    d = F.lit(link_deg)
    flip = F.when(F.col("dj") < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    group = [*keys, "src", "dst"]
    p_axis, p_other = F.col("px"), F.col("py") * flip
    q_axis, q_other = F.col("qx"), F.col("qy") * flip
    if order_by_lat:
        p_axis, p_other, q_axis, q_other = p_other, p_axis, q_other, q_axis
    p = ca.select(*group, p_axis.alias("k"), F.lit(1).alias("tie"), p_other.alias("pv"),
                  F.lit(None).cast("double").alias("qv"))
    t = q_axis - d
    q = cb.select(*group, t.alias("k"), F.when(q_axis - t <= d, F.lit(2)).otherwise(F.lit(0)).alias("tie"),
                  F.lit(None).cast("double").alias("pv"), q_other.alias("qv"))
    w = Window.partitionBy(*group).orderBy(F.col("k").desc(), F.col("tie")) \
              .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = p.unionByName(q).withColumn("best", F.max("pv").over(w))
    return scored.where(F.col("qv").isNotNull() & (F.col("qv") - F.col("best") <= d)).select(*group)

"""Hard negatives: rows of another label that an anchor's vector resembles almost as much as its own label's.

Anchors meet all rows in blocks: every task gets one block of anchors and one
block of rows, and multiplies them tile by tile with Strassen's method. The
vectors are rounded to whole numbers first, so the additions and subtractions it
needs are exact.

Two passes share the work by label. In the first, anchors are multiplied with the
rows of their own label, and each task keeps an anchor's best few: the
positives. In the second, they are multiplied with the rows of all other labels,
and each task keeps the best few inside every positive's window of scores. Both
kinds of short lists merge by taking the best of their union.

A block holds at most about ``BLOCK_ROWS`` rows, whatever their labels, so tasks
stay small however large one label is. Blocks are dealt by a hash of the whole row.

Defined results: rows with a null id, label or vector, or with a null or
non-finite component, take no part. Shorter vectors count as filled up with
zeros. Rounded components are held within ``LIMIT``. Equal rows count once; rows
that share an id but differ count each, and the least of them is the anchor.
Equal scores are settled by the smaller id. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from treeline.operators.shipping import ship_module
from treeline.session import checkpoint_root

SCALE = 256
LIMIT = 2 ** 24  # products of 32,000 components then stay within 64 bits
BLOCK_ROWS = 65536
ANCHOR_TILE, ROW_TILE = 512, 4096
LEAF = 32
NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two whole-number matrices with seven half-size products instead of eight."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, h = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :h], b[:j, h:], b[j:, :h], b[j:, h:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rounded components as whole numbers, one row per vector, filled up with zeros."""
    rows = vectors.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    whole = np.floor(rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.clip(whole, -LIMIT, LIMIT).astype(np.int64)
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row with their ids; ``ids`` ascend, so ties go to the smaller. Overwrites ``scores``."""
    line = np.arange(len(scores))
    top, who = np.full((len(scores), k), NONE), np.zeros((len(scores), k), np.int64)
    for r in range(min(k, scores.shape[1])):
        at = scores.argmax(1)
        top[:, r], who[:, r] = scores[line, at], ids[at]
        scores[line, at] = NONE
    return top, who


def _merged(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best of two short lists per row, as long as one of them."""
    k = old[0].shape[-1]
    score, who = (np.concatenate(both, -1) for both in zip(old, new))
    order = np.lexsort((who, ~score), -1)[..., :k]
    return np.take_along_axis(score, order, -1), np.take_along_axis(who, order, -1)


def _tiles(rows: pa.Table, anchors: pa.Table, same_label: bool) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(anchors, row ids, scores) for every tile of anchors and rows of equal, or of different, label.

    ``anchors`` are sorted by label, so that each label's are a slice; an anchor's own row has no score.
    """
    width = max(int(np.diff(t["embedding"].combine_chunks().offsets.to_numpy()).max()) for t in (rows, anchors))
    left, right = _matrix(anchors["embedding"], width), _matrix(rows["embedding"], width)
    anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for label in np.unique(labels):
        mine = np.flatnonzero(labels == label)
        first, last = np.searchsorted(anchor_labels, [label, label + 1])
        spans = [(first, last)] if same_label else [(0, first), (last, len(anchor_ids))]
        for start in range(0, len(mine), ROW_TILE):
            part = mine[start:start + ROW_TILE]
            for low, high in spans:
                for a in range(low, high, ANCHOR_TILE):
                    some = slice(a, min(a + ANCHOR_TILE, high))
                    scores = strassen(left[some], right[part].T)
                    scores[anchor_ids[some, None] == ids[part]] = NONE
                    yield some, ids[part], scores


LIKED = pa.schema([(n, pa.int64()) for n in ("anchor_id", "positive_id", "positive_score")])
FOUND = pa.schema([*LIKED, ("negative_id", pa.int64()), ("negative_score", pa.int64())])


def _positives(k: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return LIKED.empty_table()
        rows, anchors = rows.sort_by("vec_id"), anchors.sort_by("label")
        top = np.full((len(anchors), k), NONE), np.zeros((len(anchors), k), np.int64)
        for some, ids, scores in _tiles(rows, anchors, True):
            top[0][some], top[1][some] = _merged((top[0][some], top[1][some]), _best(scores, ids, k))
        anchor, at = np.nonzero(top[0] != NONE)
        return pa.table({"anchor_id": anchors["vec_id"].to_numpy()[anchor], "positive_id": top[1][anchor, at],
                         "positive_score": top[0][anchor, at]})
    return run


def _negatives(k: int, low: int, high: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return FOUND.empty_table()
        rows, anchors = rows.sort_by("vec_id"), anchors.sort_by("label")
        found = anchors["positives"].combine_chunks()
        sizes = np.diff(found.offsets.to_numpy())
        pairs = found.flatten()
        n = int(sizes.max())
        held = np.arange(n) < sizes[:, None]
        who, score = np.zeros((len(anchors), n), np.int64), np.zeros((len(anchors), n), np.int64)
        who[held], score[held] = pairs.field("positive_id").to_numpy(), pairs.field("positive_score").to_numpy()
        # Bounds in whole numbers: low % of the score rounded up, high % rounded down, without leaving 64 bits.
        least = -(-score // 100 * low + -score % 100 * low // 100)
        most = score // 100 * high + score % 100 * high // 100
        top = np.full((len(anchors), n, k), NONE), np.zeros((len(anchors), n, k), np.int64)
        for some, ids, scores in _tiles(rows, anchors, False):
            for p in range(n):
                inside = (scores >= least[some, p, None]) & (scores <= most[some, p, None]) & held[some, p, None]
                best = _best(np.where(inside, scores, NONE), ids, k)
                top[0][some, p], top[1][some, p] = _merged((top[0][some, p], top[1][some, p]), best)
        anchor, p, at = np.nonzero(top[0] != NONE)
        return pa.table({"anchor_id": anchors["vec_id"].to_numpy()[anchor], "positive_id": who[anchor, p], "positive_score": score[anchor, p],
                         "negative_id": top[1][anchor, p, at], "negative_score": top[0][anchor, p, at]})
    return run


def _ranked(found: DataFrame, keys: list[str], kind: str, k: int) -> DataFrame:
    """The best ``k`` of each key's short lists, with their ``rank``."""
    order = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` inside the positive's window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A score is the inner
    product of two rounded vectors; the window is in percent of the positive's
    score. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_module(__name__)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(is_anchor.isNotNull() & F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))) \
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("is_anchor")).distinct().checkpoint()
    # Named anew: if both sides of a cogroup have the same column, it is lost when only some of the result's columns are read.
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a")) \
        .select(F.col("vec_id").alias("vec_id"), "a.*").checkpoint()

    # Enough blocks for every core, and none too large.
    n_blocks = max(-(-rows.count() // BLOCK_ROWS), 2 * spark.sparkContext.defaultParallelism)
    n_anchor_blocks = max(-(-anchors.count() // BLOCK_ROWS), 1)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = F.xxhash64("vec_id", "label", "embedding")
    blocks = rows.select("vec_id", "label", "embedding", F.pmod(dealt, F.lit(n_blocks)).cast("int").alias("block"),
                         every(n_anchor_blocks).alias("anchor_block")).groupBy("block", "anchor_block")

    def meet(some: DataFrame, task, schema: pa.Schema) -> DataFrame:
        placed = some.select("*", every(n_blocks).alias("block"),
                             F.pmod(F.xxhash64("vec_id"), F.lit(n_anchor_blocks)).cast("int").alias("anchor_block"))
        return blocks.cogroup(placed.groupBy("block", "anchor_block")).applyInArrow(task, from_arrow_schema(schema))

    best = _ranked(meet(anchors, _positives(positives), LIKED), ["anchor_id"], "positive", positives) \
        .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_best = anchors.join(best, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id").checkpoint()
    found = meet(with_best, _negatives(negatives, *window), FOUND)
    return _ranked(found, ["anchor_id", "positive_id"], "negative", negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

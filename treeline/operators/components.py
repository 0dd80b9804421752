"""Connected components of a graph stored as an edge table, in Spark.

Implements the alternating large-star / small-star algorithm (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014): each round
is two grouped aggregations and two joins, the number of rounds grows with
the logarithm of the component size, and the result labels every node with
the smallest node id of its component. No component is ever gathered into
one task or to the driver; only a two-number signature per round is, to
detect convergence. Lineage is cut by a reliable checkpoint each round.

Any few edges can be replaced by stars from their components' smallest nodes
without a change in what is connected. This is done first, with edges of close
node ids together, so groups of close ids need no further rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.operators.shipping import ship_module
from treeline.session import checkpoint_root

MAX_ROUNDS = 100


def _adjacency(edges: DataFrame, keys: list[str]) -> DataFrame:
    fwd = edges.select(*keys, F.col("src").alias("u"), F.col("dst").alias("v"))
    rev = edges.select(*keys, F.col("dst").alias("u"), F.col("src").alias("v"))
    return fwd.unionByName(rev).where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    adj = _adjacency(edges, keys)
    m = adj.groupBy(*keys, "u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = adj.join(m, [*keys, "u"]).where(F.col("v") > F.col("u"))
    return out.select(*keys, F.col("v").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    adj = _adjacency(edges, keys)
    lower = adj.where(F.col("v") < F.col("u"))
    m = lower.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    moved = lower.join(m, [*keys, "u"]).where(F.col("v") != F.col("m")) \
                 .select(*keys, F.col("v").alias("src"), F.col("m").alias("dst"))
    own = m.select(*keys, F.col("u").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(own).distinct()


def smallest_reachable(u: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1 the smallest one that the edges ``u``-``v`` connect it with."""
    low = np.arange(n)
    while True:
        a, b = low[u], low[v]
        if (a == b).all():
            return low
        # The roots at both ends of an edge are joined, then every node is led to its root.
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low[low] != low).any():
            low = low[low]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of each batch as stars; the columns before ``src`` and ``dst`` are keys."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        group = np.zeros(rows, np.int64)
        for column in batch.columns[:-2]:
            codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
            group = np.unique(group * rows + codes, return_inverse=True)[1]
        ends = np.concatenate([batch.column(k).to_numpy() for k in ("src", "dst")])
        values, place = np.unique(ends, return_inverse=True)
        # Nodes are numbered by group, then by id.
        nodes, first, node = np.unique(np.tile(group, 2) * len(values) + place, return_index=True, return_inverse=True)
        low = smallest_reachable(node[:rows], node[rows:], len(nodes))
        moved = np.flatnonzero(low != np.arange(len(nodes)))
        keys = batch.select(batch.schema.names[:-2]).take(pa.array(first[moved] % rows))
        yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(ends[first[moved]]), pa.array(ends[first[low[moved]]])], names=batch.schema.names)


def _signature(edges: DataFrame, keys: list[str]):
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64(*keys, "src", "dst") % F.lit(1_000_000_007)).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, keys: list[str], max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label nodes of an undirected graph with their component's smallest id.

    ``edges`` has the grouping ``keys`` (edges never cross groups) plus
    ``src`` and ``dst`` (long node ids). Returns ``(keys..., node, component)``
    for every node that appears in an edge; isolated nodes are the caller's
    (their component is themselves).
    """
    checkpoint_root(edges.sparkSession)
    ship_module(__name__)
    e = edges.select(*keys, F.col("src").cast("long"), F.col("dst").cast("long")).where(F.col("src") != F.col("dst")).checkpoint()
    # Ranges part even a very large group, unlike a partition for each.
    e = e.repartitionByRange(*keys, "src").sortWithinPartitions(*keys, "src").mapInArrow(_stars, e.schema).distinct().checkpoint()
    previous = _signature(e, keys)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e, keys), keys).checkpoint()
        current = _signature(e, keys)
        if current == previous:
            break
        previous = current
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labelled = e.select(*keys, F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = e.select(*keys, F.col("dst").alias("node"), F.col("dst").alias("component"))
    return labelled.unionByName(roots).groupBy(*keys, "node").agg(F.min("component").alias("component"))

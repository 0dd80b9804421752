"""Shared beginnings of conversations, and the tokens saved by processing each of them once.

Every distinct sequence of first turns is a node, below the empty sequence (the
root). A conversation belongs to every node that it starts with.

Each task inserts its conversations, batch by batch, into a z-fast trie of its
own. The trie keeps one entry for a whole stretch of turns without a branch, under
a hash of the conversation up to the stretch's handle: the depth in it that is
divisible by the highest power of two. A search by halves over such depths finds
where a conversation leaves the trie, in as many steps as its length has binary
digits. Stretches are then expanded to one row per node, and the rows of all
tasks are summed up by the node's hash, so a frequent beginning costs every task
one row. A trie that has grown to ``TRIE_TURNS`` turns is expanded and started anew.

Sums over all that follows a node need no steps down the tree. Each node counts
for its smallest conversation; a conversation's nodes are the last turns of its
path, so running sums from its end give what it adds to each node above.

Only hashes (128 bits a node), ids and counts cross the network, apart from the
ids that end at one node, which stream through one task in order.

Defined results: null roles and texts are empty; a null turn number comes first
and equal ones are ordered by a hash of role and text; repeated rows are turns
of their own; rows without ``conv_id`` take no part; without conversations there
are no nodes. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.sizes import small
from treeline.llm.wordexpr import words
from treeline.operators.shipping import ship_module
from treeline.session import checkpoint_root

TRIE_TURNS = 1 << 20
# Nodes with more children than this (fewer than one in so many nodes) are joined to them by broadcast.
MANY_CHILDREN = 10_000
KEY = ["key1", "key2"]
NODE = "depth long, key1 long, key2 long, above1 long, above2 long, n_words long, n_convs long, conv_id long"


def handle_depth(above: int, end: int) -> int:
    """The number in (above, end] that is divisible by the highest power of two."""
    return end & (-1 << (above ^ end).bit_length() - 1)


class ZFastTrie:
    """Conversations, given as the hash of each of their beginnings (16 bytes each), compacted to stretches."""

    def __init__(self) -> None:
        # Stretch i covers the depths (above, end] of the conversation `path`; 0 is the root.
        self.above, self.end, self.path, self.rows, self.parent = [0], [0], [b""], [None], [0]
        self.n_convs, self.least = [0], [None]
        self.by_handle: dict[bytes, int] = {}
        self.by_first: dict[bytes, int] = {}
        self.turns = 0

    def _add(self, above: int, end: int, path: bytes, rows: np.ndarray, parent: int) -> int:
        for values, value in ((self.above, above), (self.end, end), (self.path, path), (self.rows, rows), (self.parent, parent),
                              (self.n_convs, 0), (self.least, None)):
            values.append(value)
        self._index(len(self.end) - 1)
        return len(self.end) - 1

    def _index(self, i: int) -> None:
        path, above = self.path[i], self.above[i]
        at = handle_depth(above, self.end[i])
        self.by_handle[path[16 * at - 16:16 * at]] = self.by_first[path[16 * above:16 * above + 16]] = i

    def leave(self, path: bytes) -> tuple[int, int]:
        """The stretch in which a conversation leaves the trie, and how many first turns it shares with it."""
        node, low, high = 0, 0, len(path) // 16
        while low < high:
            at = handle_depth(low, high)
            found = self.by_handle.get(path[16 * at - 16:16 * at])
            if found is None:
                high = at - 1
                continue
            shared = self._shared(found, path, at)
            if shared < self.end[found]:
                return found, shared
            node, low = found, shared
        found = self.by_first.get(path[16 * low:16 * low + 16])
        return (node, low) if found is None else (found, self._shared(found, path, low + 1))

    def _shared(self, node: int, path: bytes, low: int) -> int:
        """How far ``path`` follows the stretch, knowing that it does for ``low`` turns."""
        other, high = self.path[node], min(self.end[node], len(path) // 16)
        while low < high:
            middle = (low + high + 1) // 2
            if other[16 * middle - 16:16 * middle] == path[16 * middle - 16:16 * middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def insert(self, conv_id: int, rows: np.ndarray) -> None:
        """Add a conversation; ``rows`` has both hashes and the number of words for each turn."""
        path = rows[:, :2].tobytes()
        node, shared = self.leave(path)
        if shared < self.end[node]:
            upper = self._add(self.above[node], shared, self.path[node], self.rows[node], self.parent[node])
            self.above[node], self.parent[node] = shared, upper
            self._index(node)
            node = upper
        if shared < len(rows):
            node = self._add(shared, len(rows), path, rows, node)
            self.turns += len(rows)
        self.n_convs[node] += 1
        self.least[node] = conv_id if self.least[node] is None else min(self.least[node], conv_id)

    def expand(self) -> pa.RecordBatch:
        """One row per node, apart from the root."""
        end = np.array(self.end)
        for i in np.argsort(-end, kind="stable")[:-1]:
            up = self.parent[i]
            self.n_convs[up] += self.n_convs[i]
            self.least[up] = self.least[i] if self.least[up] is None else min(self.least[up], self.least[i])
        stretch = np.repeat(np.arange(len(end)), end - self.above)
        spans = list(zip(self.rows[1:], self.above[1:], self.end[1:]))
        here = np.concatenate([r[a:e] for r, a, e in spans])
        before = np.concatenate([r[a - 1:e - 1] if a else np.concatenate([np.zeros((1, 3), np.int64), r[:e - 1]]) for r, a, e in spans])
        depth = np.concatenate([np.arange(a, e) + 1 for a, e in zip(self.above, self.end)])
        counts, least = np.array(self.n_convs), np.array([0, *self.least[1:]])
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (
            depth, here[:, 0], here[:, 1], before[:, 0], before[:, 1], here[:, 2], counts[stretch], least[stretch])],
            names=[c.split()[0] for c in NODE.split(", ")])


def _insert_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert conversations whose rows follow one another; one that goes on in the next batch waits for it."""
    trie, waiting, conv_id = ZFastTrie(), [], None
    for batch in batches:
        ids = batch["conv_id"].to_numpy()
        rows = np.stack([batch[c].to_numpy() for c in (*KEY, "n_words")], 1)
        starts = np.flatnonzero(np.diff(ids)) + 1
        for first, last in zip([0, *starts], [*starts, len(ids)]):
            if first == last:
                continue
            if waiting and ids[first] != conv_id:
                trie.insert(conv_id, np.concatenate(waiting))
                waiting = []
                if trie.turns >= TRIE_TURNS:
                    yield trie.expand()
                    trie = ZFastTrie()
            conv_id = int(ids[first])
            waiting.append(rows[first:last])
    if waiting:
        trie.insert(conv_id, np.concatenate(waiting))
        yield trie.expand()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, which follow one another in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        keys = np.stack([batch[c].to_numpy() for c in KEY], 1)
        ids = batch["conv_id"].to_pylist()
        starts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1
        for first, last in zip([0, *starts], [*starts, len(ids)]):
            if first == last:
                continue
            text = ",".join(map(str, ids[first:last])).encode()
            if node == keys[first].tolist():
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = keys[first].tolist(), hashlib.sha256(text)
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      names=[*KEY, "ends_sha256"])


def _beginnings(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``depth``, ``key1``, ``key2``, ``n_words``, ``is_end``) for each turn; the keys hash all turns up to it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    numbered = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(text, role, F.lit(1)).alias("h2"),
        F.size(words(text)).cast("long").alias("n_words")) \
        .withColumn("depth", F.row_number().over(order).cast("long")).withColumn("is_end", F.lead("depth").over(order).isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # Each turn is hashed with its depth, so their order counts although xor has none.
    return numbered.select("conv_id", "depth", F.bit_xor(F.xxhash64("depth", "h1")).over(so_far).alias("key1"),
                           F.bit_xor(F.xxhash64("h2", "depth")).over(so_far).alias("key2"), "n_words", "is_end")


def shared_beginnings(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the conversations' prefix tree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conv_ids`` may
    name further conversations that have no turns.

    ``conv_id`` is the node's smallest conversation, ``parent_conv_id`` its
    parent's, ``n_convs`` how many conversations start with it, ``n_children`` and
    ``n_leaves`` count the nodes just below it and the last ones below it,
    ``saved_tokens`` are the words not read again if each node from here on is
    processed once, and ``ends_sha256`` digests the ids that end here.
    """
    checkpoint_root(turns.sparkSession)
    ship_module(__name__)
    paths = _beginnings(turns).checkpoint()
    zero = F.lit(0).cast("long")
    ends = paths.where("is_end").select(*KEY, "conv_id")
    if conv_ids is not None:
        silent = conv_ids.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(silent.select(zero, zero, "conv_id")).checkpoint()

    root = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0") \
        .select(zero.alias("depth"), zero.alias("key1"), zero.alias("key2"), F.lit(None).cast("long").alias("above1"),
                F.lit(None).cast("long").alias("above2"), zero.alias("n_words"), "n_convs", "conv_id")
    constant = ["depth", "above1", "above2", "n_words"]
    nodes = paths.sortWithinPartitions("conv_id", "depth").select("conv_id", *KEY, "n_words").mapInArrow(_insert_all, NODE) \
        .groupBy(*KEY).agg(*[F.min(c).alias(c) for c in constant], F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")) \
        .unionByName(root)
    children = nodes.where("depth > 0").groupBy(F.col("above1").alias("key1"), F.col("above2").alias("key2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", zero)).checkpoint()

    # What each node adds to itself and all above it, placed on the path of its smallest conversation.
    saved = (F.col("n_convs") - 1) * F.col("n_words")
    own = nodes.select("conv_id", "depth", zero.alias("key1"), zero.alias("key2"), saved.alias("saved"),
                       (F.col("n_children") == 0).cast("long").alias("leaf"), F.lit(False).alias("on_path"))
    path = paths.select("conv_id", "depth", *KEY, zero, zero, F.lit(True))
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    below = own.union(path).select(*KEY, "on_path", F.sum("saved").over(from_end).alias("saved"), F.sum("leaf").over(from_end).alias("leaf")) \
        .where(F.col("on_path") & ((F.col("saved") > 0) | (F.col("leaf") > 0))) \
        .groupBy(*KEY).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    whole = nodes.agg(F.sum(saved).alias("saved_tokens"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    below = below.union(whole.select(zero, zero, "saved_tokens", "n_leaves"))

    digests = ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(_digests, "key1 long, key2 long, ends_sha256 string")

    above = nodes.where("n_children > 0").select(F.col("key1").alias("above1"), F.col("key2").alias("above2"),
                                                 F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    many = small(above.where(F.col("siblings") > MANY_CHILDREN))
    placed = nodes.join(many, ["above1", "above2"]).unionByName(
        nodes.join(many, ["above1", "above2"], "left_anti").join(above, ["above1", "above2"], "left"))
    return placed.join(below, KEY, "left").join(digests, KEY, "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", zero).alias("n_leaves"),
                        F.coalesce("saved_tokens", zero).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

"""Near-duplicate documents by HyperMinHash sketches.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; linked documents form components, and the one
with the smallest id is kept.

1. Each set is hashed into ``BUCKETS`` buckets. A bucket stores its smallest
   hash as a leading-zero count and ten mantissa bits. Small sets enter under
   several salts, so that no bucket stays empty; sets near the size where the
   number of salts changes get a sketch for either number.
2. Equal sets (same size and two 64-bit sums) are one class with one
   representative. Only representatives go on.
3. Bands of ``BAND`` registers are compared by equality. At a similarity of
   0.75 a pair shares none of the 32 bands once in 200,000 times.
4. In a bucket of documents that agree in a band, documents are compared with
   its most central member instead of with each other; buckets of up to
   ``FEW`` documents are compared in full. The sketches estimate the similarity, corrected for
   chance collisions; pairs that could reach the limit are confirmed on full
   shingle sets.
5. Documents that are still in another component than the rest of their bucket
   are settled exactly. Their shingles that another such document has are
   counted in ``PARTS`` hash ranges; the smaller counts of two documents bound
   their overlap, and only pairs whose bound allows a link are confirmed.

Defined results: a null text or one without words has an empty set, is linked
with nothing and kept; fewer than five words make one shingle; rows that share
an id are one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm import shingles
from treeline.llm.sizes import small
from treeline.operators.components import connected_components
from treeline.operators.shipping import ship_module
from treeline.session import checkpoint_root

BUCKETS = 128
BAND = 4
FEW = 6
PARTS = 32
MANTISSA = 10
# A sketch of 128 registers estimates a similarity to within 0.15 but once in 20,000 pairs.
SLACK = 0.15
SCHEMA = ("doc_id long, n_shingles long, sum1 long, sum2 long, level int, sketch binary, upper binary, "
          "bands array<long>")


def register_sketch(values: np.ndarray, starts: np.ndarray, salts: int) -> np.ndarray:
    """Registers (rows x BUCKETS, 16 bits) of sets given as shingle hashes with row starts."""
    lowest = np.full((len(starts) - 1) * BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    base = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64) * np.uint64(BUCKETS), np.diff(starts))
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    for salt in range(salts):
        h = shingles.mix(values + np.uint64((salt * 0xD1B54A32D192ED03 + 1) & (2 ** 64 - 1)))
        np.minimum.at(lowest, base + (h >> shift), h & ((np.uint64(1) << shift) - np.uint64(1)))
    # A double's exponent is the leading-zero count and its first bits are the mantissa.
    floats = (lowest & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.float64) + 1.0
    registers = (floats.view(np.uint64) >> np.uint64(52 - MANTISSA)) - np.uint64(1022 << MANTISSA)
    registers[lowest == np.iinfo(np.uint64).max] = 0
    return registers.astype(np.uint16).reshape(-1, BUCKETS)


def level_of(sizes: np.ndarray) -> np.ndarray:
    """How often the number of salts is multiplied by four before a set fills the buckets."""
    return np.ceil(np.maximum(0, np.log2(8 * BUCKETS / np.maximum(sizes, 1)) / 2) - 1e-9).astype(np.int64)


def band_keys(registers: np.ndarray, level: int) -> np.ndarray:
    """One 64-bit key per band, different for every band and level."""
    packed = np.ascontiguousarray(registers).view(np.uint64)
    return shingles.mix(shingles.mix(packed) + np.arange(packed.shape[1], dtype=np.uint64) * np.uint64(31)
                        + np.uint64(7919 * (level + 1))).view(np.int64)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in shingles.text_slices(batch.column("text")):
            values, starts = shingles.shingle_sets(data, offsets)
            sizes, n = np.diff(starts), end - row
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(shingles.mix(values + np.uint64(k)))]) for k in (1, 2)]
            sums = [(s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums]
            levels, longer = level_of(sizes), level_of(sizes * 0.749)
            sketch, upper, bands = [None] * n, [None] * n, [[] for _ in range(n)]
            for level in np.unique(np.concatenate([levels, longer])):
                mine = np.flatnonzero((sizes > 0) & ((levels == level) | (longer == level)))
                if not len(mine):
                    continue
                take = np.concatenate([values[starts[i]:starts[i + 1]] for i in mine])
                registers = register_sketch(take, np.concatenate([[0], np.cumsum(sizes[mine])]), 4 ** int(level))
                for i, own, keys in zip(mine, registers, band_keys(registers, int(level))):
                    (sketch if levels[i] == level else upper)[i] = own.tobytes()
                    bands[i].append(keys)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(row, n).cast(pa.int64()), pa.array(sizes.astype(np.int64)),
                pa.array(sums[0]), pa.array(sums[1]), pa.array(levels.astype(np.int32)),
                pa.array(sketch, pa.binary()), pa.array(upper, pa.binary()),
                pa.array([np.concatenate(b) if b else [] for b in bands], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "sum1", "sum2", "level", "sketch", "upper", "bands"])


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity from equal registers, less the share expected to be equal by chance."""
    # Two independent minima agree in exponent with probability 1/3 and then in the mantissa.
    chance = 1 / 3 / 2 ** MANTISSA
    return ((left == right).mean(axis=1) - chance) / (1 - chance)


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = {name: batch.column(name).to_pylist() for name in batch.schema.names}
        pairs = [(s1, s2) if l1 == l2 else (u1, s2) if l1 < l2 else (s1, u2) for l1, s1, u1, l2, s2, u2 in zip(
            *(column[c] for c in ("level", "sketch", "upper", "level2", "sketch2", "upper2")))]
        fits = np.array([x is not None and y is not None for x, y in pairs], bool)
        if fits.any():
            left, right = (np.frombuffer(b"".join(p[k] for p, ok in zip(pairs, fits) if ok), np.uint16)
                           .reshape(-1, BUCKETS) for k in (0, 1))
            fits[fits] = estimate(left, right) >= 0.75 - SLACK
        yield batch.select(["a", "b"]).filter(pa.array(fits))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, _, data, offsets in shingles.text_slices(texts):
            values, starts = shingles.shingle_sets(data, offsets)
            yield from (values[i:j] for i, j in zip(starts, starts[1:]))

    for batch in batches:
        linked = []
        for x, y in zip(sets(batch.column("text")), sets(batch.column("text2"))):
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= 75 * (len(x) + len(y) - both) and both > 0)
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in shingles.text_slices(batch.column("text")):
            values, starts = shingles.shingle_sets(data, offsets)
            ids = np.repeat(batch.column("doc_id").slice(row, end - row).to_numpy(zero_copy_only=False), np.diff(starts))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(values.view(np.int64))], names=["doc", "shingle"])


class _Linker:
    """Confirms candidate pairs against the sketches and then the texts."""

    def __init__(self, docs: DataFrame, sketches: DataFrame):
        self.texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
        self.sketches = sketches.select("doc_id", "level", "sketch", "upper")

    def texts_of(self, ids: DataFrame) -> DataFrame:
        return self.texts.join(small(ids), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def confirm(self, pairs: DataFrame) -> DataFrame:
        second = self.sketches.toDF("b", "level2", "sketch2", "upper2")
        close = pairs.join(self.sketches.withColumnRenamed("doc_id", "a"), "a").join(second, "b") \
            .mapInArrow(_estimated, "a long, b long").checkpoint()
        ids = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
        texts = self.texts_of(ids)
        return close.join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "text2"), "b") \
            .mapInArrow(_confirmed, "a long, b long").select(F.col("a").alias("src"), F.col("b").alias("dst")).checkpoint()


def _ordered(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _band_buckets(reps: DataFrame) -> DataFrame:
    """(key, doc, size, weight) of documents that agree in a band; weight is the sum of a document's bucket sizes."""
    rows = reps.select(F.explode("bands").alias("key"), F.col("doc_id").alias("doc"))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    shared = rows.join(sizes, "key").checkpoint()
    return shared.join(shared.groupBy("doc").agg(F.sum("size").alias("weight")), "doc").checkpoint()


def _left_over(linker: _Linker, buckets: DataFrame, groups: DataFrame, reps: DataFrame) -> DataFrame:
    """Pairs in large buckets that may still be linked across components, by the exact bound on their overlap."""
    labelled = buckets.where(F.col("size") > FEW).join(groups.withColumnRenamed("node", "doc"), "doc", "left") \
        .select("key", "doc", "weight", F.coalesce("component", "doc").alias("component"))
    mixed = labelled.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max_by("component", F.struct("weight", "doc")).alias("main")).where(F.col("low") != F.col("high"))
    rest = labelled.join(mixed.select("key", "main"), "key").checkpoint()
    texts = linker.texts_of(rest.select(F.col("doc").alias("doc_id")).distinct().checkpoint())
    rows = texts.mapInArrow(_shingle_rows, "doc long, shingle long")

    def by_part(df: DataFrame, name: str) -> DataFrame:
        part = F.pmod("shingle", F.lit(PARTS))
        return df.groupBy("doc").agg(*[F.count(F.when(part == k, 1)).alias(f"{name}{k}") for k in range(PARTS)])

    own = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc")).where(F.col("n") == 1)
    both = by_part(rows, "all").join(by_part(own, "own"), "doc", "left")
    open_parts = F.array(*[(F.col(f"all{k}") - F.coalesce(f"own{k}", F.lit(0))).cast("int") for k in range(PARTS)])

    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0), lambda a, x: a + x)

    # Linked sets of sizes n and m share at least 3/7 of n + m, and m is at least 3/4 of n.
    fits = reps.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n")) \
        .join(both.select("doc", open_parts.alias("parts")), "doc").where(100 * total(F.col("parts")) >= 75 * F.col("n"))
    placed = rest.join(fits, "doc").select("key", "component", "main", *fits.columns).checkpoint()
    outside = placed.where(F.col("component") != F.col("main")).drop("main")
    mates = placed.drop("main").withColumnsRenamed({c: f"{c}_2" for c in ("doc", "component", "n", "parts")})
    shared = total(F.zip_with("parts", "parts_2", lambda x, y: F.least(x, y)))
    return outside.join(mates, "key").where(
        (F.col("component") != F.col("component_2")) & (175 * shared >= 75 * (F.col("n") + F.col("n_2")))) \
        .select(*_ordered("doc", "doc_2")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``."""
    checkpoint_root(docs.sparkSession)
    ship_module("treeline.llm.shingles")
    ship_module(__name__)
    sketches = docs.select("doc_id", "text").mapInArrow(_sketch_rows, SCHEMA).checkpoint()
    same = ["n_shingles", "sum1", "sum2"]
    classes = sketches.where(F.col("n_shingles") > 0).groupBy(*same).agg(F.min("doc_id").alias("first")).checkpoint()
    reps = sketches.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi") \
        .dropDuplicates(["doc_id"]).checkpoint()

    buckets = _band_buckets(reps)
    few = buckets.where(F.col("size") <= FEW).select("key", "doc")
    centres = buckets.where(F.col("size") > FEW).groupBy("key").agg(
        F.max_by("doc", F.struct("weight", -F.col("doc"))).alias("centre"))
    pairs = few.join(few.withColumnRenamed("doc", "other"), "key").where(F.col("doc") < F.col("other")) \
        .select(*_ordered("doc", "other")).union(
            buckets.join(centres, "key").where(F.col("doc") != F.col("centre")).select(*_ordered("doc", "centre")))
    linker = _Linker(docs, reps)
    edges = linker.confirm(pairs.distinct())
    groups = connected_components(edges, []).checkpoint()
    more = linker.confirm(_left_over(linker, buckets, groups, reps))
    if not more.isEmpty():
        groups = connected_components(edges.union(more), []).checkpoint()

    named = classes.join(groups.withColumnRenamed("node", "first"), "first", "left") \
        .select(*same, F.coalesce("component", "first").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents of a table folder."""
    return near_duplicates(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"))

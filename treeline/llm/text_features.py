"""Sparse hashed text features and linear scores over them, for the text classifiers.

A document's features are the distinct words it contains (letters and digits,
A-Z lower-cased), the distinct last two bytes of its blank-separated words, and
whether it says one word three times in a row, each hashed to one of
``DIMENSIONS`` columns. Whole texts are used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.llm import shingles
from treeline.llm.sizes import small
from treeline.operators.shipping import ship_module

DIMENSIONS = 1 << 18
# Most labelled rows that a classifier is fitted on; a larger table is sampled evenly by id.
SAMPLE_ROWS = 12_000
# A feature gets a weight only if it occurs in so many sample documents.
LEAST_DOCS = 3
# Price of a weight, divided by the root of the sample size: chance agreement shrinks as fast.
PENALTY = 0.05

_LETTER = np.zeros(256, bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature columns of each row, and where each row's features start."""
    words, first = shingles.hash_words(data, offsets, _LETTER)
    ends = np.flatnonzero(shingles.word_ends(data, offsets))
    before = data[np.maximum(ends - 1, 0)].astype(np.uint64)
    endings = shingles.mix(data[ends].astype(np.uint64) * np.uint64(256) + before + np.uint64(1 << 20))
    rows = np.arange(len(offsets) - 1, dtype=np.uint64)
    stutter = np.flatnonzero((words[2:] == words[1:-1]) & (words[1:-1] == words[:-2]))
    said = np.searchsorted(first, stutter, "right") - 1
    keys = np.concatenate([
        said[stutter + 2 < first[said + 1]].astype(np.uint64) * np.uint64(DIMENSIONS),
        np.repeat(rows, np.diff(first)) * np.uint64(DIMENSIONS) + words % np.uint64(DIMENSIONS),
        np.repeat(rows, np.diff(np.searchsorted(ends, offsets))) * np.uint64(DIMENSIONS) + endings % np.uint64(DIMENSIONS)])
    keys = np.unique(keys)
    bounds = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) * np.uint64(DIMENSIONS))
    return (keys % np.uint64(DIMENSIONS)).astype(np.int64), bounds


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in shingles.text_slices(batch.column("text")):
            columns, bounds = features(data, offsets)
            packed = [columns[i:j].astype(np.int32).tobytes() for i, j in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(row, end - row), pa.array(packed, pa.binary())],
                                             names=["label", "columns"])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(grades, feature columns, row starts) of at most ``rows`` labelled documents, on the driver.

    ``labels`` has ``doc_id`` and an integer ``label``; rows where either is
    null are left out.
    """
    ship_module("treeline.llm.shingles")
    ship_module(__name__)
    chosen = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", F.col("label").cast("int").alias("label"))
    got = docs.select("doc_id", "text").join(small(chosen), "doc_id").orderBy("doc_id").select("label", "text") \
        .mapInArrow(_feature_rows, "label int, columns binary").toArrow()
    packed = got.column("columns").to_pylist()
    columns = np.frombuffer(b"".join(packed), np.int32)
    sizes = np.array([len(x) // 4 for x in packed], np.int64)
    return np.array(got.column("label").to_pylist(), np.int64), columns, np.concatenate([[0], np.cumsum(sizes)])


def frequent(columns: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of at least ``LEAST_DOCS`` documents: their columns, then each occurrence's number among them and its row."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    chosen = (np.bincount(columns, minlength=DIMENSIONS) >= LEAST_DOCS)[columns]
    used, numbered = np.unique(columns[chosen], return_inverse=True)
    return used, numbered.astype(np.int32), owner[chosen].astype(np.int32)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; an empty run sums to zero."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, penalty: np.ndarray,
            steps: int = 200, rate: float = 0.1) -> np.ndarray:
    """Minimise a smooth loss plus ``penalty * |x|`` by proximal Adam steps of falling size; deterministic.

    The penalty leaves most weights at exactly zero, so words that say nothing
    about the target cannot add up in long texts.
    """
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        size = rate * (1 - t / (steps + 1)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-4)
        x = x - size * m / (1 - 0.9 ** t)
        x = np.sign(x) * np.maximum(np.abs(x) - size * penalty, 0)
    return x


def scored(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep`` columns of every document plus ``scores``: the sum of its features' weights, per weight column."""
    ship_module("treeline.llm.shingles")
    ship_module(__name__)
    table = np.asarray(weights, np.float32).reshape(DIMENSIONS, -1)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in shingles.text_slices(batch.column("text")):
                columns, bounds = features(data, offsets)
                sums = row_sums(shared.value[columns], bounds)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(row, end - row) for c in keep], pa.array(list(sums), pa.list_(pa.float64()))],
                    names=[*keep, "scores"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, f"{types}, scores array<double>")

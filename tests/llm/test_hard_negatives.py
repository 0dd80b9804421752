"""Hard negatives against a plain search over all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from treeline.llm import hard_negatives
from treeline.llm.hard_negatives import mine_negatives, strassen

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def searched(rows, positives=5, negatives=3, low=50, high=95):
    """Every (anchor, positive, rank, negative, scores) by scoring all pairs."""
    usable = {(i, l, tuple(v)) for i, l, v, _ in rows
              if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    whole = [(i, l, [max(min(math.floor(256 * float(np.float32(x))), 2 ** 24), -2 ** 24) for x in v]) for i, l, v in sorted(usable)]
    out = set()
    for a, label, v in whole:
        if a % 5 or a != next(i for i, _, _ in whole if i == a) or (label, v) != next((l, w) for i, l, w in whole if i == a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in whole if i != a)
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, l in scored if l != label and low * -p <= 100 * -s <= high * -p]
            out |= {(a, pid, r + 1, i, -p, -s) for r, (s, i) in enumerate(fits[:negatives])}
    return out


def test_product_equals_the_plain_one():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (33, 64, 35), (70, 65, 129), (200, 3, 40), (0, 4, 5), (40, 0, 40)]:
        a, b = rng.integers(-2 ** 24, 2 ** 24, shape[:2]), rng.integers(-2 ** 24, 2 ** 24, shape[1:])
        assert (strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("block_rows", [65536, 20])
def test_finds_what_a_search_over_all_pairs_finds(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), [rng.choice([-0.1, 0.3, 0.5, 0.9]) for _ in range(6)], "own") for i in range(150)]
    rows += [(200, None, [0.5] * 6, None), (205, 1, None, None), (210, 1, [0.5, None], None), (215, 1, [float("nan")] * 6, None),
             (220, 1, [float("inf")] * 6, None), (None, 1, [0.5] * 6, None), (225, 2, [], None), (230, 2, [0.9, 0.9], None),
             (235, 3, [3e30, 0.1], None), (240, 9, [0.5] * 6, None), (5, 3, [0.9] * 6, None), rows[10], rows[11], rows[11]]
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    want = searched(rows)
    assert len(got) == len(set(got)) and len(want) > 100
    assert set(got) == want
    assert found.count() == len(got)


def test_no_vectors_or_no_anchors(spark):
    some = spark.createDataFrame([(1, 1, [0.5], None), (2, 2, [0.5], None)], SCHEMA)
    assert mine_negatives(some.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert mine_negatives(some, F.col("vec_id") % 5 == 0).count() == 0
    assert mine_negatives(some, F.col("vec_id") == 1).count() == 0

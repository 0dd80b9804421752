"""Quantiles: exact narrowing against a brute-force sort, and the sketch's rank bound against DuckDB."""

from __future__ import annotations

import math
import os
import random

import pytest

from compare import duck
from treeline import jobs
from treeline.operators.quantiles import exact_quantiles
from treeline.plans.raster_stats import TREE_COVER_RANKS_SQL


def _brute(values, p):
    vs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vs:
        return None
    return vs[max(1, math.ceil(p * len(vs))) - 1]


def _made_up_rows():
    # Made-up values: a hot group holding most rows with heavy ties, a group
    # of spread-out doubles, a tiny group, NULLs and NaNs.
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        rows.append(("hot", float(rng.choice([5, 5, 5, 5, 7, 7, 9, 11]))))
    for _ in range(1200):
        rows.append(("spread", rng.uniform(-1e6, 1e6) * rng.random() ** 3))
    rows += [("tiny", 3.0), ("tiny", None), ("tiny", float("nan")), ("spread", None), ("hot", float("nan"))]
    rows += [("only_null", None)]
    return rows


@pytest.mark.parametrize("narrow", [dict(), dict(accuracy=20, buckets=4, exact_rows=5)])
def test_exact_quantiles_match_brute_force(spark, narrow):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "g", "x", probs, **narrow).collect()}
    groups = {g for g, _ in rows}
    want = {}
    for g in groups:
        vals = [x for h, x in rows if h == g]
        for p in probs:
            q = _brute(vals, p)
            if q is not None:
                want[(g, p)] = q
    assert got == want


def test_tree_cover_quantiles_within_rank_bound(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = jobs.approx_tree_cover_quantiles(spark, base).collect()
    _, ranks = duck(base, TREE_COVER_RANKS_SQL)
    by_value = {(y, v): (below, upto, n) for y, v, below, upto, n in ranks}
    totals = {y: n for y, _, _, _, n in ranks}
    assert {r["year"] for r in got} == set(totals)
    for r in got:
        below, upto, n = by_value[(r["year"], r["value"])]
        assert r["n"] == n
        k = max(1, math.ceil(r["q"] * n))
        # Some rank held by this value lies within 0.01 * n of k.
        assert below + 1 <= k + 0.01 * n and upto >= k - 0.01 * n

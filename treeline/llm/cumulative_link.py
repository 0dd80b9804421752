"""Ordinal regression: one set of text weights shared by ordered thresholds.

For grades 0..K, the chance of a grade above k is the logistic of
``score - threshold[k]``, with thresholds in ascending order. All grades share
the weights, so a rare grade learns from its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.llm import text_features


@dataclass
class CumulativeLink:
    """Fitted weights per hashed feature and ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray


def _ordered(raw: np.ndarray) -> np.ndarray:
    return np.concatenate([raw[:1], raw[0] + np.cumsum(np.exp(raw[1:]))])


def fit(grades: np.ndarray, columns: np.ndarray, bounds: np.ndarray) -> CumulativeLink:
    """Fit on documents given as feature columns with row starts; grades are 0..K."""
    levels = int(max(grades.max(initial=0), 1))
    used, columns, owner = text_features.frequent(columns, bounds)
    size, n = len(used), max(len(grades), 1)
    above = (grades[:, None] > np.arange(levels)).astype(np.float64)

    def gradient(x: np.ndarray) -> np.ndarray:
        w, cuts = x[:size], _ordered(x[size:])
        score = np.bincount(owner, w[columns], len(grades))
        error = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50))) - above
        by_cut = -error.sum(axis=0) / n
        raw = np.concatenate([[by_cut.sum()], np.exp(x[size + 1:]) * np.cumsum(by_cut[::-1])[::-1][1:]])
        return np.concatenate([np.bincount(columns, error.sum(axis=1)[owner], size) / n, raw])

    penalty = np.append(np.full(size, text_features.PENALTY / np.sqrt(n)), np.zeros(levels))
    x = text_features.descend(gradient, np.zeros(size + levels), penalty)
    weights = np.zeros(text_features.DIMENSIONS)
    weights[used] = x[:size]
    return CumulativeLink(weights, _ordered(x[size:]))


def grade_documents(docs: DataFrame, labels: DataFrame, keep: list[str]) -> tuple[DataFrame, int]:
    """``keep`` columns plus ``expected`` (mean grade) and ``above`` (chance of a grade over k, per k)."""
    grades, columns, bounds = text_features.labelled_sample(docs, labels)
    model = fit(grades, columns, bounds)
    score = F.get("scores", F.lit(0))
    above: list[Column] = [1 / (1 + F.exp(F.lit(float(t)) - score)) for t in model.thresholds]
    graded = text_features.scored(docs, model.weights, keep).select(
        *keep, sum(above, F.lit(0.0)).alias("expected"), F.array(*above).alias("above"))
    return graded, len(model.thresholds)

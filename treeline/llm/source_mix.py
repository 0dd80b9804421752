"""Mixing documents to target weights by soft membership.

A classifier learned from labelled documents gives every document a chance of
belonging to each domain. Each document then gets a non-negative rate, the
expected number of times to use it, so that the expected tokens of every domain
match its target share of the corpus. Rates stay as near to one as the targets
allow: with everything in shares of the corpus, they minimise

    sum_k (tokens of domain k - target k)^2 / (2 * tokens of domain k now)
    + STAY / 2 * sum_i tokens_i * (rate_i - 1)^2

by projected gradient steps. A step moves a document's rate by its chances times
what each domain is off its target. So all steps together are one pull for each
domain, and a rate is one minus the chances times the pulls, projected to zero if
negative. Steps therefore run on the token totals of documents with nearly equal
chances, at most about ``MOST_CELLS`` of them however large the corpus is, until
the pulls settle. If a target is still missed by more than ``TOLERANCE``, because
no mix of these documents meets it, a warning names the shares reached.

Every text is scored once; token counts and chances are stored, and rates are
computed from them.

Defined results: a text that is null or has no words has no tokens and does not
influence the others; labels that are null or name no document are ignored;
without labels all domains are equally likely; repeated rows get equal rates;
an empty table gives an empty result; other columns pass through, but one named
like a result column is replaced.
"""

from __future__ import annotations

import logging
from math import comb

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm import text_features
from treeline.llm.wordexpr import bind, words
from treeline.session import checkpoint_root, scratch_path

STEP_SIZE = 0.9
STAY = 1e-5
MOST_STEPS = 20_000
TOLERANCE = 0.02
# Documents whose chances agree when multiplied by a number and rounded share their
# token total. The number is this one, or less if there are very many domains.
FINEST_GRAIN = 50
MOST_CELLS = 100_000
# Domains of the ``labels`` table and the share of tokens that each should have.
TARGETS = {"plain": 0.97, "junk": 0.01, "toxic": 0.02}


def fit_domains(labels: np.ndarray, columns: np.ndarray, bounds: np.ndarray, domains: int) -> tuple[np.ndarray, np.ndarray]:
    """Softmax weights (features x domains) and biases."""
    used, columns, owner = text_features.frequent(columns, bounds)
    size, n = len(used), max(len(labels), 1)
    truth = np.eye(domains)[labels]

    def gradient(x: np.ndarray) -> np.ndarray:
        table = x.reshape(size + 1, domains)
        score = np.stack([np.bincount(owner, w[columns], len(labels)) for w in table[:-1].T], axis=1) + table[-1]
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - truth) / n
        parts = [np.append(np.bincount(columns, e[owner], size), e.sum()) for e in error.T]
        return np.stack(parts, axis=1).ravel()

    penalty = np.full((size + 1, domains), text_features.PENALTY / np.sqrt(n))
    penalty[-1] = 0
    table = text_features.descend(gradient, np.zeros((size + 1) * domains), penalty.ravel(), steps=120).reshape(-1, domains)
    weights = np.zeros((text_features.DIMENSIONS, domains))
    weights[used] = table[:-1]
    return weights, table[-1]


def find_pulls(tokens: np.ndarray, chances: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """The pull of each domain for groups of documents with a token total and chances, one row each."""
    tokens = tokens / max(tokens.sum(), 1)
    start = np.maximum(tokens @ chances, 1e-6)
    pulls, now = np.zeros(len(goal)), tokens @ chances
    for _ in range(MOST_STEPS):
        change = STEP_SIZE * ((now - goal) / start - STAY * pulls)
        pulls += change
        now = (tokens * np.maximum(1 - chances @ pulls, 0)) @ chances
        if np.abs(change).max() < 1e-8:
            break
    if (np.abs(now - goal) > TOLERANCE * goal).any():
        logging.getLogger(__name__).warning("targets %s not met; shares reached: %s", goal.round(5).tolist(), now.round(5).tolist())
    return pulls


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float], keep: list[str] | None = None) -> DataFrame:
    """``docs`` plus ``n_tokens``, ``chances`` (per domain, in the order of ``targets``) and ``rate``.

    ``labels`` has ``doc_id`` and ``domain``, one of the names in ``targets``.
    ``keep`` names the columns of ``docs`` to pass through; all if it is not given.
    """
    names, goal = list(targets), np.array(list(targets.values())) / sum(targets.values())
    number = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("domain")) - 1
    checkpoint_root(docs.sparkSession)
    known = labels.select("doc_id", number.alias("label")).where(F.col("label") >= 0)
    weights, biases = fit_domains(*text_features.labelled_sample(docs, known), len(names))

    results = ("n_tokens", "chances", "rate")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in results]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), "text", F.size(words(F.col("text"))).cast("long").alias("n_tokens"))
    scored = text_features.scored(rows, weights, ["row", "n_tokens"])
    logits = F.zip_with("scores", F.array(*[F.lit(float(b)) for b in biases]), lambda s, b: s + b)
    powers = bind(logits, lambda z: F.transform(z, lambda v: F.exp(v - F.array_max(z))))
    chances = bind(powers, lambda p: F.transform(p, lambda v: v / F.aggregate(p, F.lit(0.0), lambda a, x: a + x)))
    path = scratch_path(docs.sparkSession, "mixing")
    scored.select("row", "n_tokens", chances.alias("chances")).write.parquet(path)
    members = docs.sparkSession.read.parquet(path)

    grain = next((g for g in range(FINEST_GRAIN, 1, -1) if comb(g + len(names) - 1, g) <= MOST_CELLS), 1)
    totals = members.groupBy(F.transform("chances", lambda c: F.round(c * grain)).alias("cell")).agg(
        F.sum("n_tokens").alias("tokens"), *[F.sum(F.get("chances", F.lit(k)) * F.col("n_tokens")).alias(f"of_{k}") for k in range(len(names))]) \
        .where(F.col("tokens") > 0).drop("cell").toPandas().to_numpy(np.float64).reshape(-1, len(names) + 1)
    pulls = find_pulls(totals[:, 0], totals[:, 1:] / totals[:, :1], goal)
    moved = F.aggregate(F.zip_with("chances", F.array(*[F.lit(float(p)) for p in pulls]), lambda c, p: c * p), F.lit(0.0), lambda a, x: a + x)
    return members.select(*[F.col("row")[c].alias(c) for c in kept], "n_tokens", "chances", F.greatest(1 - moved, F.lit(0.0)).alias("rate"))


def label_domains(labels: DataFrame) -> DataFrame:
    """Domains of rated documents: toxic ones, other bad ones, and plain text."""
    domain = F.when(F.col("toxic") > 0, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") > 0, "plain")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates for every document of a table folder, with the domains of its ``labels`` table."""
    base = base_dir.rstrip("/")
    mixed = mix_to_targets(spark.read.parquet(f"{base}/documents.parquet"),
                           label_domains(spark.read.parquet(f"{base}/labels.parquet")), TARGETS, keep=["doc_id", "source"])
    return mixed.select("doc_id", "source", "n_tokens", "chances", "rate")

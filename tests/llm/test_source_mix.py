"""Rates that meet target weights, on made-up chances."""

from __future__ import annotations

import numpy as np
import pytest

from treeline.llm.source_mix import find_pulls


@pytest.mark.parametrize("goal", [[0.6, 0.3, 0.1], [0.97, 0.01, 0.02], [0.2, 0.5, 0.3]])
def test_targets_are_met_with_the_least_change(goal):
    rng = np.random.default_rng(4)
    tokens, chances = rng.integers(1, 1000, 500).astype(float), rng.dirichlet([0.1, 0.1, 0.1], 500)
    pulls = find_pulls(tokens, chances, np.array(goal))
    rates = np.maximum(1 - chances @ pulls, 0)
    reached = (tokens * rates) @ chances / tokens.sum()
    assert reached == pytest.approx(goal, rel=0.02)
    # Any other way to meet the same totals changes the rates more.
    active = rates > 0
    other = rng.normal(size=active.sum())
    basis = chances[active]
    other -= basis @ np.linalg.lstsq(basis.T * tokens[active] @ basis, basis.T @ (tokens[active] * other), rcond=None)[0]
    assert (tokens[active] * (rates[active] - 1 + 1e-3 * other) ** 2).sum() > (tokens[active] * (rates[active] - 1) ** 2).sum()


def test_a_target_out_of_reach_is_reported(caplog):
    pulls = find_pulls(np.array([10.0, 10.0]), np.array([[0.5, 0.5], [0.6, 0.4]]), np.array([0.1, 0.9]))
    assert np.isfinite(pulls).all() and "not met" in caplog.text
    assert np.isfinite(find_pulls(np.zeros(0), np.zeros((0, 2)), np.array([0.5, 0.5]))).all()

"""Raking settles, and says which targets the corpus cannot fill; cells made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tagspark.llm import mixing


def raked(spark, tokens, shares, budget):
    """The cells' fitted sizes next to many sweeps of plain numpy."""
    rows = [(f"s{i}", f"l{j}", f"t{k}", int(tokens[i, j, k])) for i, j, k in itertools.product(*map(range, tokens.shape)) if tokens[i, j, k]]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    targets = {
        margin: spark.createDataFrame([(f"{margin[0]}{i}", float(v)) for i, v in enumerate(own)], f"{margin} string, share double")
        for margin, own in zip(mixing.MARGINS, shares, strict=True)
    }
    total, fitted = budget * tokens.sum(), budget * tokens.astype(float)
    for _ in range(3000):
        for axis, own in enumerate(shares):
            others = tuple(a for a in range(3) if a != axis)
            factor = np.array(own) * total / fitted.sum(axis=others)
            fitted = np.minimum(tokens, fitted * np.expand_dims(factor, others))
    found = mixing.rake(cells, targets, budget)
    return found, targets, fitted


def test_targets_that_can_be_met_are_met(spark):
    tokens = np.random.default_rng(4).integers(500, 2000, (3, 2, 2))
    found, targets, fitted = raked(spark, tokens, [(0.5, 0.3, 0.2), (0.7, 0.3), (0.4, 0.6)], 0.3)
    own = {(r.source, r.lang, r.topic): r.fitted for r in found.collect()}
    assert all(v == pytest.approx(fitted[int(s[1]), int(w[1]), int(t[1])], rel=0.01) for (s, w, t), v in own.items())
    assert all(abs(r.reached - r.target) < 0.002 for r in mixing.reached_shares(found, targets, 0.3).collect())


def test_a_source_that_runs_dry_is_reported(spark):
    tokens = np.array([[[10, 10], [10, 10]], [[1000, 1000], [1000, 1000]]])
    found, targets, _ = raked(spark, tokens, [(0.5, 0.5), (0.5, 0.5), (0.5, 0.5)], 0.5)
    reached = {(r.margin, r.value): r.reached for r in mixing.reached_shares(found, targets, 0.5).collect()}
    assert reached["source", "s0"] == pytest.approx(40 / 2020) and all(r.fitted <= r.tokens for r in found.collect())

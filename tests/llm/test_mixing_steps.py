"""Gradient steps against a plain least-squares solver, and mixtures without domains."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from amicus.llm import mixing


def nearest_totals(tokens, shares, target, top):
    """Domain tokens of the best rates, by many small plain steps."""
    held = shares * tokens[:, None]
    scale = np.linalg.inv(held.T @ shares)
    rate = np.ones(len(tokens))
    for _ in range(20_000):
        rate = np.clip(rate - shares @ (scale @ (rate @ held - target)), 0, top)
    return rate @ held, scale


@pytest.mark.parametrize("top", [np.inf, 1.0])
@pytest.mark.parametrize("wanted", [(0.2, 0.3, 0.5), (0.05, 0.95, 0.0), (0.9, 0.1, 0.0)])
def test_totals_are_as_near_as_they_can_be(spark, top, wanted):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 900, 300).astype(float)
    shares = rng.dirichlet([0.4, 0.8, 0.3], 300)
    target = np.array(wanted) * tokens.sum() * (1 if top > 1 else 0.4)
    rows = spark.createDataFrame([(float(t), s.tolist()) for t, s in zip(tokens, shares, strict=True)], "tokens double, shares array<double>")
    steps = mixing._gradient_steps(rows, target, top, 1e-4)
    best, scale = nearest_totals(tokens, shares, target, top)
    rate = mixing._stepped(shares, steps, top)
    found = rate @ (shares * tokens[:, None])
    assert rate.min() >= 0 and rate.max() <= top
    distance = [np.sqrt((x - target) @ scale @ (x - target) / tokens.sum()) for x in (found, best)]
    assert distance[0] <= distance[1] + 0.01
    assert len(steps) < 50


def test_without_domains_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "toxic"), (2, "\na b\n", None), (3, None, None)], "doc_id bigint, text string, domain string")
    for model in (None, mixing.fit_domain_model(docs)):
        mixed = mixing.mix_to_weights(docs, model, {"good": 1.0, "toxic": 0.0})
        assert [tuple(r) for r in mixed.select("row.doc_id", "tokens", "rate", "copies").orderBy("doc_id").collect()] == [
            (1, 2.0, 1.0, 1), (2, 2.0, 1.0, 1), (3, 0.0, 1.0, 1)
        ]
    assert mixing.mix_to_weights(docs.where(F.lit(False)), None, {"good": 1.0}).isEmpty()

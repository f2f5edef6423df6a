"""Approximate queries stay within their stated error against exact computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from amicus.plans import graph, inputs, ratings
from tests.conftest import folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_reviewers_within_five_percent(spark, scale):
    path = folder(scale)
    est = ratings.approx_distinct_reviewers(spark, path)
    exact = inputs.reviews(spark, path).groupBy("business_id").agg(F.countDistinct("user_id").alias("x"))
    joined = est.join(exact, "business_id", "full")
    assert joined.where(F.col("x").isNull() | F.col("reviewers_estimate").isNull()).count() == 0
    worst = joined.agg(F.max(F.abs(F.col("reviewers_estimate") - F.col("x")) / F.col("x"))).first()[0]
    assert worst <= 0.05


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_triangle_estimate_within_five_percent(spark, scale):
    path = folder(scale)
    exact = graph.triangle_count(spark, path).first()[0]
    est = graph.approx_triangle_count(spark, path).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    if exact == 0:
        assert est == 0


def test_triangle_estimate_with_a_small_sample(spark):
    from amicus.operators.triangles import approx_triangle_count

    path = folder("sf0.01")
    edges = inputs.Graph.read(spark, path).edges
    exact = graph.triangle_count(spark, path).first()[0]
    est = approx_triangle_count(edges, friends_checked=8).first()[0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_degree_quantiles_rank_within_one_percent(spark, scale):
    path = folder(scale)
    degrees = sorted(r.degree for r in graph.user_degrees(spark, path).collect())
    n = len(degrees)
    for row in graph.approx_degree_quantiles(spark, path).collect():
        ranks = [i + 1 for i, d in enumerate(degrees) if d == row.degree]
        assert ranks and min(abs(r - row.q * n) for r in ranks) <= 0.01 * n

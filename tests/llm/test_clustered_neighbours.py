"""Recall of the permutation index on vectors that lie unevenly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from amicus.llm.permutation_index import nearest_neighbours


def made_up_vectors(kind, rng):
    if kind == "one cluster and a few others":
        return np.concatenate([rng.normal(0, 0.1, (3600, 24)) + rng.normal(0, 1, 24), rng.normal(0, 1, (400, 24))])
    if kind == "many clusters":
        return np.repeat(rng.normal(0, 1, (40, 24)), 100, 0) + rng.normal(0, 0.3, (4000, 24))
    return rng.normal(0, 1, (4000, 24)) * rng.lognormal(0, 1, (4000, 1))


@pytest.mark.parametrize("kind", ["one cluster and a few others", "many clusters", "uneven lengths"])
def test_nine_in_ten_neighbours_are_found(spark, kind):
    vectors = made_up_vectors(kind, np.random.default_rng(6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, one in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(one.vec_id))
    print(kind, hits / (20 * 200))
    assert hits >= 0.9 * 20 * 200

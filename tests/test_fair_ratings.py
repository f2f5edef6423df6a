"""Adjusted ratings solve their equations, checked against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest

from amicus.operators.fair_ratings import reviewer_adjusted_ratings
from amicus.operators.rating_cells import RatingCells
from amicus.plans import inputs
from amicus.session import RoundTables
from tests.conftest import folder


def _solved(rows, prior=5.0):
    """Both sets of equations as one dense system."""
    users, businesses = sorted({u for u, _, _ in rows}), sorted({b for _, b, _ in rows})
    at = {("u", u): i for i, u in enumerate(users)} | {("b", b): len(users) + i for i, b in enumerate(businesses)}
    mean = sum(s for _, _, s in rows) / len(rows)
    system, right = np.eye(len(at)) * prior, np.zeros(len(at))
    for u, b, s in rows:
        i, j = at["u", u], at["b", b]
        for x, y in ((i, j), (j, i)):
            system[x, x] += 1
            system[x, y] += 1
            right[x] += s - mean
    values = np.linalg.solve(system, right)
    return {b: mean + values[at["b", b]] for b in businesses}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_the_dense_solution(spark, scale):
    reviews = inputs.reviews(spark, folder(scale)).select("user_id", "business_id", "stars")
    rows = [tuple(r) for r in reviews.collect()]
    want = _solved(rows)
    got = reviewer_adjusted_ratings(reviews).collect()
    assert {r.business_id for r in got} == set(want) and len(got) == len(want)
    assert sum(r.n_reviews for r in got) == len(rows)
    assert max(abs(r.adjusted_stars - want[r.business_id]) for r in got) < 1e-4


def test_no_reviews(spark):
    assert reviewer_adjusted_ratings(spark.createDataFrame([], "user_id string, business_id string, stars double")).count() == 0


def test_rating_cells_stay_in_place_when_joined_by_either_end(spark):
    rows = [("u1", "b1", 5.0), ("u1", "b1", 3.0), ("u2", "b1", 4.0), ("u2", "b2", 1.0)]
    reviews = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    with RoundTables(spark, "test") as rounds:
        cells = RatingCells.of(reviews, rounds)
        named = cells.by_user.join(cells.users, "user_no").join(cells.businesses, "business_no")
        got = sorted(tuple(r) for r in named.select("user_id", "business_id", "n", "stars").collect())
        assert got == [("u1", "b1", 2, 8.0), ("u2", "b1", 1, 4.0), ("u2", "b2", 1, 1.0)]
        for table, end in ((cells.by_user, "user_no"), (cells.by_business, "business_no")):
            assert "Exchange" not in table.groupBy(end).count()._jdf.queryExecution().executedPlan().toString()


def test_users_are_numbered_where_their_ratings_lie(spark):
    reviews = spark.createDataFrame([("u1", "b1", 5.0), ("u2", "b1", 4.0)], "user_id string, business_id string, stars double")
    with RoundTables(spark, "test") as rounds:
        users = RatingCells.of(reviews, rounds).users
        assert "Exchange" not in users.groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString()

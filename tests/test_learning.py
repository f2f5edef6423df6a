"""Learned models, each against a plain baseline on held-out rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import islice

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from amicus.operators import learning as lr
from amicus.plans import changes, inputs, learning, ratings
from amicus.session import materialize
from tests.conftest import folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_model_beats_baseline(spark, scale):
    path = folder(scale)
    report = learning.rating_model_report(spark, path).first()
    assert report["ratio"] <= 0.98
    reviews = inputs.reviews(spark, path)
    predictions = learning.rating_prediction_model(spark, path)
    # One prediction per held-out row, repeats kept, and training rows never scored.
    assert predictions.count() == lr.held_out(reviews).count()
    assert predictions.where("review_id NOT RLIKE '[0-9]$'").count() == 0


def test_held_out_rows_never_train(spark):
    path = folder("sf0.01")
    reviews = inputs.reviews(spark, path)
    assert lr.training(reviews).where("review_id RLIKE '[0-9]$'").count() == 0
    assert lr.training(reviews).count() + lr.held_out(reviews).count() == reviews.count()


def test_link_model_beats_ranking_by_mutual_friends(spark):
    path = folder("sf0.01")
    cg = changes.ChangedGraph(spark, path)
    examples = materialize(
        lr.link_examples(cg.before.users, cg.before.pairs, cg.before.edges, cg.changes), "examples"
    )
    assert examples.join(cg.before.pairs, ["user_a", "user_b"], "left_semi").isEmpty()
    assert examples.groupBy("user_a", "user_b").count().where("count > 1").isEmpty()
    _, auc = lr.fit_link_model(examples)
    held_out = examples.where(lr.is_held_out_pair()).withColumn("score", F.col("n_mutual").cast("double"))
    by_mutual = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(held_out)
    assert auc > by_mutual + 0.01


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommended_businesses(spark, scale):
    """Ten new businesses for every reviewer, which others rate clearly above the most popular ones."""
    path = folder(scale)
    reviews = inputs.reviews(spark, path)
    seen = defaultdict(set)
    for r in lr.training(reviews).select("user_id", "business_id").distinct().collect():
        seen[r.user_id].add(r.business_id)
    stars = defaultdict(list)
    for r in lr.held_out(reviews).collect():
        stars[r.business_id].append(r.stars)
    means = {b: sum(x) / len(x) for b, x in stars.items()}
    listed = [r.business_id for r in ratings.dedupe_businesses(spark, path).collect()]
    counts = {r.business_id: r["count"] for r in lr.training(reviews).groupBy("business_id").count().collect()}
    popular = sorted(listed, key=lambda b: (-counts.get(b, 0), b))

    got = defaultdict(dict)
    for r in learning.business_recommendations(spark, path).collect():
        assert r.rank not in got[r.user_id]
        got[r.user_id][r.rank] = r.business_id
    assert got.keys() == seen.keys()
    chosen, baseline = [], []
    for user, ranked in got.items():
        assert sorted(ranked) == list(range(1, len(ranked) + 1))
        assert len(ranked) == min(10, len(set(listed) - seen[user]))
        assert len(set(ranked.values())) == len(ranked)
        assert not seen[user] & set(ranked.values())
        chosen += ranked.values()
        baseline += list(islice((b for b in popular if b not in seen[user]), 10))
    rated = [means[b] for b in chosen if b in means]
    usual = [means[b] for b in baseline if b in means]
    assert len(rated) * 3 >= len(chosen)
    assert sum(rated) / len(rated) >= sum(usual) / len(usual) + 0.1

"""Learning queries: rating prediction, recommended businesses and friendship link prediction."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.operators import learning as lr
from amicus.operators.ranking import best_unseen
from amicus.plans import inputs
from amicus.plans.changes import ChangedGraph
from amicus.plans.ratings import dedupe_businesses
from amicus.session import materialize, scratch_path


def rating_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the bias model on training reviews and predict every held-out review (repeats kept)."""
    reviews = inputs.reviews(spark, folder)
    model = lr.fit_bias_model(lr.training(reviews))
    return model.predict(lr.held_out(reviews)).select(
        "review_id", "user_id", "business_id", "stars", "prediction"
    )


def rating_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of the bias model beside the business-mean baseline."""
    reviews = inputs.reviews(spark, folder)
    train = lr.training(reviews)
    predictions = lr.fit_bias_model(train).predict(lr.held_out(reviews))
    return lr.rmse_report(predictions, train)


def business_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten businesses for every reviewer: the best by the rating model that they have not reviewed.

    The model and the reviewers' histories come from the training reviews alone, so that the
    held-out ones can judge the result.
    """
    reviews = lr.training(inputs.reviews(spark, folder)).select("user_id", "business_id", "stars")
    train = materialize(reviews, "training-reviews")
    listed = dedupe_businesses(spark, folder).select("business_id")
    offsets = lr.fit_bias_model(train).business_bias
    scored = listed.join(offsets, "business_id", "left").select(
        "business_id", F.coalesce("b_business", F.lit(0.0)).alias("score")
    )
    return best_unseen(train.select("user_id", "business_id"), scored, "user_id", "business_id", k=10)


def friendship_link_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that two users who are not friends become friends, and whether they did.

    Covers the strangers whom the change feed names and about as many random ones as there are
    users. The model is fitted on 80% of the pairs and saved under the shared folder; rows carry
    the held-out flag so the other 20% can judge it.
    """
    cg = ChangedGraph(spark, folder)
    users = materialize(cg.before.users, "link-users")
    examples = materialize(
        lr.link_examples(users, cg.before.pairs, cg.before.edges, cg.changes), "link-examples"
    )
    model, _ = lr.fit_link_model(examples)
    model.write().overwrite().save(scratch_path(spark, "link-model"))
    return model.transform(examples).select(
        "user_a",
        "user_b",
        F.col("label").cast("bigint").alias("became_friends"),
        vector_to_array("probability")[1].alias("probability"),
        lr.is_held_out_pair().alias("held_out"),
    )

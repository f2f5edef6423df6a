"""Business ratings corrected for harsh and generous reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.operators.rating_cells import RatingCells
from amicus.session import RoundTables, materialize


def reviewer_adjusted_ratings(reviews: DataFrame, prior: float = 5.0, tolerance: float = 1e-5) -> DataFrame:
    """(business_id, adjusted_stars, n_reviews): mean stars plus the merit of each business.

    A user's leaning is the sum of stars - mean - merit over the user's reviews, divided by their
    number plus ``prior``; a business's merit is the same with leanings. Putting the leanings into
    the second equation leaves one symmetric system A q = b in the merits, with a row for each
    business. Conjugate gradients solve it: a round sums over the distinct (user, business) pairs
    twice, and the driver sees a few totals. A is at least ``prior`` in every direction, so
    a remainder of norm ``prior * tolerance`` bounds the error of every merit by ``tolerance``.
    """
    business = F.col("business_no")
    with RoundTables(reviews.sparkSession, "fair-ratings") as rounds:
        cells = RatingCells.of(reviews, rounds)
        mean = cells.by_user.agg(F.sum("stars") / F.sum("n")).first()[0]
        weights = rounds.cut(cells.by_user.groupBy("user_no").agg((F.sum("n") + prior).alias("weight")))

        def spread(values: DataFrame) -> DataFrame:
            """Sum ``value`` of (user, business) rows per user, divide by the weight, and sum that per business."""
            per_user = values.groupBy("user_no").agg(F.sum("value").alias("total")).join(weights, "user_no")
            lean = per_user.select("user_no", (F.col("total") / F.col("weight")).alias("lean"))
            back = cells.by_user.join(lean, "user_no")
            return back.groupBy("business_no").agg(F.sum(F.col("n") * F.col("lean")).alias("spread"))

        above = F.col("stars") - F.col("n") * F.lit(mean)
        own = cells.by_business.groupBy("business_no").agg(F.sum("n").alias("n_reviews"), F.sum(above).alias("above"))
        state = rounds.cut(
            own.join(spread(cells.by_user.withColumn("value", above)), "business_no").select(
                business,
                "n_reviews",
                F.lit(0.0).alias("merit"),
                (F.col("above") - F.col("spread")).alias("rest"),
                ((F.col("above") - F.col("spread")) / (F.col("n_reviews") + prior)).alias("step"),
            )
        )
        scaled = F.col("rest") * F.col("rest") / (F.col("n_reviews") + prior)
        totals = [F.sum(F.col("rest") * F.col("rest")), F.sum(scaled)]
        norm, size = state.agg(*totals).first()
        while norm is not None and norm > (prior * tolerance) ** 2:
            values = cells.by_business.join(state.select(business, "step"), "business_no").withColumn("value", F.col("n") * F.col("step"))
            turned = (F.col("n_reviews") + prior) * F.col("step") - F.col("spread")
            state = rounds.cut(state.join(spread(values), "business_no").withColumn("turned", turned).drop("spread"))
            length = size / state.agg(F.sum(F.col("step") * F.col("turned"))).first()[0]
            state = state.withColumn("merit", F.col("merit") + length * F.col("step")).withColumn(
                "rest", F.col("rest") - length * F.col("turned")
            )
            norm, new_size = state.agg(*totals).first()
            step = F.col("rest") / (F.col("n_reviews") + prior) + (new_size / size) * F.col("step")
            state, size = state.withColumn("step", step).drop("turned"), new_size
        named = state.join(cells.businesses, "business_no")
        return materialize(named.select("business_id", (F.lit(mean) + F.col("merit")).alias("adjusted_stars"), "n_reviews"), "fair-ratings")

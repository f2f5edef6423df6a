"""Review and business queries over a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from amicus.operators import fair_ratings, search
from amicus.operators import ratings as r
from amicus.operators import reviews as rv
from amicus.operators.dense_groups import dense_groups, praise_pairs
from amicus.plans import inputs
from amicus.sources import BUSINESS_LINES, REVIEW_LINES

LOCALITY = "palo alto"


def _both(spark, folder):
    return inputs.reviews(spark, folder), inputs.businesses(spark, folder)


def business_star_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every review narrowed to business id and stars."""
    return r.business_star_pairs(inputs.reviews(spark, folder))


def business_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stars and review count per business id."""
    return r.business_avg_rating(inputs.reviews(spark, folder))


def user_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stars and review count per user id."""
    return r.user_avg_rating(inputs.reviews(spark, folder))


def dedupe_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """One record per business id."""
    return r.dedupe_businesses(inputs.businesses(spark, folder))


def conflicting_business_records(spark: SparkSession, folder: str) -> DataFrame:
    """Business ids with conflicting records."""
    return r.conflicting_business_records(inputs.businesses(spark, folder))


def business_ratings_with_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every business id with details and mean (0.0 unreviewed, null details unrecorded)."""
    return r.business_ratings_with_details(*_both(spark, folder))


def top_rated_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """The ten recorded businesses with the best mean, in rank order."""
    return r.top_rated_businesses(*_both(spark, folder))


def top_rated_businesses_min_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best means among businesses with at least twenty reviews."""
    return r.top_rated_businesses_min_reviews(*_both(spark, folder))


def top_rated_businesses_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """The original third job's output: representatives each showing the highest mean."""
    return r.top_rated_businesses_as_coded(*_both(spark, folder))


def best_value_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses that no other beats in both mean rating and number of reviews."""
    return r.best_value_businesses(*_both(spark, folder))


# What the search report looks for.
SEARCHES = ("Palo Alto coffee", "vegan bakeries, Madison", "crêperies Montréal")


def business_search(spark: SparkSession, folder: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """The ten businesses whose address and categories fit each search best."""
    return search.search_records(dedupe_businesses(spark, folder), "business_id", ["address", "categories"], searches)


def one_per_rating(spark: SparkSession, folder: str) -> DataFrame:
    """One recorded business per distinct mean."""
    return r.one_per_rating(*_both(spark, folder))


def list_rating_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten representatives of distinct means by business id."""
    return r.list_rating_representatives(*_both(spark, folder))


def unreviewed_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded businesses without any review under exactly their id."""
    return r.unreviewed_businesses(*_both(spark, folder))


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of ids without a record, set aside in a table."""
    return inputs.kept(r.orphan_reviews(*_both(spark, folder)), "orphan-reviews", folder, REVIEW_LINES, BUSINESS_LINES)


def businesses_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Business records mentioning the locality."""
    return r.businesses_matching(inputs.businesses(spark, folder), LOCALITY)


def locality_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of the locality's businesses, ids compared ignoring case."""
    return r.locality_reviews(*_both(spark, folder), LOCALITY)


def locality_business_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of every locality business."""
    return r.locality_business_ratings(*_both(spark, folder), LOCALITY)


def user_ratings_in_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's mean over the locality's businesses."""
    return r.user_ratings_in_locality(*_both(spark, folder), LOCALITY)


def reviewer_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Business ratings corrected for harsh and generous reviewers, few reviews drawn to the mean."""
    return fair_ratings.reviewer_adjusted_ratings(inputs.reviews(spark, folder))


def duplicate_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Review lines stored more than once."""
    return rv.duplicate_review_lines(inputs.review_lines(spark, folder))


def repeat_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Users reviewing one business under several review ids."""
    return rv.repeat_reviews(inputs.reviews(spark, folder))


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most reviews."""
    return rv.top_reviewers(inputs.reviews(spark, folder))


def business_star_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per business and star value."""
    return rv.business_star_histogram(inputs.reviews(spark, folder))


def category_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and counts per business category."""
    return rv.category_ratings(*_both(spark, folder))


def city_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and counts per city."""
    return rv.city_ratings(*_both(spark, folder))


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per business."""
    return rv.approx_distinct_reviewers(inputs.reviews(spark, folder))


def co_reviewed_business_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten business pairs reviewed by the most common users."""
    from pyspark.sql import functions as F

    from amicus.operators import wedges

    membership = (
        inputs.reviews(spark, folder)
        .select(F.col("business_id").alias("node"), F.col("user_id").alias("w"))
        .distinct()
    )
    top = wedges.top_common_pairs(membership, 10)
    return top.select(
        F.col("a").alias("business_a"), F.col("b").alias("business_b"), F.col("n").alias("n_users")
    )


def suspicious_reviewer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Users who give the same businesses top ratings, unusually densely, as paid reviewers do."""
    return dense_groups(praise_pairs(inputs.reviews(spark, folder)))

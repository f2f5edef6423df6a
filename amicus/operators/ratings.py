"""Business ratings: means, deduplicated records, the rating/record join and top lists.

Ids match exactly (case and spaces included) everywhere except the locality operators, which
compare lower-cased business ids as the locality job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amicus.operators.ranking import top_k
from amicus.session import materialize

DETAIL_COLUMNS = ["business_id", "address", "categories", "avg_stars"]


def project_ratings(reviews: DataFrame, key: str = "business_id") -> DataFrame:
    """Reviews narrowed to (key, stars), every review line kept; key is business_id or user_id."""
    if key not in ("business_id", "user_id"):
        raise ValueError("key must be business_id or user_id")
    return reviews.select(key, "stars")


def business_star_pairs(reviews: DataFrame) -> DataFrame:
    """Reviews narrowed to (business_id, stars), every review line kept."""
    return project_ratings(reviews, "business_id")


def business_avg_rating(reviews: DataFrame) -> DataFrame:
    """Plain mean of stars and review count per business id (partial aggregation map-side)."""
    return reviews.groupBy("business_id").agg(
        F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("n_reviews")
    )


def user_avg_rating(reviews: DataFrame) -> DataFrame:
    """Plain mean of stars and review count per user id."""
    return reviews.groupBy("user_id").agg(
        F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("n_reviews")
    )


def dedupe_businesses(businesses: DataFrame) -> DataFrame:
    """One record per business id: the greatest address, then the greatest categories."""
    best = businesses.groupBy("business_id").agg(
        F.max(F.struct("address", "categories")).alias("r")
    )
    return best.select("business_id", F.col("r.address").alias("address"), F.col("r.categories").alias("categories"))


def conflicting_business_records(businesses: DataFrame) -> DataFrame:
    """Ids with at least two distinct (address, categories) records."""
    per_record = businesses.groupBy("business_id", "address", "categories").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_record.groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("n").alias("n_lines"))
        .where(F.col("n_records") >= 2)
        .select("business_id", F.col("n_records").cast("bigint"), F.col("n_lines").cast("bigint"))
    )


def business_ratings_with_details(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every reviewed or recorded id: record details (null without a record) and mean (0.0 unreviewed)."""
    return (
        business_avg_rating(reviews)
        .join(dedupe_businesses(businesses), "business_id", "full")
        .select(
            "business_id",
            "address",
            "categories",
            F.coalesce("avg_stars", F.lit(0.0)).alias("avg_stars"),
        )
    )


def rated_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Recorded businesses with their mean, 0.0 when unreviewed; reviews of unknown ids dropped."""
    return (
        dedupe_businesses(businesses)
        .join(business_avg_rating(reviews), "business_id", "left")
        .select(
            "business_id",
            "address",
            "categories",
            F.coalesce("avg_stars", F.lit(0.0)).alias("avg_stars"),
            F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        )
    )


def top_rated_businesses(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k recorded businesses with the highest mean, ties by smaller id, in that order."""
    return (
        top_k(rated_businesses(reviews, businesses), "avg_stars", k, ["business_id"])
        .select(*DETAIL_COLUMNS)
    )


def top_rated_businesses_min_reviews(
    reviews: DataFrame, businesses: DataFrame, min_reviews: int = 20, k: int = 10
) -> DataFrame:
    """The k best means among recorded businesses with at least ``min_reviews`` reviews."""
    return (
        business_avg_rating(reviews)
        .where(F.col("n_reviews") >= min_reviews)
        .join(dedupe_businesses(businesses), "business_id")
        .orderBy(F.desc("avg_stars"), "business_id")
        .limit(k)
        .select(*DETAIL_COLUMNS, "n_reviews")
    )


def one_per_rating(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """One recorded business per distinct mean: the greatest business id holding it."""
    best = rated_businesses(reviews, businesses).groupBy("avg_stars").agg(
        F.max(F.struct("business_id", "address", "categories")).alias("r")
    )
    return best.select("r.business_id", "r.address", "r.categories", "avg_stars")


def list_rating_representatives(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k representatives of distinct means with the smallest business ids, ascending."""
    return one_per_rating(reviews, businesses).orderBy("business_id").limit(k)


def top_rated_businesses_as_coded(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """What the original third job prints: the representatives, each showing the highest mean."""
    rated = rated_businesses(reviews, businesses)
    highest = rated.select(F.max("avg_stars")).scalar()
    return list_rating_representatives(reviews, businesses, k).select(
        "business_id", "address", "categories", highest.alias("avg_stars")
    )


def unreviewed_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Recorded businesses that no review names exactly."""
    return dedupe_businesses(businesses).join(
        reviews.select("business_id").distinct(), "business_id", "left_anti"
    )


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews of ids without a record, flagged when a record matches ignoring case."""
    spellings = businesses.groupBy(F.lower("business_id").alias("_key")).agg(
        F.collect_set("business_id").alias("_ids"), F.lit(True).alias("case_only")
    )
    return (
        reviews.withColumn("_key", F.lower("business_id"))
        .join(spellings, "_key", "left")
        .where(~F.coalesce(F.array_contains("_ids", F.col("business_id")), F.lit(False)))
        .select(
            "review_id",
            "user_id",
            "business_id",
            "stars",
            F.coalesce("case_only", F.lit(False)).alias("case_only"),
        )
    )


def businesses_matching(businesses: DataFrame, text: str = "palo alto") -> DataFrame:
    """Records whose id, address and categories joined with '::' contain ``text``, ignoring case."""
    record = F.lower(F.concat_ws("::", "business_id", "address", "categories"))
    return businesses.where(record.contains(text.lower()))


def locality_keys(businesses: DataFrame, text: str = "palo alto") -> DataFrame:
    """Lower-cased ids of the matching businesses, each once."""
    return (
        businesses_matching(businesses, text)
        .select(F.lower("business_id").alias("business_key"))
        .distinct()
    )


def locality_reviews(reviews: DataFrame, businesses: DataFrame, text: str = "palo alto") -> DataFrame:
    """Reviews whose lower-cased business id belongs to a matching business.

    A semi join: several matching lines for one id never multiply a review. The key set is small
    next to the reviews; adaptive execution broadcasts it when its measured size allows.
    """
    keyed = reviews.withColumn("business_key", F.lower("business_id"))
    return keyed.join(locality_keys(businesses, text), "business_key", "left_semi").select(
        "review_id", "user_id", "business_id", "stars"
    )


def locality_business_ratings(
    reviews: DataFrame, businesses: DataFrame, text: str = "palo alto"
) -> DataFrame:
    """Per lower-cased matching business id: number and mean of its locality reviews."""
    per_key = reviews.groupBy(F.lower("business_id").alias("business_key")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars")
    )
    return locality_keys(businesses, text).join(per_key, "business_key", "left").select(
        "business_key",
        F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        "avg_stars",
    )


def user_ratings_in_locality(
    reviews: DataFrame, businesses: DataFrame, text: str = "palo alto"
) -> DataFrame:
    """Each user's mean stars over the locality's businesses; users without such reviews absent."""
    return (
        locality_reviews(reviews, businesses, text)
        .groupBy("user_id")
        .agg(F.avg("stars").alias("avg_stars"))
    )


def best_value_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Recorded businesses that no other beats in both mean rating and number of reviews.

    One business beats another if it is at least as good in both and better in one. Per number of
    reviews only the best mean can stand, and it does if no business with more reviews reaches it.
    There are far fewer such numbers than businesses: n of them take n * n / 2 reviews at least.
    """
    rated = materialize(dedupe_businesses(businesses).join(business_avg_rating(reviews), "business_id"), "rated")
    best = rated.groupBy("n_reviews").agg(F.max("avg_stars").alias("avg_stars"))
    more = Window.orderBy(F.desc("n_reviews")).rowsBetween(Window.unboundedPreceding, -1)
    above = best.withColumn("above", F.max("avg_stars").over(more))
    unbeaten = above.where(F.col("above").isNull() | (F.col("above") < F.col("avg_stars"))).drop("above")
    return rated.join(unbeaten, ["n_reviews", "avg_stars"], "left_semi").select(
        "business_id", "address", "categories", "avg_stars", "n_reviews"
    )

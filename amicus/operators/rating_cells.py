"""Who rated what, laid out for methods that pass over all ratings many times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.session import RoundTables


@dataclass
class RatingCells:
    """One row (user_no, business_no, n, stars) for each user and business with reviews: their number and sum.

    The rows are kept twice, dealt out by either end, so that a round joins what it knows of users or of
    businesses without moving them. Numbers stand for the ids, which are longer than all else in a row.
    """

    by_user: DataFrame
    by_business: DataFrame
    users: DataFrame  # (user_id, user_no)
    businesses: DataFrame  # (business_id, business_no)

    @classmethod
    def of(cls, reviews: DataFrame, rounds: RoundTables) -> "RatingCells":
        """The cells of ``reviews``, as tables of ``rounds``."""
        sums = [F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")]
        rows = reviews.select("user_id", "business_id", "stars")
        cells = rounds.cut_by(rows, "user_id", lambda near: near.groupBy("user_id", "business_id").agg(*sums))
        number = F.monotonically_increasing_id()
        users = rounds.cut_by(cells.select("user_id").distinct(), "user_id", lambda near: near.withColumn("user_no", number))
        businesses = rounds.cut(cells.select("business_id").distinct().withColumn("business_no", number))
        numbered = rounds.cut(
            cells.join(users, "user_id").join(businesses, "business_id").select("user_no", "business_no", "n", "stars")
        )
        return cls(rounds.cut_by(numbered, "user_no"), rounds.cut_by(numbered, "business_no"), users, businesses)

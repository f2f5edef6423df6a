"""Users with nearly the same friends: candidates share one of their rarest friends, then an exact check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amicus.operators.mutual import mutual_friend_counts
from amicus.operators.wedges import pairs_around
from amicus.session import RoundTables, materialize


def similar_users(edges: DataFrame, least: float = 0.8) -> DataFrame:
    """(user_a, user_b, similarity): users whose friend sets overlap by ``least`` or more.

    Users with equal friend sets form a group, and each is paired with the smallest id of its group
    only, at 1.0. The smallest ids are then compared among groups, so that one popular list of
    friends costs a row per user and not one per pair, and no likeness between different lists is
    lost with it. Users without friends are like nobody.

    Take every user's friends from the rarest to the most popular. Two sets that overlap by ``least``
    can't differ in all of the first ``(1 - least)`` of them, so only users who share a friend there are
    compared. That misses no pair, and friends whom everybody has are hardly ever among them.
    """
    with RoundTables(edges.sparkSession, "similar-users") as rounds:
        edges = rounds.cut_by(edges.select("user_id", "friend_id"), "user_id")
        one, two = F.xxhash64("friend_id", F.lit(-1)), F.xxhash64("friend_id", F.lit(-2))
        same = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(one).alias("x"), F.bit_xor(two).alias("y"))
        lists = rounds.cut(edges.groupBy("user_id").agg(same.alias("friends")))
        first = lists.groupBy("friends").agg(F.min("user_id").alias("user_a"))
        equal = (
            lists.select("friends", F.col("user_id").alias("user_b"))
            .join(first, "friends")
            .where("user_a < user_b")
            .select("user_a", "user_b", F.lit(1.0).alias("similarity"))
        )
        leaders = rounds.cut(first.select(F.col("user_a").alias("user_id"), F.col("friends.n").alias("size")))
        listed = edges.join(leaders, "user_id")
        popular = listed.groupBy("friend_id").agg(F.count(F.lit(1)).alias("listed_by"))
        rarest = Window.partitionBy("user_id").orderBy("listed_by", "friend_id")
        posted = (
            listed.join(popular, "friend_id")
            .withColumn("place", F.row_number().over(rarest))
            .where(F.col("place") <= F.floor((1 - least) * F.col("size") + 1e-6) + 1)
            .select(F.col("user_id").alias("node"), F.col("friend_id").alias("w"))
        )
        sizes = [leaders.select(F.col("user_id").alias(f"user_{x}"), F.col("size").alias(f"d{x}")) for x in "ab"]
        candidates = rounds.cut(
            pairs_around(rounds.cut(posted))
            .select(F.col("a").alias("user_a"), F.col("b").alias("user_b"))
            .distinct()
            .join(sizes[0], "user_a")
            .join(sizes[1], "user_b")
            .where(F.least("da", "db") >= F.greatest("da", "db") * (least - 1e-6))
        )
        either = F.col("da") + F.col("db") - F.col("n_mutual")
        near = (
            mutual_friend_counts(candidates, listed.select("user_id", "friend_id"))
            .join(candidates, ["user_a", "user_b"])
            .select("user_a", "user_b", (F.col("n_mutual") / either).alias("similarity"))
            .where(F.col("similarity") >= least)
        )
        return materialize(equal.unionByName(near), "similar-users")

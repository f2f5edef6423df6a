"""Triangle measures on the cleaned (symmetric) graph.

Measures of a friendship start from its support: for each friendship (a, b), the number of common
friends |N(a) & N(b)|, computed by :func:`amicus.operators.mutual.shared_neighbors` (sending
the shorter list). Where only triangles are counted, each is looked for once, see :func:`triangle_corners`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.operators.graph import degrees, edge_pairs, pair_edges
from amicus.operators.mutual import mutual_friend_counts, shorter_end_first
from amicus.session import materialize


def edge_support(edges: DataFrame) -> DataFrame:
    """(user_a, user_b, n_mutual) for every friendship, zero included."""
    return mutual_friend_counts(edge_pairs(edges), edges)


def triangle_corners(edges: DataFrame) -> DataFrame:
    """(user_a, user_b, shared): every triangle once, its third corners in an array for the pair of the other two.

    Each friendship is kept only by its end with fewer friends, which leaves even the most popular users
    short lists. A triangle's least popular corner keeps both others. It sends the more popular one to
    the other, who keeps it as well.
    """
    by_friends = F.sort_array(F.collect_list(F.struct("other_size", "other_id")))["other_id"]
    ends = shorter_end_first(edge_pairs(edges), edges)
    kept = materialize(ends.groupBy(F.col("expand_id").alias("user_id")).agg(by_friends.alias("friends")), "kept-friends")
    sent = kept.select(F.col("user_id").alias("user_a"), "friends", F.posexplode("friends").alias("at", "user_b")).where(
        F.col("at") + 1 < F.size("friends")
    )
    more_popular = F.slice("friends", F.col("at") + 2, F.size("friends"))
    return (
        sent.select("user_a", "user_b", more_popular.alias("sent"))
        .join(kept.select(F.col("user_id").alias("user_b"), "friends"), "user_b")
        .select("user_a", "user_b", F.array_intersect("friends", "sent").alias("shared"))
        .where(F.size("shared") > 0)
    )


def triangle_count(edges: DataFrame) -> DataFrame:
    """One row: the number of triangles in the graph."""
    return triangle_corners(edges).agg(F.coalesce(F.sum(F.size("shared")), F.lit(0)).cast("bigint").alias("triangles"))


def triangles_per_user(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of triangles each user belongs to, 0 included."""
    n = F.size("shared")
    corners = F.concat(
        F.array(*[F.struct(F.col(end).alias("user_id"), n.alias("n")) for end in ("user_a", "user_b")]),
        F.transform("shared", lambda w: F.struct(w.alias("user_id"), F.lit(1).alias("n"))),
    )
    per_user = triangle_corners(edges).select(F.inline(corners)).groupBy("user_id").agg(F.sum("n").alias("t"))
    return users.join(per_user, "user_id", "left").select(
        "user_id", F.coalesce("t", F.lit(0)).cast("bigint").alias("triangles")
    )


def local_clustering(users: DataFrame, edges: DataFrame) -> DataFrame:
    """t / (d(d-1)/2) per user when d >= 2, else null."""
    edges = pair_edges(materialize(edge_pairs(edges), "friendships"))
    d = F.coalesce(F.col("degree"), F.lit(0))
    return (
        triangles_per_user(users, edges)
        .join(degrees(edges), "user_id", "left")
        .select(
            "user_id",
            F.when(d >= 2, F.col("triangles") / (d * (d - 1) / 2)).cast("double").alias("clustering"),
        )
    )


def friend_jaccard(edges: DataFrame) -> DataFrame:
    """n_common and |N(a) & N(b)| / |N(a) | N(b)| for every friendship (a and b in the union)."""
    deg = degrees(edges)
    return (
        edge_support(edges)
        .join(deg.withColumnRenamed("user_id", "user_a").withColumnRenamed("degree", "da"), "user_a")
        .join(deg.withColumnRenamed("user_id", "user_b").withColumnRenamed("degree", "db"), "user_b")
        .select(
            "user_a",
            "user_b",
            F.col("n_mutual").alias("n_common"),
            (F.col("n_mutual") / (F.col("da") + F.col("db") - F.col("n_mutual"))).alias("jaccard"),
        )
    )


def closest_friend(edges: DataFrame) -> DataFrame:
    """For each user with a friend: the friend sharing most friends, ties by smaller friend id."""
    support = edge_support(edges)
    directed = support.select(
        F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"), "n_mutual"
    ).unionByName(
        support.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"), "n_mutual")
    )
    best = directed.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n_mutual")).alias("neg"), F.col("friend_id"))).alias("best")
    )
    return best.select(
        "user_id",
        F.col("best.friend_id").alias("friend_id"),
        (-F.col("best.neg")).cast("bigint").alias("n_mutual"),
    )


def approx_triangle_count(edges: DataFrame, friends_checked: int = 32, seed: int = 17) -> DataFrame:
    """Estimate the triangle count by checking only a sample of each user's friends.

    For a friendship, the friends of the end with fewer friends are looked up on the other end.
    Here a user with d friends offers each with probability min(1, friends_checked / d), chosen by
    hash, and a hit counts d / friends_checked times. A friendship thus costs about
    ``friends_checked`` lookups however popular its ends, at any size of graph, and a graph
    without triangles always yields 0.
    """
    chance = F.least(F.lit(1.0), F.lit(float(friends_checked)) / F.col("degree"))
    draw = F.xxhash64("user_id", "friend_id", F.lit(seed)) / F.lit(2.0**64) + F.lit(0.5)
    offered = edges.join(degrees(edges), "user_id").where(draw < chance).select(
        F.col("user_id").alias("expand_id"), F.col("friend_id").alias("common_id"), (1 / chance).alias("weight")
    )
    friends = edges.select(F.col("user_id").alias("other_id"), F.col("friend_id").alias("common_id"))
    hits = (
        shorter_end_first(edge_pairs(edges), edges)
        .join(offered, "expand_id")
        .join(friends, ["other_id", "common_id"], "left_semi")
    )
    return hits.agg(F.coalesce(F.sum("weight") / 3, F.lit(0.0)).alias("triangles_estimate"))

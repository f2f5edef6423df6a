"""Friendship graph relations built from listed edges.

Vocabulary (all in edge form, never whole lists in one row):
    listed   (user_id, friend_id)  L: ids a user names on its own lines, self excluded
    pairs    (user_a, user_b)      undirected friendships, smaller id first
    edges    (user_id, friend_id)  N: both orientations of every friendship (symmetric)
    users    (user_id)             users heading an accepted line or named by one
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def empty_ids():
    """An empty array<bigint> literal."""
    return F.array().cast("array<bigint>")


def friend_pairs(listed: DataFrame) -> DataFrame:
    """Undirected friendships: b in L(a) or a in L(b), one row per pair, smaller id first."""
    return listed.select(
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
    ).distinct()


def pair_edges(pairs: DataFrame, *others: str) -> DataFrame:
    """Both orientations of each pair: the symmetric relation N as (user_id, friend_id, *others)."""
    a, b = F.col("user_a"), F.col("user_b")
    return _edges_of(pairs, (a, b), (b, a), others=others)


def _edges_of(source: DataFrame, *ends, others=()) -> DataFrame:
    """Several (user_id, friend_id) rows per row, from one pass over ``source``."""
    rows = [F.struct(u.alias("user_id"), v.alias("friend_id"), *others) for u, v in ends]
    return source.select(F.inline(F.array(*rows)))


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Pairs of a symmetric edge relation, smaller id first."""
    return edges.where(F.col("user_id") < F.col("friend_id")).select(
        F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b")
    )


def heads(listing: DataFrame) -> DataFrame:
    """Users heading at least one accepted line (from the listing relation)."""
    return listing.select("user_id").distinct()


def graph_users(listing: DataFrame) -> DataFrame:
    """Users of the cleaned graph: heads of accepted lines and every id some list names."""
    ends = listing.select(F.explode(F.array("user_id", "friend_id")).alias("user_id"))
    return ends.where(F.col("user_id").isNotNull()).distinct()


def both_ends(listing: DataFrame) -> DataFrame:
    """Every listed friendship seen from both ends; (user_id, NULL) for a line that names nobody else.

    Holds all users and all edges of the cleaned graph, so one pass over the listing gives both.
    """
    u, v = F.col("user_id"), F.col("friend_id")
    other = F.when(v != u, v)
    return _edges_of(listing, (u, other), (F.coalesce(other, u), F.when(other.isNotNull(), u)))


def symmetric_adjacency(edges: DataFrame) -> DataFrame:
    """The cleaned graph: every user with N(u) ascending and without repeats, [] when it has no friend.

    ``edges`` holds (user_id, friend_id) from both ends, with NULL for a user without friends.
    """
    return edges.groupBy("user_id").agg(F.array_sort(F.collect_set("friend_id")).alias("friends"))


def degrees(edges: DataFrame, name: str = "degree") -> DataFrame:
    """Number of edges per user, for users with at least one."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))


def user_degrees(users: DataFrame, edges: DataFrame, listed: DataFrame) -> DataFrame:
    """degree = |N(u)| and listed = |L(u)| for every user of the graph (0 when none)."""
    return (
        users.join(degrees(edges, "degree"), "user_id", "left")
        .join(degrees(listed, "listed"), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
            F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        )
    )


def degree_distribution(user_degree: DataFrame) -> DataFrame:
    """How many users hold each degree value."""
    return user_degree.groupBy("degree").agg(F.count(F.lit(1)).alias("n_users"))


def top_degree_users(user_degree: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most friends, ties by smaller id, in that order."""
    from amicus.operators.ranking import top_k

    return top_k(user_degree, "degree", k, ["user_id"]).select("user_id", "degree")


def degree_quantiles(
    user_degree: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate degree quantiles (Greenwald-Khanna sketch, rank error about n/accuracy)."""
    qs = [float(q) for q in qs]
    approx = user_degree.agg(
        F.percentile_approx("degree", qs, accuracy).alias("values")
    )
    return approx.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), "values")).alias(
            "i", "z"
        )
    ).select(F.col("z.q").alias("q"), F.col("z.values").cast("bigint").alias("degree"))


def friendless_users(listing: DataFrame, listed: DataFrame) -> DataFrame:
    """Heads whose own lines name nobody but themselves, with how many others name them."""
    named_by = listed.groupBy(F.col("friend_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("named_by")
    )
    return (
        heads(listing)
        .join(listed.select("user_id").distinct(), "user_id", "left_anti")
        .join(named_by, "user_id", "left")
        .select("user_id", F.coalesce("named_by", F.lit(0)).cast("bigint").alias("named_by"))
    )


def one_sided_friendships(listed: DataFrame) -> DataFrame:
    """(user_id, friend_id) with friend_id in L(user_id) but user_id not in L(friend_id)."""
    reverse = listed.select(
        F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id")
    )
    return listed.join(reverse, ["user_id", "friend_id"], "left_anti")


def adjacency_anomalies(accepted: DataFrame, listed: DataFrame) -> DataFrame:
    """Per head user: split lines, self-listing, repeated ids and one-sided friendships.

    Line-level facts are aggregated from the accepted lines without exploding them; repeated ids
    are the non-self listings beyond |L(u)|.
    """
    me = F.col("user_id")
    per_user = accepted.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.array_contains("friend_ids", me)).alias("self_listed"),
        F.sum(F.size(F.array_remove("friend_ids", me))).alias("listings"),
    )
    one_sided = one_sided_friendships(listed).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("one_sided")
    )
    result = (
        per_user.join(degrees(listed, "listed"), "user_id", "left")
        .join(one_sided, "user_id", "left")
        .select(
            "user_id",
            F.col("n_lines").cast("bigint").alias("n_lines"),
            F.col("self_listed"),
            (F.col("listings") - F.coalesce("listed", F.lit(0))).cast("bigint").alias("repeated_ids"),
            F.coalesce("one_sided", F.lit(0)).cast("bigint").alias("one_sided"),
        )
    )
    return result.where(
        (F.col("n_lines") > 1)
        | F.col("self_listed")
        | (F.col("repeated_ids") > 0)
        | (F.col("one_sided") > 0)
    )

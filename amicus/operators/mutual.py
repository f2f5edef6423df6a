"""Common neighbours of pairs: mutual friends, their counts and the per-edge triangle support.

For a pair (a, b) and a membership relation E (user_id, friend_id), the common neighbours are the
w with (a, w) and (b, w) in E. The shorter of a pair's two lists is sent to the longer one, see
:mod:`amicus.operators.overlap`. The work is the sum over pairs of min(|E(a)|, |E(b)|), so a hub with
millions of friends costs only as much as its partners' short lists; a naive join on both ends would
cost deg(hub) per pair (the sum of squared degrees).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.operators.graph import degrees, empty_ids
from amicus.operators.overlap import shared_members
from amicus.operators.ranking import top_k, top_k_of_largest
from amicus.session import materialize


def shorter_end_first(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Add ``expand_id``, the end with the shorter list, ``other_id`` and ``other_size``; pairs with an empty list go."""
    size = degrees(membership, "n")
    a, b = F.col("user_a"), F.col("user_b")
    na = F.coalesce(F.col("na"), F.lit(0))
    nb = F.coalesce(F.col("nb"), F.lit(0))
    a_first = (na < nb) | ((na == nb) & (a <= b))
    return (
        pairs.join(size.withColumnRenamed("user_id", "user_a").withColumnRenamed("n", "na"), "user_a", "left")
        .join(size.withColumnRenamed("user_id", "user_b").withColumnRenamed("n", "nb"), "user_b", "left")
        .where((na > 0) & (nb > 0))
        .select(
            *pairs.columns,
            F.when(a_first, a).otherwise(b).alias("expand_id"),
            F.when(a_first, b).otherwise(a).alias("other_id"),
            F.greatest(na, nb).alias("other_size"),
        )
    )


def shared_neighbors(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """(user_a, user_b, shared): the w in both E(user_a) and E(user_b), in one or more arrays for each pair that has any."""
    ends = shorter_end_first(pairs.select("user_a", "user_b"), membership).select(
        "user_a", "user_b",
        F.col("expand_id").alias("smaller"), F.col("other_id").alias("larger"), F.col("other_size").alias("larger_size"),
    )
    lists = membership.select(F.col("user_id").alias("id"), F.col("friend_id").alias("member"))
    return shared_members(ends, lists).select("user_a", "user_b", "shared")


def common_neighbors(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """(user_a, user_b, common_id): one row per w in both E(user_a) and E(user_b)."""
    return shared_neighbors(pairs, membership).select("user_a", "user_b", F.explode("shared").alias("common_id"))


def mutual_friend_sets(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """(user_a, user_b, mutual): the ascending common neighbours of every pair, [] when none."""
    sets = shared_neighbors(pairs, membership).groupBy("user_a", "user_b").agg(
        F.array_sort(F.flatten(F.collect_list("shared"))).alias("mutual")
    )
    return pairs.select("user_a", "user_b").join(sets, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce("mutual", empty_ids()).alias("mutual")
    )


def mutual_friend_counts(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """(user_a, user_b, n_mutual): number of common neighbours of every pair, zero included."""
    counts = shared_neighbors(pairs, membership).groupBy("user_a", "user_b").agg(F.sum(F.size("shared")).alias("n"))
    return pairs.select("user_a", "user_b").join(counts, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_mutual")
    )


def mutual_friends_of(accepted: DataFrame, wanted: DataFrame, bounded: bool = False) -> DataFrame:
    """Mutual friends of the requested pairs (user_a < user_b) that are friends.

    Only the requested users' lines are needed: the accepted lines are cut down to those users
    right after parsing (a semi join against the request set), so nothing else is exploded or
    shuffled. ``bounded`` says the request set has a fixed, small size (a parameter list), so it
    is broadcast outright; otherwise adaptive execution broadcasts it only when measured small.
    A pair are friends when either lists the other.
    """
    from amicus.sources.adjacency import listed_edges, listing

    ends = (
        wanted.select(F.col("user_a").alias("user_id"))
        .unionByName(wanted.select(F.col("user_b").alias("user_id")))
        .distinct()
    )
    if bounded:
        ends = F.broadcast(ends)
    lists = listed_edges(listing(accepted.join(ends, "user_id", "left_semi")))
    forward = lists.select(F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"))
    backward = lists.select(F.col("friend_id").alias("user_a"), F.col("user_id").alias("user_b"))
    friends = wanted.join(forward.unionByName(backward).distinct(), ["user_a", "user_b"], "left_semi")
    return mutual_friend_sets(friends, lists)


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requested unordered pairs (smaller id first) with their request ids; bad requests dropped."""
    x, y = F.col("user_x"), F.col("user_y")
    return requests.where(x.isNotNull() & y.isNotNull() & (x != y)).select(
        "request_id", F.least(x, y).alias("user_a"), F.greatest(x, y).alias("user_b")
    )


def requested_friend_pairs(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct requested pairs that are friends."""
    return (
        normalize_requests(requests)
        .select("user_a", "user_b")
        .distinct()
        .join(pairs, ["user_a", "user_b"], "left_semi")
    )


def requested_pairs_that_are_friends(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Friend pairs that were requested, with the number of distinct request ids naming them."""
    return (
        normalize_requests(requests)
        .join(pairs, ["user_a", "user_b"], "left_semi")
        .groupBy("user_a", "user_b")
        .agg(F.countDistinct("request_id").alias("n_requests"))
    )


def top_pairs(counts: DataFrame, k: int = 10, score: str = "n_mutual") -> DataFrame:
    """The k pairs with the largest score, ties by smaller user_a then user_b, in that order."""
    return top_k(counts, score, k, ["user_a", "user_b"])


def top_mutual_pairs(pairs: DataFrame, membership: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_pairs` of :func:`mutual_friend_counts`, but pairs with a list too short to matter aren't compared."""
    sizes = materialize(degrees(membership, "size"), "list-sizes")

    def best(least: int) -> DataFrame:
        asked, lists = pairs.select("user_a", "user_b"), membership
        if least:
            long = sizes.where(F.col("size") >= least).select("user_id")
            lists = lists.join(long, "user_id", "left_semi")
            for end in ("user_a", "user_b"):
                asked = asked.join(long.withColumnRenamed("user_id", end), end, "left_semi")
            asked = materialize(asked.select("user_a", "user_b"), "long-pairs")
        return top_pairs(mutual_friend_counts(asked, lists), k)

    return top_pairs(top_k_of_largest(best, sizes, "n_mutual", k), k)


def mutual_count_histogram(counts: DataFrame) -> DataFrame:
    """How many pairs share each number of mutual friends."""
    return counts.groupBy("n_mutual").agg(F.count(F.lit(1)).alias("n_pairs"))

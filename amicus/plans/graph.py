"""Friendship-graph queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.operators import graph as g
from amicus.operators import mutual as m
from amicus.operators import triangles as t
from amicus.plans import inputs
from amicus.session import materialize
from amicus.sources import ADJACENCY_LINES, PAIR_REQUESTS

# The five pairs the original mutual-friends job reports.
FIXED_PAIRS = [(0, 4), (20, 22939), (1, 29826), (6222, 19272), (28041, 28056)]


def friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Undirected friendships, each once, smaller id first."""
    return inputs.Graph.read(spark, folder).pairs


def symmetric_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned graph: every user with its sorted, symmetric friend list."""
    return g.symmetric_adjacency(g.both_ends(inputs.Graph.read(spark, folder).listing))


def friendless_users(spark: SparkSession, folder: str) -> DataFrame:
    """Heads whose lines name nobody, with how many others name them."""
    gr = inputs.Graph.read(spark, folder, stored=True)
    return g.friendless_users(gr.listing, gr.listed)


def one_sided_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Friendships named by one end only."""
    return g.one_sided_friendships(inputs.Graph.read(spark, folder).listed)


def adjacency_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user irregularities of the adjacency text."""
    gr = inputs.Graph.read(spark, folder)
    return g.adjacency_anomalies(gr.accepted, gr.listed)


def user_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Symmetric degree and listed count of every user."""
    gr = inputs.Graph.read(spark, folder, stored=True)
    return g.user_degrees(gr.users, gr.edges, gr.listed)


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of users per degree value."""
    return g.degree_distribution(user_degrees(spark, folder))


def top_degree_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most friends."""
    return g.top_degree_users(user_degrees(spark, folder))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and upper percentiles of the degree."""
    return g.degree_quantiles(user_degrees(spark, folder))


def mutual_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Every friendship with the ids both ends list."""
    gr = inputs.Graph.read(spark, folder, stored=True)
    return m.mutual_friend_sets(gr.pairs, gr.listed)


def mutual_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every friendship with the number of ids both ends list."""
    gr = inputs.Graph.read(spark, folder, stored=True)
    return m.mutual_friend_counts(gr.pairs, gr.listed)


def mutual_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of friendships per mutual-friend count."""
    return m.mutual_count_histogram(mutual_friend_counts(spark, folder))


def top_mutual_friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten friendships with the most mutual friends, in rank order."""
    gr = inputs.Graph.read(spark, folder, stored=True)
    return m.top_mutual_pairs(gr.pairs, gr.listed)


def fixed_pairs_frame(spark: SparkSession, pairs=FIXED_PAIRS) -> DataFrame:
    """A small pair table (smaller id first) from a list of id pairs."""
    return spark.createDataFrame(pairs, "x bigint, y bigint").select(
        F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b")
    ).distinct()


def mutual_friends_for_pairs(spark: SparkSession, folder: str, pairs=FIXED_PAIRS) -> DataFrame:
    """Mutual friends of the fixed pairs that are friends; only those users' lists are read."""
    gr = inputs.Graph.read(spark, folder)
    return m.mutual_friends_of(gr.accepted, fixed_pairs_frame(spark, pairs), bounded=True)


def mutual_friends_for_requested_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual friends for every requested pair that are friends, written as a table."""
    gr = inputs.Graph.read(spark, folder)
    requested = m.normalize_requests(inputs.pair_requests(spark, folder)).select("user_a", "user_b").distinct()
    found = m.mutual_friends_of(gr.accepted, requested)
    return inputs.kept(found, "requested-mutual-friends", folder, ADJACENCY_LINES, PAIR_REQUESTS)


def friend_chains_for_requested_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest chain of friends between the users of every requested pair, friends or not."""
    from amicus.operators import chains

    requested = m.normalize_requests(inputs.pair_requests(spark, folder)).select("user_a", "user_b").distinct()
    return chains.friend_chains(inputs.Graph.read(spark, folder).edges, requested)


def requested_pairs_that_are_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Requested pairs that are friends, with the number of requests naming them."""
    gr = inputs.Graph.read(spark, folder)
    return m.requested_pairs_that_are_friends(inputs.pair_requests(spark, folder), gr.pairs)


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total number of triangles in the cleaned graph."""
    return t.triangle_count(inputs.Graph.read(spark, folder).edges)


def triangles_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through every user."""
    gr = inputs.Graph.read(spark, folder)
    return t.triangles_per_user(gr.users, gr.edges)


def local_clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a user's friend pairs who are friends."""
    gr = inputs.Graph.read(spark, folder)
    return t.local_clustering(gr.users, gr.edges)


def friend_jaccard_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard overlap of the friend sets of every friendship."""
    return t.friend_jaccard(inputs.Graph.read(spark, folder).edges)


def closest_friend_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's friend with the most shared friends."""
    return t.closest_friend(inputs.Graph.read(spark, folder).edges)


def approx_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Triangle count estimated from a sample of each user's friends."""
    return t.approx_triangle_count(inputs.Graph.read(spark, folder).edges)


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every user labelled with the smallest id of its component."""
    from amicus.operators import traversal

    gr = inputs.Graph.read(spark, folder)
    return traversal.connected_components(gr.users, gr.edges)


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Users and friendships per component."""
    from amicus.operators import traversal

    gr = inputs.Graph.read(spark, folder)
    return traversal.component_sizes(traversal.connected_components(gr.users, gr.edges), gr.pairs)


# The source user of the separation query: the first user of the fixed pairs.
SEPARATION_SOURCE = 0


def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Friendship hops from user 0 to every reachable user."""
    from amicus.operators import traversal

    gr = inputs.Graph.read(spark, folder)
    return traversal.hops_from(gr.users, gr.edges, SEPARATION_SOURCE)


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (damping 0.85) of every user."""
    from amicus.operators import traversal

    gr = inputs.Graph.read(spark, folder)
    return traversal.pagerank(gr.users, gr.edges)


def k_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Core number of every user."""
    from amicus.operators import traversal

    gr = inputs.Graph.read(spark, folder)
    return traversal.core_numbers(gr.users, gr.edges)


def friendship_strength(spark: SparkSession, folder: str) -> DataFrame:
    """How close a circle of shared friends holds each friendship."""
    from amicus.operators import circles

    return circles.friendship_strength(inputs.Graph.read(spark, folder).edges)


def label_propagation_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities by label propagation."""
    from amicus.operators import traversal

    gr = inputs.Graph.read(spark, folder)
    return traversal.label_propagation(gr.users, gr.edges)


def _coded_lines(spark: SparkSession, folder: str):
    from amicus.operators import as_coded
    from amicus.sources import classify_adjacency_lines

    return materialize(as_coded.coded_lines(classify_adjacency_lines(inputs.adjacency_lines(spark, folder))), "coded-lines")


def mutual_friends_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual friends exactly as the original job forms them on irregular text."""
    from amicus.operators import as_coded

    return as_coded.mutual_friends_as_coded(_coded_lines(spark, folder))


def top_mutual_friend_pairs_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """The original counting job's top ten, friendless single-id records scored 1 included."""
    from amicus.operators import as_coded

    return as_coded.top_mutual_friend_pairs_as_coded(_coded_lines(spark, folder))


def _membership(gr) -> DataFrame:
    return gr.edges.select(F.col("user_id").alias("node"), F.col("friend_id").alias("w"))


def top_non_friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pairs of non-friends sharing the most friends."""
    from amicus.operators import wedges

    gr = inputs.Graph.read(spark, folder, stored=True)
    friends = gr.pairs.select(F.col("user_a").alias("a"), F.col("user_b").alias("b"))
    top = wedges.top_common_pairs(_membership(gr), 10, exclude=friends)
    return top.select(
        F.col("a").alias("user_a"), F.col("b").alias("user_b"), F.col("n").alias("n_mutual")
    )


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Friends of friends who are not friends, counted per user."""
    from amicus.operators import wedges

    gr = inputs.Graph.read(spark, folder)
    nodes = gr.users.select(F.col("user_id").alias("node"))
    return wedges.two_hop_counts(_membership(gr), nodes).select(
        F.col("node").alias("user_id"), "reach2"
    )


def friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten non-friends per user, ranked by shared friends."""
    from amicus.operators import wedges

    gr = inputs.Graph.read(spark, folder)
    return wedges.recommendations(_membership(gr), 10).select(
        F.col("node").alias("user_id"),
        F.col("candidate").alias("candidate_id"),
        F.col("n").alias("n_mutual"),
        "rank",
    )


def similar_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Users, friends or not, whose friend sets overlap by 0.8 or more, newcomers included.

    Their lists come in a table of their own; both tables together are one graph.
    """
    from amicus.operators import similar

    lines = inputs.adjacency_lines(spark, folder).unionByName(inputs.signup_lines(spark, folder))
    return similar.similar_users(inputs.Graph(lines).edges)

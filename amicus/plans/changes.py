"""Change-feed queries: cleaning, lateness, the graph after all changes and its effects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.operators import changes as c
from amicus.operators import graph as g
from amicus.operators import history as h
from amicus.operators import mutual as m
from amicus.operators import news
from amicus.plans import inputs
from amicus.plans.graph import SEPARATION_SOURCE
from amicus.session import materialize
from amicus.sources import ADJACENCY_LINES, FRIENDSHIP_CHANGES
from amicus.sources.versions import latest_version, read_latest, write_version


def dedupe_friendship_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid change once, with a normalised action, written as a table."""
    clean = c.dedupe_friendship_changes(inputs.friendship_changes(spark, folder))
    return inputs.kept(clean, "clean-changes", folder, FRIENDSHIP_CHANGES)


def late_friendship_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that arrived more than two hours after they happened, set aside in a table."""
    late = c.late_friendship_changes(inputs.friendship_changes(spark, folder))
    return inputs.kept(late, "late-changes", folder, FRIENDSHIP_CHANGES)


class ChangedGraph:
    """The graph before and after the change feed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.before = inputs.Graph.read(spark, folder, stored=True)
        self.changes = c.dedupe_friendship_changes(inputs.friendship_changes(spark, folder))
        self.state = c.merge_pair_state(c.pair_state(self.before.pairs), self.changes)
        self.pairs = c.state_pairs(self.state)
        self.edges = g.pair_edges(self.pairs)
        self.users = self.before.users.unionByName(c.change_users(self.changes)).distinct()


def apply_friendship_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned graph after every change, as sorted symmetric friend lists.

    The changes are merged into a stored pair state, from which the lists are then read.
    """
    cg = ChangedGraph(spark, folder)
    state_root = inputs.kept_folder(spark, "friendship-state", folder, ADJACENCY_LINES, FRIENDSHIP_CHANGES)
    upsert_friendship_changes(spark, state_root, inputs.friendship_changes(spark, folder), cg.before.pairs)
    return stored_graph(spark, state_root, cg.users)


def friendship_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken period of friendship, written as a table: the graph at any moment can be read from it."""
    cg = ChangedGraph(spark, folder)
    return materialize(h.friendship_periods(cg.before.pairs, cg.changes), "friendship-history")


def mutual_friends_when_befriended(spark: SparkSession, folder: str) -> DataFrame:
    """How many friends two users already shared when they became friends."""
    return h.mutual_friends_at_start(friendship_history(spark, folder))


# The news starts on the first day of the change feed.
NEWS_START = datetime.fromisoformat("2026-03-01T00:00:00+00:00")


def earliest_news_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """When news from user 0 can first reach everyone else, passed on among friends of the time."""
    cg = ChangedGraph(spark, folder)
    periods = materialize(h.friendship_periods(cg.before.pairs, cg.changes), "friendship-history")
    known = cg.before.users.unionByName(g.pair_edges(periods).select("user_id"))
    return news.earliest_arrival(known, periods, SEPARATION_SOURCE, NEWS_START)


def degree_change_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose number of friends differs before and after the changes."""
    cg = ChangedGraph(spark, folder)
    before = g.degrees(cg.before.edges, "degree_before")
    after = g.degrees(cg.edges, "degree_after")
    return (
        cg.users.join(before, "user_id", "left")
        .join(after, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("degree_before", F.lit(0)).cast("bigint").alias("degree_before"),
            F.coalesce("degree_after", F.lit(0)).cast("bigint").alias("degree_after"),
        )
        .where(F.col("degree_before") != F.col("degree_after"))
    )


def top_mutual_friend_pairs_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten friendships with the most mutual friends after all changes."""
    cg = ChangedGraph(spark, folder)
    pairs = materialize(cg.pairs, "changed-friendships")
    return m.top_mutual_pairs(pairs, g.pair_edges(pairs))


def hourly_friendship_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Adds and removes per event-time hour, late changes left out (final result)."""
    return c.hourly_activity(c.dedupe_friendship_changes(inputs.friendship_changes(spark, folder)))


def upsert_friendship_changes(
    spark: SparkSession, state_root: str, changes: DataFrame, initial_pairs: DataFrame
) -> DataFrame:
    """Merge a batch of raw changes into the stored pair state and write the next version.

    The stored state keeps, per pair, the latest change stamp (removals included), so a batch
    applied twice after a restart, or out of order, leaves the same graph: each change takes
    effect once. The first call starts from ``initial_pairs``. A version that a crash left
    unfinished is skipped. Returns the new state table.
    """
    stored = latest_version(spark, state_root)
    state = spark.read.parquet(stored) if stored else c.pair_state(initial_pairs)
    return write_version(c.merge_pair_state(state, c.dedupe_friendship_changes(changes)), state_root)


def stored_graph(spark: SparkSession, state_root: str, users: DataFrame) -> DataFrame:
    """The friend lists of the latest stored pair state."""
    edges = g.pair_edges(c.state_pairs(read_latest(spark, state_root)))
    return g.symmetric_adjacency(edges.unionByName(users.select("user_id", F.lit(None).cast("bigint").alias("friend_id"))))

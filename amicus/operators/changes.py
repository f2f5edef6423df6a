"""The friendship change feed: cleaning, lateness, and merging changes into the graph.

The merge is a last-writer-wins upsert per unordered pair: the change with the greatest
(changed_at, change_id) decides whether the pair are friends. The stored state keeps that stamp
per pair, including removals as tombstones, so applying a change twice, or applying an older
change after a newer one, leaves the state unchanged. That makes every merge idempotent: a job
that stops and restarts can replay changes without applying any of them twice in effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.functions.text import strip_ws

ADD = "add"
REMOVE = "remove"
LATE_AFTER_SECONDS = 2 * 3600

CHANGE_COLUMNS = ["change_id", "user_id", "friend_id", "action", "changed_at", "received_at"]


def normalized_action(col):
    """Action trimmed of white space and lower-cased."""
    return F.lower(strip_ws(col))


def clean_changes(changes: DataFrame) -> DataFrame:
    """Keep valid changes (add/remove between two different users) with normalised actions."""
    return (
        changes.withColumn("action", normalized_action(F.col("action")))
        .where(
            F.col("action").isin(ADD, REMOVE)
            & F.col("friend_id").isNotNull()
            & (F.col("friend_id") != F.col("user_id"))
        )
        .select(*CHANGE_COLUMNS)
    )


def dedupe_friendship_changes(changes: DataFrame) -> DataFrame:
    """Each change once: copies share a change_id and are identical, so any one is kept."""
    return clean_changes(changes.dropDuplicates(["change_id"]))


def delay_seconds():
    """Whole seconds from changed_at to received_at, rounded down."""
    micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def is_late(seconds: int = LATE_AFTER_SECONDS):
    """True when a change arrived more than ``seconds`` after it happened."""
    return F.unix_micros("received_at") - F.unix_micros("changed_at") > F.lit(seconds * 1_000_000)


def late_friendship_changes(changes: DataFrame, seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Distinct changes that arrived late, whatever their action, with their delay."""
    return (
        changes.dropDuplicates(["change_id"])
        .where(is_late(seconds))
        .select(
            "change_id", "user_id", "friend_id", "changed_at", "received_at",
            delay_seconds().alias("delay_seconds"),
        )
    )


def pair_state(pairs: DataFrame) -> DataFrame:
    """Initial upsert state from a graph: every pair a friendship, with no change stamp yet."""
    return pairs.select(
        "user_a",
        "user_b",
        F.lit(True).alias("is_friend"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
    )


def change_state(changes: DataFrame) -> DataFrame:
    """The latest clean change per unordered pair, in state form."""
    keyed = changes.select(
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
        F.struct("changed_at", "change_id", (F.col("action") == ADD).alias("is_friend")).alias("c"),
    )
    latest = keyed.groupBy("user_a", "user_b").agg(F.max("c").alias("c"))
    return latest.select("user_a", "user_b", "c.is_friend", "c.changed_at", "c.change_id")


def merge_pair_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert clean changes into a pair state; per pair the greatest (changed_at, change_id) wins.

    A stamp-less state row (the starting graph) loses to any change.
    """
    incoming = change_state(changes)
    stamp = F.struct(
        F.col("changed_at").isNotNull().alias("has"), "changed_at", "change_id", "is_friend"
    )
    both = state.select("user_a", "user_b", stamp.alias("s")).unionByName(
        incoming.select("user_a", "user_b", stamp.alias("s"))
    )
    latest = both.groupBy("user_a", "user_b").agg(F.max("s").alias("s"))
    return latest.select("user_a", "user_b", "s.is_friend", "s.changed_at", "s.change_id")


def state_pairs(state: DataFrame) -> DataFrame:
    """Friend pairs of a pair state."""
    return state.where("is_friend").select("user_a", "user_b")


def change_users(changes: DataFrame) -> DataFrame:
    """Both ends of every clean change."""
    return (
        changes.select(F.col("user_id"))
        .unionByName(changes.select(F.col("friend_id").alias("user_id")))
        .distinct()
    )


def hourly_activity(clean: DataFrame, seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Adds and removes per UTC hour of changed_at, late changes left out."""
    return (
        clean.where(~is_late(seconds))
        .groupBy(F.window("changed_at", "1 hour").alias("w"))
        .agg(
            F.count(F.when(F.col("action") == ADD, 1)).alias("adds"),
            F.count(F.when(F.col("action") == REMOVE, 1)).alias("removes"),
        )
        .select(F.col("w.start").alias("window_start"), "adds", "removes")
    )

"""Numbers of mutual friends, kept up to date by the friendships that begin and end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.operators.changes import change_state, dedupe_friendship_changes, pair_state
from amicus.operators.graph import pair_edges
from amicus.operators.mutual import common_neighbors, mutual_friend_counts
from amicus.session import RoundTables

KEYS = ["user_a", "user_b"]


def first_counts(pairs: DataFrame) -> DataFrame:
    """The table of counts before any change: the pair state of :mod:`amicus.operators.changes` and n_mutual."""
    return pair_state(pairs).join(mutual_friend_counts(pairs, pair_edges(pairs)), KEYS)


def _triangles(pairs: DataFrame, friends: DataFrame) -> DataFrame:
    """(x, y, z), x < y < z: every triangle of ``friends`` that holds one of ``pairs``, once.

    Only the friends of the pairs' own users are looked at.
    """
    ends = pairs.select(F.explode(F.array(*KEYS)).alias("user_id")).distinct()
    near = pair_edges(friends).join(ends, "user_id", "left_semi")
    corners = F.array_sort(F.array("user_a", "user_b", "common_id"))
    found = common_neighbors(pairs, near).select(corners.alias("c")).distinct()
    return found.select(*[F.get("c", F.lit(i)).alias(x) for i, x in enumerate("xyz")])


def changed_counts(counts: DataFrame, changes: DataFrame, rounds: RoundTables) -> DataFrame:
    """The rows of ``counts`` that raw ``changes`` alter or add, as they are afterwards.

    Per pair the latest change decides, so a change that comes again or too late does nothing. A
    friendship that begins adds one mutual friend to each side of the triangles that it completes; one
    that ends takes one from each side of those that it breaks. No other pair is touched, and a popular
    user costs no more than the friends of whoever befriends or leaves them.
    """
    old = counts.select(*KEYS, *[F.col(c).alias(f"old_{c}") for c in ("is_friend", "changed_at", "change_id")])
    was, stamp = F.coalesce("old_is_friend", F.lit(False)), F.struct("changed_at", "change_id")
    latest = F.col("old_changed_at").isNull() | (stamp > F.struct("old_changed_at", "old_change_id"))
    news = rounds.cut(
        change_state(dedupe_friendship_changes(changes))
        .join(old, KEYS, "left")
        .where(latest)
        .select(*KEYS, "is_friend", "changed_at", "change_id", (F.col("is_friend") != was).alias("turned"))
    )
    begun, ended = (news.where(F.col("turned") & (F.col("is_friend") == x)).select(*KEYS) for x in (True, False))
    before = counts.where("is_friend").select(*KEYS)
    after = before.join(ended, KEYS, "left_anti").unionByName(begun)
    signed = _triangles(begun, after).withColumn("sign", F.lit(1)).unionByName(_triangles(ended, before).withColumn("sign", F.lit(-1)))
    sides = F.array(*[F.struct(F.col(a).alias("user_a"), F.col(b).alias("user_b")) for a, b in ("xy", "xz", "yz")])
    steps = signed.select("sign", F.inline(sides)).groupBy(*KEYS).agg(F.sum("sign").alias("step"))
    touched = rounds.cut(steps.join(news, KEYS, "full"))
    known = counts.join(touched.select(*KEYS), KEYS, "left_semi")
    new = {c: F.coalesce(F.col(f"t.{c}"), F.col(f"k.{c}")) for c in ("is_friend", "changed_at", "change_id")}
    # A friendship that begins has no mutual friends yet: all its triangles are new.
    start = F.when(F.col("t.turned"), 0).otherwise(F.coalesce("k.n_mutual", F.lit(0)))
    number = F.when(new["is_friend"], start + F.coalesce("t.step", F.lit(0))).otherwise(0)
    return (
        touched.alias("t")
        .join(known.alias("k"), KEYS, "left")
        .select(*KEYS, *[x.alias(c) for c, x in new.items()], number.cast("bigint").alias("n_mutual"))
    )

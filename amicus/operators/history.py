"""Friendships over time: from a starting graph and its changes to periods of friendship."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amicus.operators.changes import ADD
from amicus.operators.graph import pair_edges
from amicus.operators.mutual import shorter_end_first


def friendship_periods(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """(user_a, user_b, period, friends_from, friends_until): every unbroken period of friendship.

    ``pairs`` were friends before the first change (friends_from null); ``changes`` are clean ones.
    Of a pair's changes at one instant the greatest change_id counts, and a change to the state
    that the pair is in already does nothing. friends_until is null while a friendship holds.
    """
    ends = [F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b")]
    states = (
        changes.groupBy(*ends, "changed_at")
        .agg(F.max_by(F.col("action") == ADD, "change_id").alias("friends"))
        .unionByName(
            pairs.select("user_a", "user_b", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(True).alias("friends"))
        )
    )
    by_time = Window.partitionBy("user_a", "user_b").orderBy(F.col("changed_at").asc_nulls_first())
    before = F.coalesce(F.lag("friends").over(by_time), F.lit(False))
    # Without changes that change nothing, begins and ends alternate, and a begin comes first.
    turns = states.withColumn("before", before).where(F.col("friends") != F.col("before"))
    numbered = turns.select(
        "user_a",
        "user_b",
        "friends",
        F.row_number().over(by_time).cast("bigint").alias("turn"),
        F.col("changed_at").alias("friends_from"),
        F.lead("changed_at").over(by_time).alias("friends_until"),
    )
    return numbered.where("friends").select(
        "user_a", "user_b", F.expr("(turn + 1) div 2").alias("period"), "friends_from", "friends_until"
    )


def _held_before(moment: Column) -> Column:
    begun = F.col("friends_from").isNull() | (F.col("friends_from") < moment)
    return begun & (F.col("friends_until").isNull() | (F.col("friends_until") >= moment))


def mutual_friends_at_start(periods: DataFrame) -> DataFrame:
    """(user_a, user_b, befriended_at, n_mutual) for every period that a change began.

    n_mutual counts the users who were friends of both just before that moment. Only the end with
    fewer periods is expanded, so popular users cost no more than their partners.
    """
    begun = periods.where(F.col("friends_from").isNotNull()).select(
        "user_a", "user_b", F.col("friends_from").alias("befriended_at")
    )
    spans = pair_edges(periods, "friends_from", "friends_until")
    moment = F.col("befriended_at")
    seen = (
        shorter_end_first(begun, spans)
        .join(spans.withColumnRenamed("user_id", "expand_id"), "expand_id")
        .where(_held_before(moment))
        .drop("friends_from", "friends_until")
    )
    held = spans.withColumnRenamed("user_id", "other_id")
    # A pair's periods never overlap, so at most one row of ``held`` fits each row of ``seen``.
    shared = seen.join(held, ["other_id", "friend_id"]).where(_held_before(moment))
    keys = ["user_a", "user_b", "befriended_at"]
    counts = shared.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return begun.join(counts, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_mutual"))

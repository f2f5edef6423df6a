"""Ranked top-k selection shared by the top lists."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amicus.session import materialize


def top_k(df: DataFrame, score: str, k: int = 10, ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``score``, ties broken by ascending ``ties``, in that order.

    Planned as TakeOrderedAndProject: each partition keeps its best k rows and one task merges
    them, so no global sort runs and the work does not grow with k times the partitions.
    """
    return df.orderBy(F.desc(score), *[F.asc(c) for c in ties]).limit(k)


def top_k_of_largest(best: Callable[[int], DataFrame], sizes: DataFrame, score: str, k: int = 10) -> DataFrame:
    """The k best of rows that compare sets, and so score no more than the smallest of their sets is large.

    ``best(least)`` gives the top k of the rows whose sets all have ``least`` members or more, and ``sizes``
    the ``size`` of every set. The rows of the largest sets are scored first. No row with a set smaller than
    the k-th score found there can be among the best, so only the others are scored then.
    """
    least = sizes.agg(F.percentile_approx("size", 0.99)).first()[0] or 0
    top = materialize(best(least), "top-rows")
    found, kth = top.agg(F.count(F.lit(1)), F.min(score)).first()
    enough = kth or 0 if found == k else 0
    return top if enough >= least else materialize(best(enough), "top-rows")


def top_k_per_group(
    df: DataFrame,
    group: str,
    score: str,
    ties: Sequence[str],
    k: int = 10,
    rank_col: str = "rank",
    buckets: int = 32,
) -> DataFrame:
    """The k best rows of every group (largest ``score``, ties ascending), ranked 1..k.

    Two passes keep any one group's work bounded: rows are first ranked within (group, bucket),
    the bucket being a hash of the tie columns, and only the best k per bucket survive; the
    final ranking then sees at most k * ``buckets`` rows per group, however large the group is.
    """
    order = [F.desc(score), *[F.asc(c) for c in ties]]
    bucket = F.pmod(F.xxhash64(*ties), F.lit(buckets))
    first = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    return first.withColumn(rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(
        F.col(rank_col) <= k
    )


def with_position(df: DataFrame, *order, name: str = "position") -> DataFrame:
    """``df`` written in a total order, each row with its place in it from 0.

    Rows are sorted by ranges and numbered within each; only the sizes of the ranges are added up
    in one place.
    """
    placed = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    firsts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("_part", part)
        .join(firsts, "_part")
        .select(*df.columns, (F.col("_first") + inside).alias(name))
    )


def best_unseen(
    seen: DataFrame, scored: DataFrame, user: str, item: str, k: int = 10, block: int = 1024
) -> DataFrame:
    """(user, rank, item): for every user in ``seen`` the k best items they have not seen.

    ``scored`` is (item, score), one row per item; ties go to the smaller item. Every item has a
    place in the order of scores, so a user's answer is the first k places missing from their own.
    Nearly everybody misses k of the first ``block`` places, and what they have seen of those few items
    tells which. The places of the others are looked through block by block.
    """
    block = max(block, k)
    placed = materialize(with_position(scored, F.desc("score"), F.asc(item)).select(item, "position"), "places")
    total = placed.count()
    width = min(block, total)
    first = F.broadcast(placed.where(F.col("position") < width))  # no more than ``block`` rows
    known = seen.select(user, item).join(first, item).groupBy(user).agg(F.collect_set("position").alias("places"))
    known = materialize(known, "first-places")
    places = F.coalesce("places", F.array().cast("array<bigint>"))
    every = F.sequence(F.lit(0).cast("bigint"), F.least(F.size("places") + k, F.lit(width)) - 1)
    users = seen.select(user).distinct()
    others = known.where(F.lit(total > width) & (F.size("places") > width - k)).select(user)
    crowded = not others.isEmpty()
    if crowded:
        users = users.join(others, user, "left_anti")
    best = (
        users.join(known, user, "left")
        .where(F.lit(width > 0))
        .select(user, places.alias("places"))
        .select(user, F.posexplode(F.slice(F.array_except(every, "places"), 1, k)).alias("nth", "position"))
        .join(first, "position")
        .select(user, (F.col("nth") + 1).cast("int").alias("rank"), item)
    )
    if not crowded:
        return best
    return best.unionByName(_unseen_by_blocks(seen.join(others, user, "left_semi"), placed, user, item, k, block))


def _unseen_by_blocks(seen: DataFrame, placed: DataFrame, user: str, item: str, k: int, block: int) -> DataFrame:
    """:func:`best_unseen` for users who have seen nearly all of the best items.

    A user's seen places are gathered per block of the order, and only blocks that hold one of the
    first k gaps are looked into. No user is compared with all items, and one who has seen a large
    part of them takes no more than a row per block.
    """
    total = F.lit(placed.count())
    at = F.floor(F.col("position") / block)
    none = F.lit(None).cast("bigint")
    # The first block of all, the item's own, and the one after it: a gap always starts in one of these.
    looked = F.array(
        F.struct(F.lit(0).cast("bigint").alias("block"), none.alias("place")),
        F.struct(at.alias("block"), F.col("position").alias("place")),
        F.struct((at + 1).alias("block"), none.alias("place")),
    )
    blocks = (
        seen.select(user, item).distinct()
        .join(placed, item, "left")
        .select(user, F.inline(looked))
        .where(F.col("block") * block < total)
        .groupBy(user, "block")
        .agg(F.collect_set("place").alias("places"))
    )
    earlier = Window.partitionBy(user).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("block") * block
    gaps = start - F.coalesce(F.sum(F.size("places")).over(earlier), F.lit(0))
    every = F.sequence(start, F.least(start + block, total) - 1)
    return (
        blocks.withColumn("gaps", gaps)
        .where(F.col("gaps") < k)
        .select(user, "gaps", F.posexplode(F.slice(F.array_except(every, "places"), 1, k)).alias("nth", "position"))
        .select(user, (F.col("gaps") + F.col("nth") + 1).cast("int").alias("rank"), "position")
        .where(F.col("rank") <= k)
        .join(placed, "position")
        .select(user, "rank", item)
    )

"""Shortest chains of friends between the users of many pairs at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.session import RoundTables, materialize

KEYS = ["user_a", "user_b"]


def _grow(frontier: DataFrame, before: DataFrame | None, edges: DataFrame) -> DataFrame:
    """The next level of every tree: (root, user_id, parent), the smallest parent where several lead there.

    In an undirected graph the neighbours of a level lie in it, in the one before or in the next one.
    """
    reached = frontier.join(edges, "user_id").groupBy("root", F.col("friend_id").alias("user_id")).agg(F.min("user_id").alias("parent"))
    for level in (frontier, before):
        if level is not None:
            reached = reached.join(level.select("root", "user_id"), ["root", "user_id"], "left_anti")
    return reached


def _hub_levels(hubs: list[int], edges: DataFrame, rounds: RoundTables) -> list[DataFrame]:
    """Who is 0, 1, 2... hops from the ``hubs``, at most 63 users: a table (user_id, near) for each number of hops.

    Bit i of ``near`` stands for hub i, so that all hubs together take a row for each user and not one each.
    """
    start = edges.sparkSession.createDataFrame([(hub, 1 << i) for i, hub in enumerate(hubs)], "user_id bigint, near bigint")
    levels = [start]
    while not levels[-1].isEmpty():
        reached = levels[-1].join(edges, "user_id").groupBy(F.col("friend_id").alias("user_id")).agg(F.bit_or("near").alias("near"))
        for level in levels[-2:]:
            new = F.col("near").bitwiseAND(F.bitwise_not(F.coalesce("old", F.lit(0).cast("bigint"))))
            reached = reached.join(level.withColumnRenamed("near", "old"), "user_id", "left").select("user_id", new.alias("near"))
        levels.append(rounds.cut(reached.where("near <> 0")))
    return levels[:-1] or levels


def _towards_hubs(places: DataFrame, hubs: list[int], nearer: DataFrame, edges: DataFrame) -> DataFrame:
    """(root, at, parent): for users ``at`` on their way to the hub ``root``, the smallest friend who is ``nearer``."""
    bit = F.create_map(*[F.lit(x).cast("bigint") for i, hub in enumerate(hubs) for x in (hub, 1 << i)])
    friends = places.join(edges.withColumnRenamed("user_id", "at"), "at").withColumnRenamed("friend_id", "user_id")
    nearer = friends.join(nearer, "user_id").where(F.col("near").bitwiseAND(bit[F.col("root")]) != 0)
    return nearer.groupBy("root", "at").agg(F.min("user_id").alias("parent"))


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def friend_chains(edges: DataFrame, pairs: DataFrame, n_hubs: int = 16) -> DataFrame:
    """(user_a, user_b, hops, chain): a shortest chain of friends for every pair, null where there is none.

    ``edges`` names every friendship from both ends; ``pairs`` are different users, each pair once.

    Popular users are what makes such a search explode, and also what makes chains short. So the
    ``n_hubs`` users with the most friends each are searched from to everybody. These give
    every pair the shortest chain through a hub. A shorter one avoids all hubs: it is searched for from
    both ends among the other users, all pairs at once, no further than the chain through a hub is long.
    Users asked for in many pairs are searched around once.
    """
    with RoundTables(edges.sparkSession, "chains") as rounds:
        edges = rounds.cut_by(edges.select("user_id", "friend_id"), "user_id")
        pairs = rounds.cut(pairs.select(*KEYS))
        popular = edges.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(n_hubs)
        hubs = [r.user_id for r in popular.collect()]
        levels = _hub_levels(hubs, edges, rounds)
        roots = F.array(*[F.when(F.col("near").bitwiseAND(F.lit(1 << i)) != 0, F.lit(hub)) for i, hub in enumerate(hubs)])
        roots = F.explode(F.array_compact(roots.cast("array<bigint>"))).alias("root")

        def end(name: str, rows: DataFrame, depth: str) -> DataFrame:
            return rows.select("root", F.col("user_id").alias(name), F.col("hops").alias(depth))

        asked = pairs.select(F.explode(F.array(*KEYS)).alias("user_id")).distinct()
        known = _union([t.withColumn("hops", F.lit(i)) for i, t in enumerate(levels)]).join(asked, "user_id", "left_semi")
        known = rounds.cut(known.select(roots, "user_id", "hops"))
        through = (
            pairs.join(end("user_a", known, "depth_a"), "user_a")
            .join(end("user_b", known, "depth_b"), ["user_b", "root"])
            .groupBy(*KEYS)
            .agg(F.min(F.struct((F.col("depth_a") + F.col("depth_b")).alias("hops"), "root", "depth_a", "depth_b")).alias("hub"))
        )
        reached = known.select("user_id").distinct()
        near_hub = F.col("in_a").isNotNull() | F.col("in_b").isNotNull()
        bounded = rounds.cut(
            pairs.join(through, KEYS, "left")
            .join(reached.select(F.col("user_id").alias("user_a"), F.lit(1).alias("in_a")), "user_a", "left")
            .join(reached.select(F.col("user_id").alias("user_b"), F.lit(1).alias("in_b")), "user_b", "left")
            # Where a hub reaches one end only, nothing connects them.
            .where(F.col("hub").isNotNull() | ~near_hub)
            .select(*KEYS, "hub")
        )
        light = edges.where(~F.col("user_id").isin(hubs) & ~F.col("friend_id").isin(hubs))
        active = bounded.where(~F.col("user_a").isin(hubs) & ~F.col("user_b").isin(hubs)).select(*KEYS, F.col("hub.hops").alias("most"))
        balls, met = _meet(active, light, rounds)
        direct = _union(met) if met else None
        # Each chain as two ways up a tree: from both ends to a hub, or from where two searches met to both ends.
        ways = bounded if direct is None else bounded.join(direct.select(*KEYS), KEYS, "left_anti")
        ways = ways.where("hub IS NOT NULL").select(
            *KEYS, F.lit(False).alias("met"), *[F.col("hub.root").alias(f"root_{e}") for e in "ab"], *[F.col(f"user_{e}").alias(f"at_{e}") for e in "ab"],
            *[F.col(f"hub.depth_{e}") for e in "ab"],
        )
        if direct is not None:
            ways = ways.unionByName(
                direct.select(*KEYS, F.lit(True).alias("met"), *[F.col(f"user_{e}").alias(f"root_{e}") for e in "ab"], *[F.col("at").alias(f"at_{e}") for e in "ab"],
                              F.lit(0).alias("depth_a"), F.lit(0).alias("depth_b"))
            )
        sides = [F.struct(F.lit(e).alias("side"), F.col(f"root_{e}").alias("root"), F.col(f"at_{e}").alias("at"), F.col(f"depth_{e}").alias("depth")) for e in "ab"]
        climbing = ways.select(*KEYS, "met", F.inline(F.array(*sides))).withColumn("way", F.array("at"))
        for level in reversed(range(1, max(len(levels), len(balls)))):
            steps = [balls[level].withColumnRenamed("user_id", "at")] if level < len(balls) else []
            if level < len(levels):  # whoever started this far from a hub or farther is now this far from it
                places = climbing.where(F.col("depth") >= level).select("root", "at").distinct()
                steps.append(_towards_hubs(places, hubs, levels[level - 1], edges))
            up = climbing.join(_union(steps), ["root", "at"], "left")
            climbing = rounds.cut(
                up.select(
                    *KEYS, "met", "side", "root", "depth", F.coalesce("parent", "at").alias("at"),
                    F.when(F.col("parent").isNull(), F.col("way")).otherwise(F.array_append("way", F.col("parent"))).alias("way"),
                )
            )
        way = {e: F.max(F.when(F.col("side") == e, F.col("way"))) for e in "ab"}
        joined = climbing.groupBy(*KEYS, "met").agg(way["a"].alias("a"), way["b"].alias("b"))
        first = F.when(F.col("met"), F.reverse("a")).otherwise(F.col("a"))
        second = F.when(F.col("met"), F.col("b")).otherwise(F.reverse("b"))
        chains = joined.select(*KEYS, F.concat(first, F.slice(second, 2, F.greatest(F.size(second) - 1, F.lit(0)))).alias("chain"))
        found = pairs.join(chains, KEYS, "left")
        return materialize(found.select(*KEYS, (F.size("chain") - 1).cast("bigint").alias("hops"), "chain").withColumn("hops", F.when(F.col("chain").isNotNull(), F.col("hops"))), "friend-chains")


def _meet(active: DataFrame, edges: DataFrame, rounds: RoundTables) -> tuple[list[DataFrame], list[DataFrame]]:
    """Search from both ends of the ``active`` pairs for chains of fewer than ``most`` hops (null: of any length).

    Returns the levels of the trees around the ends, and tables (user_a, user_b, at) of where two met.
    """
    active = rounds.cut(active)
    ends = F.explode(F.array(*KEYS)).alias("user_id")
    balls = [rounds.cut(active.select(ends).distinct().select(F.col("user_id").alias("root"), "user_id", F.lit(None).cast("bigint").alias("parent")))]
    met: list[DataFrame] = []
    while True:
        depth = len(balls)
        active = active.where(F.col("most").isNull() | (F.col("most") > 2 * depth - 1))
        if active.isEmpty():
            return balls, met
        # Where only a chain of 2 * depth - 1 hops would be shorter, the search from one end meets the other's last level.
        far = F.when(F.col("most") == 2 * depth, F.array("user_a")).otherwise(F.array(*KEYS))
        wanted = active.select(F.explode(far).alias("root")).distinct()
        last = balls[-1].join(wanted, "root", "left_semi")
        balls.append(rounds.cut(_grow(last, balls[-2] if depth > 1 else None, edges)))
        theirs = _union([balls[i].select(F.col("root").alias("user_b"), F.col("user_id").alias("at"), F.lit(i).alias("deep")) for i in (depth - 1, depth)])
        meeting = (
            active.join(balls[-1].select(F.col("root").alias("user_a"), F.col("user_id").alias("at")), "user_a")
            .join(theirs, ["user_b", "at"])
            .where(F.col("most").isNull() | (F.col("most") > F.col("deep") + depth))
            .groupBy(*KEYS)
            .agg(F.min(F.struct("deep", "at")).alias("m"))
        )
        met.append(rounds.cut(meeting.select(*KEYS, "m.at")))
        growing = balls[-1].select("root").distinct()
        active = rounds.cut(
            active.join(met[-1].select(*KEYS), KEYS, "left_anti")
            .join(growing.withColumnRenamed("root", "user_a"), "user_a", "left_semi")
            .join(growing.withColumnRenamed("root", "user_b"), "user_b", "left_semi")
        )

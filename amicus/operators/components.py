"""Connected components by randomised contraction, for any 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.session import RoundTables, materialize


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component): for every node that ``edges`` (a, b) names, its component's smallest node.

    Each round every node moves to whichever of itself and its neighbours comes first in a hashed
    order, the edges follow their ends, and repeats and loops go. That keeps every component in one
    piece and removes a constant share of the nodes on average, so the rounds grow with the
    logarithm of the input; they end when no edge is left. A hub costs no more than its edges: the
    neighbour is found by a partial aggregate, and each join has one row per node on one side.
    Rows with a null end and loops are ignored.
    """
    with RoundTables(edges.sparkSession, "components") as rounds:
        both = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                       F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
        left = rounds.cut(edges.where("a <> b").select(F.inline(both)).distinct())
        moves = []
        while not left.isEmpty():
            seed = F.lit(len(moves) // 2)
            first = F.min(F.struct(F.xxhash64("v", seed).alias("h"), F.col("v").alias("node")))
            own = F.struct(F.xxhash64("u", seed).alias("h"), F.col("u").alias("node"))
            move = rounds.cut(
                left.groupBy("u").agg(first.alias("low")).select("u", F.least("low", own)["node"].alias("to"))
            )
            moves.append(move)
            left = rounds.cut(
                left.join(move, "u")
                .select("v", F.col("to").alias("a"))
                .join(move.withColumnRenamed("u", "v"), "v")
                .where(F.col("a") != F.col("to"))
                .select(F.col("a").alias("u"), F.col("to").alias("v"))
                .distinct()
            )
        if not moves:
            return materialize(left.select(F.col("u").alias("node"), F.col("v").alias("component")), "labels")
        root = moves.pop()
        while moves:
            later = root.select(F.col("u").alias("to"), F.col("to").alias("root"))
            root = moves.pop().join(later, "to", "left").select("u", F.coalesce("root", "to").alias("to"))
        smallest = root.groupBy("to").agg(F.min("u").alias("component"))
        return materialize(
            root.join(smallest, "to").select(F.col("u").alias("node"), "component"), "labels"
        )

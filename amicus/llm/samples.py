"""Bounded samples of rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows, those whose hashed key comes first: the same ones at every run.

    The cut is found from hashes alone, so that no more than the sample's own rows ever travel.
    """
    order = F.xxhash64(key)
    cut = rows.select(order.alias("h")).orderBy("h").limit(n).agg(F.max("h")).first()[0]
    return rows.where(order <= F.lit(cut)).limit(n)


def first_of_each(rows: DataFrame, group: str, key: str, n: int) -> DataFrame:
    """About ``n`` rows at most, an equal share of every group, those whose hashed key comes first.

    A group with fewer rows gives all of them. Only hashes travel before the sample is known; each
    task keeps no more of a group than its share.
    """
    groups = max(rows.select(group).distinct().count(), 1)
    order = F.xxhash64(key)
    by_hash = Window.partitionBy("g").orderBy("h")
    hashes = rows.select(F.col(group).alias("g"), order.alias("h"))
    cuts = hashes.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= max(n // groups, 1)).groupBy("g").agg(F.max("h").alias("h"))
    return rows.join(F.broadcast(cuts.select(F.col("g").alias("_g"), F.col("h").alias("_h"))), (F.col(group) == F.col("_g")) & (order <= F.col("_h"))).drop("_g", "_h")

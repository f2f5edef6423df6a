"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

Within each source, rows are ranked in a seeded random order. Sorting all rows by their fractional
rank (rank over the source's size) spreads every source evenly over the whole order, and cutting
that order into equal stretches gives each shard its share of every source, to within a row or two.

Ranks are global, but no task sees a whole source: rows are bucketed by their place in the order,
small counts per bucket give each bucket's first rank, and only buckets are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(share: Column, buckets: int) -> Column:
    return F.least(F.floor(share * buckets), F.lit(buckets - 1)).cast("int")


def interleave(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 17,
    bucket_rows: int = 20_000,
) -> DataFrame:
    """Columns ``row`` (a struct of all columns), ``position`` (from 0, gapless) and ``total``.

    Null sources form a source of their own. The random order depends on the seed, key and text,
    so rows that tie are equal in both and may trade places.
    """
    total = docs.count()
    buckets = max(1, -(-total // bucket_rows))
    name = F.col(f"`{source}`").cast("string")
    order = F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("stratum"),
        order.alias("order"),
    ).withColumn("bucket", _bucket(F.col("order") / F.lit(2.0**64) + 0.5, buckets))

    whole = Window.partitionBy("stratum")
    before = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("stratum", "bucket").count().select(
        "stratum",
        "bucket",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(whole).alias("size"),
    )
    ranked = (
        rows.withColumn("rank", F.row_number().over(Window.partitionBy("stratum", "bucket").orderBy("order")))
        .join(starts, ["stratum", "bucket"])
        .select("row", "order", "stratum", ((F.col("start") + F.col("rank") - 0.5) / F.col("size")).alias("share"))
        .withColumn("slice", _bucket(F.col("share"), buckets))
    )
    # The rank and start of a row decide its slice, so slices can be counted without the rows.
    share = F.explode(F.sequence(F.lit(1), F.col("count")))
    counted = (
        rows.groupBy("stratum", "bucket").count().join(starts, ["stratum", "bucket"])
        .select("start", "size", share.alias("rank"))
        .groupBy(_bucket((F.col("start") + F.col("rank") - 0.5) / F.col("size"), buckets).alias("slice"))
        .count()
    )
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    firsts = counted.select("slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("slice").orderBy("share", "order", "stratum"))
    return (
        ranked.withColumn("place", place)
        .join(firsts, "slice")
        .select("row", (F.col("first") + F.col("place") - 1).alias("position"), F.lit(total).alias("total"))
    )


def assign_shards(docs: DataFrame, shards: int = 8, **columns) -> DataFrame:
    """Columns ``row``, ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes in rows are at most one apart. An empty table gives an empty result.
    """
    placed = interleave(docs, **columns)
    shard = F.expr(f"cast(position * {shards} div total as int)")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select("row", "shard", (F.col("position") - first).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 8, **columns) -> DataFrame:
    """``docs`` with columns ``shard`` and ``slot``, which replace columns of those names."""
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return assign_shards(docs, shards, **columns).select(*kept, "shard", "slot")

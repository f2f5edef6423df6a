"""What two sets have in common, for many pairs of sets at once.

Sets come as rows (id, member). They are kept as arrays, cut by a hash of the member into parts of
about ``PART`` members, so that a set may be of any size. Of each pair the smaller set travels to
the larger one, as one row for each part it meets there, not as one row for each member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = 1024


def _parts(size: Column) -> Column:
    """Number of parts of a set, a power of two: the parts of a smaller set then divide into those of a larger."""
    return F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(size / PART, F.lit(1.0))))).cast("bigint")


def _part_of(member: Column, parts: Column) -> Column:
    return F.pmod(F.xxhash64(member), parts)


def shared_members(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the members that their sets share, as arrays ``shared``.

    ``pairs`` holds (smaller, larger, larger_size, ...) and ``sets`` the different rows (id, member). A pair
    comes once for each part of the larger set with shared members, and not at all when there are none.
    """
    sizes = sets.groupBy("id").agg(_parts(F.count(F.lit(1))).alias("parts")).where(F.col("parts") > 1)
    cut = (
        sets.join(sizes, "id", "left")
        .select("id", F.when(F.col("parts").isNull(), 0).otherwise(_part_of(F.col("member"), F.col("parts"))).alias("part"), "member")
        .groupBy("id", "part")
        .agg(F.collect_list("member").alias("members"))
    )
    kept = [c for c in pairs.columns if c not in ("smaller", "larger_size")]
    parts = _parts(F.col("larger_size"))
    met = F.array_distinct(F.transform("members", lambda m: _part_of(m, F.col("parts"))))
    sent = (
        pairs.withColumn("parts", parts)
        .join(cut.select(F.col("id").alias("smaller"), "members"), "smaller")
        .select(*kept, "members", "parts", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(met)).alias("part"))
        .select(
            *kept, "part",
            F.when(F.col("parts") == 1, F.col("members"))
            .otherwise(F.filter("members", lambda m: _part_of(m, F.col("parts")) == F.col("part")))
            .alias("members"),
        )
    )
    theirs = cut.select(F.col("id").alias("larger"), "part", F.col("members").alias("theirs"))
    shared = sent.join(theirs, ["larger", "part"]).select(*kept, F.array_intersect("theirs", "members").alias("shared"))
    return shared.where(F.size("shared") > 0)

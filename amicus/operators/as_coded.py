"""The original mutual-friend jobs' behaviour on irregular adjacency text, reproduced exactly.

The original first two jobs key every friend listed on a line by the ordered pair (line's user,
friend) and send the whole line's list with it; a pair's result is the intersection of every list
that reached it. On irregular input that differs from the cleaned-graph answer:
    * a one-sided friendship brings one list, which is returned whole (the partner included);
    * a self-listing user forms the pair (u, u);
    * a user spread over several lines brings several lists, all intersected;
    * a line without a list yields a single-id record that the counting job scores 1.

Lines the original would crash on (non-numeric ids) are left out, as the parsers reject them.
Of a pair's lines only the shortest is sent to the others, see :mod:`amicus.operators.overlap`. Lines
and ids that are repeated count once, which changes nothing because intersecting a set with itself
is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.functions.text import rows_where
from amicus.operators.graph import empty_ids
from amicus.operators.overlap import shared_members
from amicus.operators.ranking import top_k_of_largest

PAIR = ["user_a", "user_b"]


def coded_lines(classified: DataFrame) -> DataFrame:
    """Accepted lines as (line_key, user_id, items), each different line once with the different ids it lists."""
    keyed = classified.withColumn("line_key", F.unhex(F.md5("line")))
    accepted = rows_where(keyed, F.col("reason").isNull(), ["line_key", "user_id", "friend_ids"])
    return accepted.dropDuplicates(["line_key"]).select(
        "line_key", "user_id", F.array_distinct("friend_ids").alias("items")
    )


def _pair_lines(lines: DataFrame, least: int = 0) -> DataFrame:
    """(user_a, user_b, lines): the keys and sizes of the lines that reach each pair, the shortest first.

    With ``least``, only pairs that no line with fewer ids reaches.
    """
    u, s = F.col("user_id"), F.col("s")
    listed = lines.select("line_key", "user_id", F.size("items").alias("size"), F.explode("items").alias("s"))
    if least:
        # A short line rules out the pairs it reaches, which matters where a long line may reach them too.
        long, short = listed.where(F.col("size") >= least), listed.where(F.col("size") < least)
        heads = lines.where(F.size("items") >= least).select("user_id").distinct()
        listed = long.unionByName(short.join(heads, "user_id", "left_semi")).unionByName(
            short.join(heads.withColumnRenamed("user_id", "s"), "s", "left_semi")
        )
    reached = listed.select(F.least(u, s).alias("user_a"), F.greatest(u, s).alias("user_b"), "size", "line_key")
    by_size = F.sort_array(F.collect_list(F.struct("size", "line_key")))
    pairs = reached.repartition(*PAIR).groupBy(*PAIR).agg(by_size.alias("lines"))
    return pairs.where(F.col("lines")[0]["size"] >= least) if least else pairs


def _in_all_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """(user_a, user_b, mutual) for pairs with several lines: the ids on all of them, null when there are none."""
    pairs = pairs.where(F.size("lines") > 1)
    n_others = F.size("lines") - 1
    meetings = pairs.select(
        *PAIR, n_others.alias("n_others"), F.col("lines")[0]["line_key"].alias("smaller"),
        F.explode(F.slice("lines", F.lit(2), n_others)).alias("other"),
    ).select(*PAIR, "n_others", "smaller", F.col("other.line_key").alias("larger"), F.col("other.size").alias("larger_size"))
    members = lines.select(F.col("line_key").alias("id"), F.explode("items").alias("member"))
    found = shared_members(meetings, members).groupBy(*PAIR).agg(
        F.max("n_others").alias("n_others"), F.array_sort(F.flatten(F.collect_list("shared"))).alias("found")
    )
    # Each other line brings an id at most once: one that all of them bring is there again n_others - 1 places on.
    last = F.col("n_others") - 1
    mutual = F.when(last == 0, F.col("found")).otherwise(
        F.filter("found", lambda w, i: F.get(F.col("found"), i + last) == w)
    )
    return pairs.select(*PAIR).join(found.select(*PAIR, mutual.alias("mutual")), PAIR, "left")


def mutual_friends_as_coded(lines: DataFrame) -> DataFrame:
    """(user_a, user_b, mutual) for every pair key the original job forms, self pairs included."""
    pairs = _pair_lines(lines)
    alone = pairs.where(F.size("lines") == 1).select(*PAIR, F.col("lines")[0]["line_key"].alias("line_key"))
    whole = alone.join(lines, "line_key").select(*PAIR, F.array_sort("items").alias("mutual"))
    several = _in_all_lines(pairs, lines)
    return several.select(*PAIR, F.coalesce("mutual", empty_ids()).alias("mutual")).unionByName(whole)


def mutual_friend_counts_as_coded(lines: DataFrame, least: int = 0) -> DataFrame:
    """(user_a, user_b, n_mutual) as the original counting job scores them.

    Single-id records of list-less lines appear with user_b NULL and a count of 1. With ``least``, pairs
    that a line with fewer ids reaches are left out: they score less than that.
    """
    pairs = _pair_lines(lines, least)
    alone = pairs.where(F.size("lines") == 1).select(*PAIR, F.col("lines")[0]["size"].cast("bigint").alias("n_mutual"))
    several = _in_all_lines(pairs, lines).select(
        *PAIR, F.size(F.coalesce("mutual", empty_ids())).cast("bigint").alias("n_mutual")
    )
    singles = (
        lines.where(F.size("items") == 0)
        .select(F.col("user_id").alias("user_a"))
        .distinct()
        .select("user_a", F.lit(None).cast("bigint").alias("user_b"), F.lit(1).cast("bigint").alias("n_mutual"))
    )
    return several.unionByName(alone).unionByName(singles)


def top_mutual_friend_pairs_as_coded(lines: DataFrame, k: int = 10) -> DataFrame:
    """The original counting job's top k, ties broken by user_a then user_b (single ids last).

    The pairs of long lines are scored first, and those of shorter ones as long as they could be among the k.
    """
    order = [F.desc("n_mutual"), F.asc("user_a"), F.asc_nulls_last("user_b")]

    def best(least: int) -> DataFrame:
        return mutual_friend_counts_as_coded(lines, least).orderBy(*order).limit(k)

    return top_k_of_largest(best, lines.select(F.size("items").alias("size")), "n_mutual", k).orderBy(*order)

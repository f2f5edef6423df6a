"""News passed from friend to friend while friendships begin and end."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.operators.graph import pair_edges
from amicus.session import RoundTables, materialize


def earliest_arrival(users: DataFrame, periods: DataFrame, source: int, start: datetime, hours: int = 24) -> DataFrame:
    """(user_id, heard_at): when news that ``source`` has at ``start`` can first reach each user.

    Passing it on takes ``hours``, all of which one period of friendship must cover; users may wait
    before they pass it on. ``periods`` are those of :func:`amicus.operators.history.friendship_periods`.
    Users whom the news never reaches have no row; without the source in ``users`` there are none.

    Whoever hears earlier can do all that a later hearer can, so one time per user is enough. Each
    round, only users who just heard, or heard earlier than known, tell their friends.
    """
    takes = F.lit(hours * 3_600_000_000)
    spark = periods.sparkSession
    with RoundTables(spark, "news") as rounds:
        meetings = rounds.cut(
            pair_edges(periods, "friends_from", "friends_until").select(
                "user_id",
                "friend_id",
                F.unix_micros("friends_from").alias("begins"),
                F.unix_micros("friends_until").alias("ends"),
            )
        )
        began = F.unix_micros(F.lit(start.isoformat()).cast("timestamp"))
        first = users.where(F.col("user_id") == source).select("user_id").distinct()
        heard = rounds.cut(first.select("user_id", began.alias("at"), F.lit(True).alias("news")))
        while not heard.where("news").isEmpty():
            told_at = F.greatest("at", "begins") + takes  # greatest() skips a null beginning
            told = (
                meetings.join(heard.where("news").select("user_id", "at"), "user_id")
                .where(F.col("ends").isNull() | (F.col("ends") >= told_at))
                .groupBy(F.col("friend_id").alias("user_id"))
                .agg(F.min(told_at).alias("told"))
            )
            earlier = F.col("told").isNotNull() & (F.col("at").isNull() | (F.col("told") < F.col("at")))
            heard = rounds.cut(
                heard.select("user_id", "at")
                .join(told, "user_id", "full")
                .select("user_id", F.least("at", "told").alias("at"), earlier.alias("news"))
            )
        return materialize(heard.select("user_id", F.timestamp_micros("at").alias("heard_at")), "news-arrivals")

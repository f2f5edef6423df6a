"""Mutual friends as a stream: every batch of friendship changes updates a stored table of counts.

The table is a whole copy and the changed rows of every later batch; now and then they are put
together into a new whole copy. A batch is stored under its number and counts only once it is complete,
so one that runs again after a stop changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amicus.operators.live_counts import KEYS, changed_counts, first_counts
from amicus.session import RoundTables
from amicus.sources.versions import complete_batches, write_batch

WHOLE_EVERY = 20


def stored_counts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The stored table after its last complete batch, or after the last one ``before`` a number.

    Ended friendships stay in it with their last change, so that older changes can't revive them.
    """
    last = float("inf") if before is None else before
    wholes = {n: path for n, path in complete_batches(spark, f"{root}/whole").items() if n < last}
    start = max(wholes)
    later = {n: path for n, path in complete_batches(spark, f"{root}/changed").items() if start < n < last}
    counts = spark.read.parquet(wholes[start])
    if not later:
        return counts
    values = [c for c in counts.columns if c not in KEYS]
    log = reduce(DataFrame.unionByName, [spark.read.parquet(path).withColumn("batch", F.lit(n)) for n, path in later.items()])
    latest = log.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "batch").alias("r")).select(*KEYS, "r.*")
    return counts.join(latest.select(*KEYS), KEYS, "left_anti").unionByName(latest)


def live_counts_query(
    pairs: DataFrame, changes: DataFrame, root: str, once: bool = True
) -> StreamingQuery:
    """Keep the counts in ``root`` up to date with a stream of raw ``changes``, starting from the friends ``pairs``."""
    spark = pairs.sparkSession
    if not complete_batches(spark, f"{root}/whole"):
        write_batch(first_counts(pairs), f"{root}/whole", -1)

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        if number not in complete_batches(session, f"{root}/changed"):
            with RoundTables(session, "live-counts") as rounds:
                write_batch(changed_counts(stored_counts(session, root, number), batch, rounds), f"{root}/changed", number)
        if number % WHOLE_EVERY == WHOLE_EVERY - 1 and number not in complete_batches(session, f"{root}/whole"):
            write_batch(stored_counts(session, root, number + 1), f"{root}/whole", number)

    writer = changes.writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/_checkpoint")
    return (writer.trigger(availableNow=True) if once else writer).start()


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """(user_a, user_b, n_mutual) of all pairs who are friends after the last complete batch."""
    return stored_counts(spark, root).where("is_friend").select(*KEYS, "n_mutual")

"""The friendship change feed as a stream: deduplication with bounded state and hourly counts.

The feed arrives in receipt order. Copies of a change arrive within minutes of the original, so
deduplication keeps each change_id only as long as the watermark allows, and state stays
bounded. Hourly windows of changed_at are appended once the two-hour watermark passes them;
changes received more than two hours after they happened are set aside as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amicus.operators import changes as c
from amicus.sources.tables import FRIENDSHIP_CHANGE_SCHEMA

LATENESS = "2 hours"
COPY_WINDOW = "1 hour"


def read_change_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of change rows from parquet files arriving in ``folder`` (declared layout)."""
    reader = spark.readStream.schema(FRIENDSHIP_CHANGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def deduplicated_changes(stream: DataFrame) -> DataFrame:
    """Clean changes, each change_id once, with state bounded by a watermark on received_at."""
    unique = stream.withWatermark("received_at", COPY_WINDOW).dropDuplicatesWithinWatermark(["change_id"])
    return c.clean_changes(unique)


def clean_changes_query(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each clean change once to a parquet table."""
    writer = (
        deduplicated_changes(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_activity_stream(stream: DataFrame) -> DataFrame:
    """Adds and removes per event-time hour; each window is emitted once it is final."""
    unique = stream.withWatermark("changed_at", LATENESS).dropDuplicates(["change_id", "changed_at"])
    kept = c.clean_changes(unique).where(~c.is_late())
    return (
        kept.groupBy(F.window("changed_at", "1 hour").alias("w"))
        .agg(
            F.count(F.when(F.col("action") == c.ADD, 1)).alias("adds"),
            F.count(F.when(F.col("action") == c.REMOVE, 1)).alias("removes"),
        )
        .select(F.col("w.start").alias("window_start"), "adds", "removes")
    )


def hourly_activity_query(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append final hourly windows to a parquet table."""
    writer = (
        hourly_activity_stream(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_changes_query(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append late changes (all actions) with their delay to a side table, each change_id once."""
    unique = stream.withWatermark("received_at", COPY_WINDOW).dropDuplicatesWithinWatermark(["change_id"])
    late = unique.where(c.is_late()).select(
        "change_id", "user_id", "friend_id", "changed_at", "received_at",
        c.delay_seconds().alias("delay_seconds"),
    )
    writer = late.writeStream.format("parquet").outputMode("append").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by one of the streaming queries."""
    return spark.read.parquet(path)

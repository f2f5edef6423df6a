"""Streaming rating jobs: review lines arrive as files in a folder and results stay current.

Each job runs two streaming queries over the same review stream:
    * quarantine: rejected lines with their reasons, appended through the file sink (exactly
      once: the sink's own log records which batches were committed);
    * results: a stateful aggregation whose state lives in the checkpoint, written per batch
      through :mod:`amicus.streaming.sinks` so a restarted job neither loses nor repeats a line.
Identical lines in the input are distinct rows and each counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amicus.functions.text import rows_where
from amicus.operators import ratings as r
from amicus.sources.reviews import REVIEW_COLUMNS, classify_review_lines
from amicus.sources.tables import LINE_SCHEMA
from amicus.streaming import sinks


def read_line_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of ``line`` rows from parquet files arriving in ``folder`` (declared layout)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass
class StreamPaths:
    """Output and checkpoint locations of one streaming job."""

    root: str

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _start(writer, paths: StreamPaths, name: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", paths.checkpoint(name))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def quarantine_query(lines: DataFrame, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Append rejected review lines with reasons to ``paths.quarantine``."""
    rejected = rows_where(classify_review_lines(lines), F.col("reason").isNotNull(), ["line", "reason"])
    writer = rejected.writeStream.format("parquet").outputMode("append").option("path", paths.quarantine)
    return _start(writer, paths, "quarantine", once)


def _accepted(lines: DataFrame) -> DataFrame:
    return rows_where(classify_review_lines(lines), F.col("reason").isNull(), REVIEW_COLUMNS)


def _running_mean(reviews: DataFrame, key: str) -> DataFrame:
    return reviews.groupBy(key).agg(
        F.sum("stars").alias("stars_sum"), F.count(F.lit(1)).alias("n_reviews")
    )


def business_ratings_queries(lines: DataFrame, paths: StreamPaths, once: bool = True) -> list[StreamingQuery]:
    """Keep every business's (sum, count) current in an upsert log keyed by business_id."""
    updates = _running_mean(_accepted(lines), "business_id")
    writer = updates.writeStream.outputMode("update").foreachBatch(sinks.upsert_writer(paths.results))
    return [quarantine_query(lines, paths, once), _start(writer, paths, "results", once)]


def current_business_ratings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The business ratings table as of the last committed batch."""
    t = sinks.read_upsert_log(spark, paths.results, ["business_id"])
    return t.select(
        "business_id",
        (F.col("stars_sum") / F.col("n_reviews")).alias("avg_stars"),
        F.col("n_reviews").cast("bigint"),
    )


def user_locality_queries(
    lines: DataFrame, businesses: DataFrame, paths: StreamPaths, text: str = "palo alto", once: bool = True
) -> list[StreamingQuery]:
    """Keep each user's (sum, count) over the locality's businesses current, keyed by user_id.

    The business table is static and read whole; its lower-cased matching ids form the build
    side of a stream-static semi join.
    """
    keys = r.locality_keys(businesses, text)
    counted = (
        _accepted(lines)
        .withColumn("business_key", F.lower("business_id"))
        .join(keys, "business_key", "left_semi")
    )
    updates = _running_mean(counted, "user_id")
    writer = updates.writeStream.outputMode("update").foreachBatch(sinks.upsert_writer(paths.results))
    return [quarantine_query(lines, paths, once), _start(writer, paths, "results", once)]


def current_user_ratings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each user's locality mean as of the last committed batch."""
    t = sinks.read_upsert_log(spark, paths.results, ["user_id"])
    return t.select("user_id", (F.col("stars_sum") / F.col("n_reviews")).alias("avg_stars"))


def top_rated_queries(
    lines: DataFrame, businesses: DataFrame, paths: StreamPaths, k: int = 10, once: bool = True
) -> list[StreamingQuery]:
    """Rewrite the whole top k after every batch from the complete per-business aggregate."""
    records = r.dedupe_businesses(businesses)

    def top(batch: DataFrame) -> DataFrame:
        means = batch.select(
            "business_id", (F.col("stars_sum") / F.col("n_reviews")).alias("avg_stars")
        )
        return (
            records.join(means, "business_id", "left")
            .select(
                "business_id", "address", "categories",
                F.coalesce("avg_stars", F.lit(0.0)).alias("avg_stars"),
            )
            .orderBy(F.desc("avg_stars"), "business_id")
            .limit(k)
            .coalesce(1)
        )

    totals = _running_mean(_accepted(lines), "business_id")
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        sinks.snapshot_writer(paths.results, top)
    )
    return [quarantine_query(lines, paths, once), _start(writer, paths, "results", once)]


def current_top_rated(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest top list, in rank order."""
    return sinks.read_snapshot(spark, paths.results).orderBy(F.desc("avg_stars"), "business_id")


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger; raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))

"""Exactly-once result tables for streaming jobs, built on foreachBatch and batch ids.

An *upsert log* stores each micro-batch's updated rows under ``batch_id=N``. A batch that runs
again after a failure (Spark replays it with the same id and the same input) overwrites its own
folder, so nothing is counted twice; the current table takes, per key, the row of the latest
batch. A *snapshot table* stores a whole result per batch (for example a top ten) and is read from its
latest complete batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def upsert_writer(root: str):
    """A foreachBatch function appending a batch's rows to the upsert log at ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(root, batch_id))

    return write


def snapshot_writer(root: str, build):
    """A foreachBatch function writing ``build(batch)`` as the complete result of that batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(_batch_path(root, batch_id))

    return write


def read_upsert_log(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an upsert log: per key, the row of the greatest batch id."""
    log = spark.read.parquet(root)
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    latest = log.groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete snapshot of a snapshot table."""
    log = spark.read.parquet(root)
    last = log.agg(F.max(BATCH)).first()[0]
    return log.where(F.col(BATCH) == F.lit(last)).drop(BATCH)

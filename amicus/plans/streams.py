"""Streaming queries over a folder of tables: the review_lines table is read as a file stream.

Each function runs its streaming job to the end of the available input (an available-now
trigger) and returns the job's current result table. Outputs and checkpoints lie in a folder under the
shared checkpoint folder that follows from the input: a run that was stopped goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amicus.plans import inputs
from amicus.sources import ADJACENCY_LINES, BUSINESS_LINES, FRIENDSHIP_CHANGES, REVIEW_LINES
from amicus.sources.tables import table_files
from amicus.streaming import mutual
from amicus.streaming import reviews as sr
from amicus.streaming.changes import read_change_stream

LOCALITY = "palo alto"


def _review_stream(spark: SparkSession, folder: str) -> DataFrame:
    return sr.read_line_stream(spark, table_files(folder, REVIEW_LINES))


def stream_business_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Business means kept current while review lines stream in."""
    paths = sr.StreamPaths(inputs.kept_folder(spark, "stream-business-ratings", folder, REVIEW_LINES))
    sr.run_to_end(sr.business_ratings_queries(_review_stream(spark, folder), paths))
    return sr.current_business_ratings(spark, paths)


def stream_user_ratings_in_locality(spark: SparkSession, folder: str) -> DataFrame:
    """The locality job run continuously against the static business table."""
    paths = sr.StreamPaths(inputs.kept_folder(spark, "stream-user-ratings", folder, REVIEW_LINES, BUSINESS_LINES))
    sr.run_to_end(
        sr.user_locality_queries(_review_stream(spark, folder), inputs.businesses(spark, folder), paths, LOCALITY)
    )
    return sr.current_user_ratings(spark, paths)


def stream_top_rated_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """The top ten businesses rewritten after every batch of review lines."""
    paths = sr.StreamPaths(inputs.kept_folder(spark, "stream-top-rated", folder, REVIEW_LINES, BUSINESS_LINES))
    sr.run_to_end(sr.top_rated_queries(_review_stream(spark, folder), inputs.businesses(spark, folder), paths))
    return sr.current_top_rated(spark, paths)




def live_mutual_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual friends of every pair of friends, kept up to date while the change feed streams in."""
    root = inputs.kept_folder(spark, "live-mutual-counts", folder, ADJACENCY_LINES, FRIENDSHIP_CHANGES)
    changes = read_change_stream(spark, table_files(folder, FRIENDSHIP_CHANGES))
    sr.run_to_end([mutual.live_counts_query(inputs.Graph.read(spark, folder).pairs, changes, root)])
    return mutual.current_counts(spark, root)

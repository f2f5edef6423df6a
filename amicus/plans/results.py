"""Queries exercising the tab-separated result layout: writing a result and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amicus.plans import graph, ratings
from amicus.session import scratch_path
from amicus.sources import read_tab_separated, read_text_lines, write_tab_separated

MUTUAL_COUNT_LAYOUT = "user_a bigint, user_b bigint, n_mutual bigint"
RATED_LAYOUT = "business_id string, address string, categories string, avg_stars double"


def write_tab_separated_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write every friendship's mutual-friend count as text under the shared folder; return the lines."""
    out = scratch_path(spark, "mutual-friend-counts-text")
    write_tab_separated(graph.mutual_friend_counts(spark, folder), out, "errorifexists")
    return read_text_lines(spark, out)


def read_tab_separated_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write business ratings with details as text, then load them back as typed rows."""
    out = scratch_path(spark, "business-ratings-text")
    write_tab_separated(ratings.business_ratings_with_details(spark, folder), out, "errorifexists")
    return read_tab_separated(spark, out, RATED_LAYOUT)

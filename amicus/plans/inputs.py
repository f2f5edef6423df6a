"""Parsed relations of a folder of input tables, built lazily as DataFrame plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amicus.operators import graph
from amicus.session import job_folder, materialize
from amicus.sources import (
    ADJACENCY_LINES,
    BUSINESS_LINES,
    FRIENDSHIP_CHANGES,
    PAIR_REQUESTS,
    REVIEW_LINES,
    SIGNUP_LINES,
    accepted_adjacency_lines,
    listed_edges,
    listing,
    parse_businesses,
    parse_reviews,
    read_table,
)
from amicus.sources.tables import table_path
from amicus.sources.versions import write_version


class Graph:
    """The friendship graph of an adjacency_lines table in edge form.

    The optimizer prunes and filters each use of a relation in its own way, so a query that uses several
    would parse the text for each of them. With ``stored`` the text is parsed once, and the
    distinct listings are kept as a table that all the relations read.
    """

    def __init__(self, lines: DataFrame, stored: bool = False):
        self.lines = lines
        self.accepted = accepted_adjacency_lines(lines)
        self.listing = materialize(listing(self.accepted), "listing") if stored else listing(self.accepted)
        self.listed = listed_edges(self.listing)
        self.pairs = graph.friend_pairs(self.listed)
        self.edges = graph.pair_edges(self.pairs)
        self.users = graph.graph_users(self.listing)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, stored: bool = False) -> "Graph":
        return cls(read_table(spark, folder, ADJACENCY_LINES), stored)


def kept_folder(spark: SparkSession, job: str, folder: str, *tables: str) -> str:
    """The folder that a job over these tables keeps from run to run, see :func:`amicus.session.job_folder`."""
    return job_folder(spark, job, *[table_path(folder, t) for t in tables])


def kept(rows: DataFrame, job: str, folder: str, *tables: str) -> DataFrame:
    """``rows`` stored in the job's folder, in place of what an earlier run stored there, and read back."""
    return write_version(rows, kept_folder(rows.sparkSession, job, folder, *tables))


def adjacency_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ADJACENCY_LINES)


def signup_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SIGNUP_LINES)


def review_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVIEW_LINES)


def business_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BUSINESS_LINES)


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return parse_reviews(review_lines(spark, folder))


def businesses(spark: SparkSession, folder: str) -> DataFrame:
    return parse_businesses(business_lines(spark, folder))


def friendship_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FRIENDSHIP_CHANGES)


def pair_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAIR_REQUESTS)

"""Loading queries: parsed tables, their quarantines and the validation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amicus import sources
from amicus.plans import inputs


def parse_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user heading an accepted adjacency line, with its merged friend list."""
    return sources.parse_adjacency(inputs.Graph.read(spark, folder).listing)


def parse_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review rows from accepted review lines."""
    return inputs.reviews(spark, folder)


def parse_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Typed business rows from accepted business lines."""
    return inputs.businesses(spark, folder)


def adjacency_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected adjacency lines with their reasons."""
    return sources.adjacency_line_errors(inputs.adjacency_lines(spark, folder))


def review_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected review lines with their reasons."""
    return sources.review_line_errors(inputs.review_lines(spark, folder))


def business_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected business lines with their reasons."""
    return sources.business_line_errors(inputs.business_lines(spark, folder))


def line_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected line counts per input table and reason."""
    return sources.line_quality_summary(
        inputs.adjacency_lines(spark, folder),
        inputs.review_lines(spark, folder),
        inputs.business_lines(spark, folder),
    )

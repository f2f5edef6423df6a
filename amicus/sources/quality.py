"""Validation report: accepted and rejected line counts per input and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.sources.adjacency import classify_adjacency_lines
from amicus.sources.businesses import classify_business_lines
from amicus.sources.reviews import classify_review_lines


def _outcomes(classified: DataFrame, source: str) -> DataFrame:
    return classified.select(
        F.lit(source).alias("source"),
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"),
    )


def line_quality_summary(
    adjacency_lines: DataFrame, review_lines: DataFrame, business_lines: DataFrame
) -> DataFrame:
    """One row per (source, outcome) with the number of lines, repeats counted."""
    outcomes = (
        _outcomes(classify_adjacency_lines(adjacency_lines), "adjacency_lines")
        .unionByName(_outcomes(classify_review_lines(review_lines), "review_lines"))
        .unionByName(_outcomes(classify_business_lines(business_lines), "business_lines"))
    )
    return outcomes.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("n_lines"))

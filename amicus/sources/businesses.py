"""Business text: ``BUSINESS_ID::ADDRESS::CATEGORIES[::...]``.

A line splits on ``::`` and trailing empty fields are dropped. It is rejected as ``blank`` (empty
or white space only) or ``too_few_fields`` (fewer than two fields). Values are kept exactly as
written: no trimming, case kept, a tab inside a field stays, categories is not split. A missing
categories field becomes ''. Fields past the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.functions.text import is_blank, rows_where, split_fields

BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"

BUSINESS_COLUMNS = ["business_id", "address", "categories"]


def classify_business_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and the three business columns."""
    parsed = lines.select("line", split_fields(F.col("line"), "::").alias("_f"))
    f = F.col("_f")
    reason = F.when(is_blank(F.col("line")), F.lit(BLANK)).when(F.size(f) < 2, F.lit(TOO_FEW_FIELDS))
    return parsed.select(
        "line",
        reason.alias("reason"),
        F.get(f, 0).alias("business_id"),
        F.get(f, 1).alias("address"),
        F.coalesce(F.get(f, 2), F.lit("")).alias("categories"),
    )


def parse_businesses(lines: DataFrame) -> DataFrame:
    """Typed business rows, one per accepted line, repeated lines kept."""
    return rows_where(classify_business_lines(lines), F.col("reason").isNull(), BUSINESS_COLUMNS)


def business_line_errors(lines: DataFrame) -> DataFrame:
    """Quarantine: every rejected line occurrence with its reason."""
    return rows_where(classify_business_lines(lines), F.col("reason").isNotNull(), ["line", "reason"])

"""Review text: ``REVIEW_ID::USER_ID::BUSINESS_ID::STARS[::...]``.

A line splits on ``::`` and trailing empty fields are dropped. It is rejected as ``blank`` (empty
or white space only), ``too_few_fields`` (fewer than four fields) or ``bad_number`` (the stripped
fourth field is not a plain decimal: optional sign, digits, optional fraction). Fields past the
fourth are ignored; ids keep their case and spaces. REVIEW_ID is not a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.functions.text import is_blank, rows_where, split_fields, strip_ws

BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars"]

_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def classify_review_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and the four typed review columns.

    Built as a chain of projections so that every intermediate value is computed once per line.
    """
    fields = lines.select("line", split_fields(F.col("line"), "::").alias("_f"))
    stars = fields.select("line", "_f", strip_ws(F.get(F.col("_f"), 3)).alias("_s"))
    typed = stars.select(
        "line",
        "_f",
        F.when(F.regexp_like("_s", F.lit(_PLAIN_DECIMAL)), F.col("_s").try_cast("double")).alias("_stars"),
    )
    f = F.col("_f")
    reason = (
        F.when(is_blank(F.col("line")), F.lit(BLANK))
        .when(F.size(f) < 4, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_stars").isNull(), F.lit(BAD_NUMBER))
    )
    return typed.select(
        "line",
        reason.alias("reason"),
        F.get(f, 0).alias("review_id"),
        F.get(f, 1).alias("user_id"),
        F.get(f, 2).alias("business_id"),
        F.col("_stars").alias("stars"),
    )


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Typed review rows, one per accepted line, repeated lines kept."""
    return rows_where(classify_review_lines(lines), F.col("reason").isNull(), REVIEW_COLUMNS)


def review_line_errors(lines: DataFrame) -> DataFrame:
    """Quarantine: every rejected line occurrence with its reason."""
    return rows_where(classify_review_lines(lines), F.col("reason").isNotNull(), ["line", "reason"])

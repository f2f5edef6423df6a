"""Adjacency-list text: ``USER<TAB>F1,F2,...``.

A line splits at its first tab into USER and LIST (no tab: LIST is empty). LIST splits on commas;
a single empty item at the very end (a trailing comma) is ignored, and an empty LIST names nobody.
USER and every item, with surrounding white space removed, must be decimal digits below 2^63.
Rejected lines get a reason: ``blank`` (empty or white space only) or ``bad_number``.

Two relations come out of the accepted lines:
    * ``listed_edges``: (user_id, friend_id), one row per distinct id a user names on any of its
      lines, self excluded. This is L(u) in edge form, the representation every graph operator
      works on, so that no operator needs a whole friend list in one row.
    * ``parse_adjacency``: one row per user with the sorted array of its listed friends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.functions.text import (
    id_list_is_well_formed,
    id_list_values,
    ids_fit,
    is_blank,
    rows_where,
    spaces_for_whitespace,
    strip_ws,
)

BLANK = "blank"
BAD_NUMBER = "bad_number"


def classify_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted), ``user_id`` and ``friend_ids`` to a ``line`` table.

    Built as a chain of projections so that every intermediate value is computed once per line.
    """
    parts = lines.select("line", F.split(F.col("line"), "\t", 2).alias("_p"))
    split = parts.select(
        "line",
        strip_ws(F.get(F.col("_p"), 0)).alias("_head"),
        spaces_for_whitespace(F.coalesce(F.get(F.col("_p"), 1), F.lit(""))).alias("_list"),
    )
    typed = split.select(
        "line",
        F.when(F.regexp_like("_head", F.lit(r"^[0-9]+$")), F.col("_head").try_cast("bigint")).alias("_user"),
        "_list",
        F.when(id_list_is_well_formed(F.col("_list")), id_list_values(F.col("_list"))).alias("_ids"),
    )
    checked = typed.select(
        "line",
        F.when(is_blank(F.col("line")), F.lit(BLANK))
        .when(
            F.col("_user").isNull() | F.col("_ids").isNull() | ~ids_fit(F.col("_list"), F.col("_ids")),
            F.lit(BAD_NUMBER),
        )
        .alias("reason"),
        "_user",
        "_ids",
    )
    accepted = F.col("reason").isNull()
    return checked.select(
        "line",
        "reason",
        F.when(accepted, F.col("_user")).alias("user_id"),
        F.when(accepted, F.col("_ids")).alias("friend_ids"),
    )


def adjacency_line_errors(lines: DataFrame) -> DataFrame:
    """Quarantine: every rejected line occurrence with its reason."""
    classified = classify_adjacency_lines(lines)
    return rows_where(classified, F.col("reason").isNotNull(), ["line", "reason"])


def accepted_adjacency_lines(lines: DataFrame) -> DataFrame:
    """One row per accepted line: ``user_id`` and the ids it names, as written (repeats kept)."""
    classified = classify_adjacency_lines(lines)
    return rows_where(classified, F.col("reason").isNull(), ["user_id", "friend_ids"])


def listing(accepted: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id) over accepted lines; friend_id NULL for a line naming nobody.

    Every graph relation (heads, L, pairs, users) derives from this one aggregate, so a query
    that needs several of them scans and parses the adjacency text once and reuses the exchange.
    """
    return accepted.select("user_id", F.explode_outer("friend_ids").alias("friend_id")).distinct()


def listed_edges(listing_rows: DataFrame) -> DataFrame:
    """L(u) as distinct (user_id, friend_id) rows, self-listing removed."""
    return listing_rows.where(
        F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id"))
    )


def parse_adjacency(listing_rows: DataFrame) -> DataFrame:
    """One row per user heading an accepted line with its merged, sorted friend list ([] if none)."""
    return listing_rows.groupBy("user_id").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("friend_id") != F.col("user_id"), F.col("friend_id")))
        ).alias("friends")
    )

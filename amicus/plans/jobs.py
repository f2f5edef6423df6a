"""The four batch jobs from delimited text to tab-separated text, with quarantined bad lines.

Each job reads its inputs with a declared layout, sets aside the lines it rejects (with reasons),
computes its result as one Spark plan and writes it as text:

    mutual-friends         ADJACENCY OUT [--quarantine Q]          'a,b<TAB>[m1, m2]', refuses existing OUT
    mutual-friend-counts   ADJACENCY OUT [--quarantine Q]          'a,b<TAB>count', rank order, replaces OUT
    top-businesses         REVIEWS BUSINESSES OUT [--quarantine Q] 'id<TAB>address<TAB>categories<TAB>mean'
                           with --as-coded the rows that the original job really printed
    user-ratings           REVIEWS OUT BUSINESSES [--quarantine Q] 'user<TAB>mean', refuses existing OUT

Rejected lines go to Q, or to ``OUT_rejected`` where none is given: a folder for each input table, in
which every run writes a version of its own and :func:`rejected_lines` reads the newest. A job that
refuses an existing OUT does so before it writes anything.

Run as ``python -m amicus.plans.jobs <job> <paths...>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.operators import mutual as m
from amicus.operators import ratings as r
from amicus.operators.graph import friend_pairs
from amicus.plans.graph import FIXED_PAIRS, fixed_pairs_frame
from amicus.session import materialize
from amicus.sources import (
    classify_adjacency_lines,
    classify_business_lines,
    classify_review_lines,
    listed_edges,
    listing,
    read_text_lines,
    write_tab_separated,
)
from amicus.sources.businesses import BUSINESS_COLUMNS
from amicus.sources.reviews import REVIEW_COLUMNS
from amicus.sources.versions import folder_exists, read_latest, write_version

REFUSE = "errorifexists"
REPLACE = "overwrite"


def _checked(classified: DataFrame, columns: list[str], quarantine: str, name: str) -> DataFrame:
    """Accepted rows of an input; its rejected lines go to the quarantine. Both come from one parse."""
    rejected = F.col("reason").isNotNull()
    parsed = materialize(classified.select(F.when(rejected, F.col("line")).alias("line"), "reason", *columns), name)
    write_version(parsed.where(rejected).select("line", "reason"), f"{quarantine.rstrip('/')}/{name}")
    return parsed.where(~rejected).select(*columns)


def rejected_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Lines of the input table ``name`` that the last run rejected, with their reasons."""
    return read_latest(spark, f"{path.rstrip('/')}/{name}")


def _beside(output_path: str) -> str:
    return f"{output_path.rstrip('/')}_rejected"


def _refuse_existing(spark: SparkSession, output_path: str) -> None:
    if folder_exists(spark, output_path):
        raise FileExistsError(f"the output folder {output_path} exists already")


def _adjacency(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    lines = read_text_lines(spark, path)
    return _checked(classify_adjacency_lines(lines), ["user_id", "friend_ids"], quarantine, "adjacency_lines")


def _reviews(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    lines = read_text_lines(spark, path)
    return _checked(classify_review_lines(lines), REVIEW_COLUMNS, quarantine, "review_lines")


def _businesses(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    lines = read_text_lines(spark, path)
    return _checked(classify_business_lines(lines), BUSINESS_COLUMNS, quarantine, "business_lines")


def _pair_key() -> F.Column:
    return F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string")).alias("pair")


def mutual_friends_job(
    spark: SparkSession, adjacency_path: str, output_path: str, quarantine: str | None = None,
    pairs=FIXED_PAIRS,
) -> DataFrame:
    """Mutual friends of fixed pairs; refuses to overwrite an existing output folder."""
    _refuse_existing(spark, output_path)
    accepted = _adjacency(spark, adjacency_path, quarantine or _beside(output_path))
    result = m.mutual_friends_of(accepted, fixed_pairs_frame(spark, pairs), bounded=True)
    write_tab_separated(result.select(_pair_key(), "mutual"), output_path, REFUSE)
    return result


def mutual_friend_counts_job(
    spark: SparkSession, adjacency_path: str, output_path: str, quarantine: str | None = None, k: int = 10
) -> DataFrame:
    """The k friendships with the most mutual friends, written in rank order, replacing output."""
    listed = listed_edges(listing(_adjacency(spark, adjacency_path, quarantine or _beside(output_path))))
    result = m.top_mutual_pairs(friend_pairs(listed), listed, k)
    write_tab_separated(result.select(_pair_key(), "n_mutual"), output_path, REPLACE, single_file=True)
    return result


def top_businesses_job(
    spark: SparkSession, reviews_path: str, businesses_path: str, output_path: str,
    quarantine: str | None = None, k: int = 10, as_coded: bool = False,
) -> DataFrame:
    """The k best-rated businesses with details, written in order, replacing output.

    ``as_coded`` gives what the original job printed: representatives of distinct means, by id.
    """
    reviews = _reviews(spark, reviews_path, quarantine or _beside(output_path))
    businesses = _businesses(spark, businesses_path, quarantine or _beside(output_path))
    ranked = r.top_rated_businesses_as_coded if as_coded else r.top_rated_businesses
    result = ranked(reviews, businesses, k)
    write_tab_separated(result, output_path, REPLACE, single_file=True)
    return result


def user_ratings_job(
    spark: SparkSession, reviews_path: str, output_path: str, businesses_path: str,
    quarantine: str | None = None, locality: str = "palo alto",
) -> DataFrame:
    """Each user's mean over the locality's businesses; refuses an existing output folder."""
    _refuse_existing(spark, output_path)
    reviews = _reviews(spark, reviews_path, quarantine or _beside(output_path))
    businesses = _businesses(spark, businesses_path, quarantine or _beside(output_path))
    result = r.user_ratings_in_locality(reviews, businesses, locality)
    write_tab_separated(result, output_path, REFUSE)
    return result


def main(argv=None) -> None:
    from amicus.session import build_session

    parser = argparse.ArgumentParser(prog="amicus.plans.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, args in [
        ("mutual-friends", ["adjacency", "output"]),
        ("mutual-friend-counts", ["adjacency", "output"]),
        ("top-businesses", ["reviews", "businesses", "output"]),
        ("user-ratings", ["reviews", "output", "businesses"]),
    ]:
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
        p.add_argument("--quarantine", default=None, help="folder for rejected lines")
        if name == "top-businesses":
            p.add_argument("--as-coded", action="store_true", help="the rows of the original job")
    ns = parser.parse_args(argv)
    spark = build_session(f"amicus-{ns.job}")
    if ns.job == "mutual-friends":
        mutual_friends_job(spark, ns.adjacency, ns.output, ns.quarantine)
    elif ns.job == "mutual-friend-counts":
        mutual_friend_counts_job(spark, ns.adjacency, ns.output, ns.quarantine)
    elif ns.job == "top-businesses":
        top_businesses_job(spark, ns.reviews, ns.businesses, ns.output, ns.quarantine, as_coded=ns.as_coded)
    else:
        user_ratings_job(spark, ns.reviews, ns.output, ns.businesses, ns.quarantine)


if __name__ == "__main__":
    main()

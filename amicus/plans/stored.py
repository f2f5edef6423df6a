"""The whole load in one run: text lines in, stored tables out, which later jobs read instead.

Every run writes a complete new version of all tables, so a rerun doubles nothing and readers never
meet a half-written load. The table ``contents`` comes last and lists what the version holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus import sources
from amicus.operators import graph as g
from amicus.operators import ratings as r
from amicus.operators import mutual as m
from amicus.plans import inputs
from amicus.plans.graph import FIXED_PAIRS, fixed_pairs_frame
from amicus.plans.ratings import LOCALITY
from amicus.session import materialize
from amicus.sources.versions import latest_version, new_version

TEXT_TABLES = (sources.ADJACENCY_LINES, sources.REVIEW_LINES, sources.BUSINESS_LINES)
CODED_JOB_TEXT = "coded_third_job"


def store_tables(
    adjacency_lines: DataFrame, review_lines: DataFrame, business_lines: DataFrame, root: str
) -> DataFrame:
    """Store typed tables, the cleaned graph, ratings and rejected lines as the next version in ``root``.

    Returns (table_name, n_rows), empty tables included. Later tables are computed from the typed
    ones. The text ``coded_third_job`` holds the tab-separated lines the original third job prints.
    """
    spark = adjacency_lines.sparkSession
    version = new_version(spark, root)
    stored = {}

    def store(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{version}/{name}")
        stored[name] = spark.read.parquet(f"{version}/{name}")
        return stored[name]

    listing = sources.listing(sources.accepted_adjacency_lines(adjacency_lines))
    adjacency = store("adjacency", sources.parse_adjacency(listing))
    reviews = store("reviews", sources.parse_reviews(review_lines))
    businesses = store("businesses", sources.parse_businesses(business_lines))
    named = adjacency.select("user_id", F.explode_outer("friends").alias("friend_id"))
    store("friend_graph", g.symmetric_adjacency(g.both_ends(named)))
    store("business_ratings", r.business_avg_rating(reviews))
    store("unique_businesses", r.dedupe_businesses(businesses))
    store("rated_businesses", r.business_ratings_with_details(reviews, businesses))
    rejected = [
        sources.adjacency_line_errors(adjacency_lines).withColumn("source", F.lit("adjacency_lines")),
        sources.review_line_errors(review_lines).withColumn("source", F.lit("review_lines")),
        sources.business_line_errors(business_lines).withColumn("source", F.lit("business_lines")),
    ]
    store("rejected_lines", reduce(DataFrame.unionByName, rejected))
    coded = r.top_rated_businesses_as_coded(reviews, businesses)
    sources.write_tab_separated(coded, f"{version}/{CODED_JOB_TEXT}", single_file=True)
    stored[CODED_JOB_TEXT] = sources.read_text_lines(spark, f"{version}/{CODED_JOB_TEXT}")
    counts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for name, t in stored.items()]
    return store("contents", reduce(DataFrame.unionByName, counts).coalesce(1))


def read_stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest complete load in ``root``."""
    version = latest_version(spark, root, "contents/_SUCCESS")
    if version is None:
        raise FileNotFoundError(f"no complete load in {root}")
    if name == CODED_JOB_TEXT:
        return sources.read_text_lines(spark, f"{version}/{name}")
    return spark.read.parquet(f"{version}/{name}")


def build_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder's text lines into stored tables under the shared folder; returns their row counts.

    The tables lie in a folder that follows from the input, where a rerun replaces them and later jobs
    find them, see :func:`tables_folder`.
    """
    return store_tables(
        inputs.adjacency_lines(spark, folder),
        inputs.review_lines(spark, folder),
        inputs.business_lines(spark, folder),
        tables_folder(spark, folder),
    )


def tables_folder(spark: SparkSession, folder: str) -> str:
    """Where the stored tables of a folder's text lines lie."""
    return inputs.kept_folder(spark, "stored-tables", folder, *TEXT_TABLES)


def answer_jobs(spark: SparkSession, root: str, pairs=FIXED_PAIRS, locality: str = LOCALITY) -> DataFrame:
    """(job, subject, detail, score): the answers of the four text jobs from the stored tables in ``root``.

    Each job's answers are also written in its text layout, see :func:`read_answers`. The stored tables
    stay as they are.
    """
    adjacency, reviews, businesses = (read_stored_table(spark, root, t) for t in ("adjacency", "reviews", "businesses"))
    listed = adjacency.select("user_id", F.explode("friends").alias("friend_id"))
    pair = F.concat_ws(",", "user_a", "user_b")
    answers = [
        m.mutual_friends_of(adjacency.withColumnRenamed("friends", "friend_ids"), fixed_pairs_frame(spark, pairs), bounded=True).select(
            pair.alias("pair"), "mutual"
        ),
        m.top_mutual_pairs(g.friend_pairs(listed), listed).select(pair.alias("pair"), "n_mutual"),
        r.top_rated_businesses(reviews, businesses),
        r.user_ratings_in_locality(reviews, businesses, locality),
    ]
    shapes = [
        ("pair", F.array_join("mutual", ","), F.size("mutual")),
        ("pair", F.lit(""), F.col("n_mutual")),
        ("business_id", F.concat_ws("\t", "address", "categories"), F.col("avg_stars")),
        ("user_id", F.lit(""), F.col("avg_stars")),
    ]
    version, found = new_version(spark, f"{root}/answers"), []
    for job, (answer, (subject, detail, score)) in enumerate(zip(answers, shapes, strict=True), 1):
        answer = materialize(answer.coalesce(1) if job in (2, 3) else answer, "answers")  # ranked ones keep their order
        sources.write_tab_separated(answer, f"{version}/{job}")
        found.append(answer.select(F.lit(job).alias("job"), F.col(subject).alias("subject"), detail.alias("detail"), score.cast("double").alias("score")))
    return reduce(DataFrame.unionByName, found)


def read_answers(spark: SparkSession, root: str, job: int) -> DataFrame:
    """The lines that the last :func:`answer_jobs` wrote for a job from 1 to 4."""
    version = latest_version(spark, f"{root}/answers", "4/_SUCCESS")
    if version is None:
        raise FileNotFoundError(f"no answers in {root}")
    return sources.read_text_lines(spark, f"{version}/{job}")


def answers_from_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The answers of the four text jobs from tables that an earlier load stored; without any, it loads them first."""
    root = tables_folder(spark, folder)
    if latest_version(spark, root, "contents/_SUCCESS") is None:
        build_stored_tables(spark, folder)
    return answer_jobs(spark, root)

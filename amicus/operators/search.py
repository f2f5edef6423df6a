"""Search of business records by words: an inverted index with how much each word tells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amicus.operators.ranking import top_k_per_group
from amicus.session import materialize

SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """Runs of letters, their marks and digits in any script, lower-cased; accents count."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def word_index(records: DataFrame, key: str, *texts: str) -> DataFrame:
    """(key, length, word, times): how often each word stands in a record and how long the record is.

    A record without any word has one row with a null word, so that the index knows all records.
    """
    split = records.select(key, words_of(F.concat_ws(" ", *texts)).alias("words"))
    return (
        split.select(key, F.size("words").alias("length"), F.explode_outer("words").alias("word"))
        .groupBy(key, "length", "word")
        .agg(F.count("word").alias("times"))
    )


def search(index: DataFrame, key: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """(search, rank, key, score): the ``k`` records of an index that fit each search best, by BM25.

    A word tells more the fewer records hold it; repeating it adds ever less, and less in long records.
    Scores are rounded to 6 decimals, and equal ones go to the smaller key. Records without a searched
    word don't appear. Only the postings of searched words leave the index.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word"))
    records, mean = index.select(key, "length").distinct().agg(F.count(F.lit(1)), F.avg("length")).first()
    postings = index.join(asked.select("word").distinct(), "word")
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    tells = F.log(1 + (records - F.col("n") + 0.5) / (F.col("n") + 0.5))
    longer = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / (mean or 1.0))
    weight = tells * (SATURATION + 1) * F.col("times") / (F.col("times") + longer)
    scored = (
        postings.join(holding, "word")
        .select("word", key, weight.alias("weight"))
        .join(asked, "word")
        .groupBy("search", key)
        .agg(F.round(F.sum("weight"), 6).alias("score"))
    )
    return top_k_per_group(scored, "search", "score", [key], k).select("search", F.col("rank").cast("int").alias("rank"), key, "score")


def search_records(records: DataFrame, key: str, texts: Sequence[str], searches: Sequence[str], k: int = 10) -> DataFrame:
    """:func:`search` over records that have no index yet; it is written once and read for every step."""
    return search(materialize(word_index(records, key, *texts), "word-index"), key, searches, k)

"""Records of one business that is listed several times with differently written addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.operators.components import component_labels
from amicus.session import materialize

LEAST_LETTERS = 8


def _letters_less_one(letters: str):
    """The sorted letters themselves and all that is left of them without one."""
    one_less = F.transform(
        F.sequence(F.lit(1), F.length(letters)), lambda i: F.concat(F.left(letters, i - 1), F.substring(letters, i + 1, F.length(letters)))
    )
    alone = F.array(F.col(letters))
    return F.when(F.length(letters) < LEAST_LETTERS, alone).otherwise(F.array_distinct(F.concat(alone, one_less)))


def matching_records(records: DataFrame) -> DataFrame:
    """(record_id, same_as): the smallest id of the records of the same business, from address and categories.

    Two records match if their categories are equal, their addresses hold the same numbers, and the
    letters of the addresses are the same but for one that is missing, added or mistaken. Case, marks,
    spaces and the order of words don't matter, nor do ids. Matches of matches are the same business.

    Every spelling posts its sorted letters and what is left of them without any one letter; spellings
    that share a posting match. So each is compared with the first of its postings and never with all
    others, and equal spellings, however many, count as one. Addresses of fewer than eight letters must
    have the same letters. Null texts count as empty.
    """
    folded = F.lower(F.upper(F.coalesce("address", F.lit(""))))
    spelled = records.select(
        "record_id",
        F.coalesce("categories", F.lit("")).alias("categories"),
        F.array_sort(F.regexp_extract_all(folded, F.lit(r"\d+"), F.lit(0))).alias("numbers"),
        F.array_join(F.array_sort(F.split(F.regexp_replace(folded, r"[^\p{L}]", ""), "")), "").alias("letters"),
    )
    spelling = ["categories", "numbers", "letters"]
    spellings = materialize(
        spelled.groupBy(*spelling).agg(F.min("record_id").alias("first")).withColumn("node", F.monotonically_increasing_id()),
        "spellings",
    )
    posted = spellings.select("node", "categories", "numbers", F.explode(_letters_less_one("letters")).alias("letters"))
    posted = materialize(posted.select("node", F.md5(F.to_json(F.struct(*spelling))).alias("posting")), "postings")
    lowest = posted.groupBy("posting").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = posted.join(lowest, "posting").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    labels = spellings.join(component_labels(links), "node", "left").withColumn("business", F.coalesce("component", "node"))
    smallest = labels.groupBy("business").agg(F.min("first").alias("same_as"))
    known = labels.join(smallest, "business").select(*spelling, "same_as")
    return spelled.join(known, spelling).select("record_id", "same_as")

"""From raw documents to training shards: five stages, each written as a table and read by the next.

    spark-submit corpus_pipeline.py FOLDER

``FOLDER`` holds the tables documents, labels and benchmark. All stages but the last return the
columns of documents. Rows with null or empty texts have no language and go in the first stage, if
any text has a language label to learn from; an empty table stays empty.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.llm import decontaminate, language, mixing, sharding, simhash
from amicus.llm.queries import MIXTURE, domain_model
from amicus.session import build_session, scratch_path


def _row(docs: DataFrame) -> Column:
    """All columns in one, so that no name can clash with what a stage adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the classifier rejects; without any labelled text all stay."""
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs
    found = language.identify_language(spark, model, F.col("text"))
    return docs.select(_row(docs), found.alias("found")).where("found.accepted").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which test items cover a twentieth or more."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.benchmark_passages(F.col("text"), items)
    marked = docs.select(_row(docs), found.alias("found"))
    return marked.where(~decontaminate.is_contaminated(F.col("found"))).select("row.*")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out poor and toxic text above its share of the mixture; no document is used twice.

    Good text sets the size of the corpus, so a shortage of poor text costs no good document.
    Without any labelled document there are no domains, and all documents stay.
    """
    model = domain_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if model is None:
        return docs
    return mixing.mixed_documents(mixing.mix_to_weights(docs, model, MIXTURE, max_rate=1.0, at_most=("poor",)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into eight shards of one mixture of sources; adds shard and slot."""
    return sharding.shard_documents(docs, shards=8)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("mixture", mix_domains),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents in ``sf_dir``; returns the sharded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    result = run(build_session("corpus"), sys.argv[1])
    result.groupBy("shard").count().orderBy("shard").show()

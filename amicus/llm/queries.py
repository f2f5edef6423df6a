"""Corpus-preparation queries over a folder of tables, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.llm import (
    decontaminate,
    html_text,
    language,
    mixing,
    permutation_index,
    ranked_search,
    sharding,
    simhash,
    token_store,
    url_filter,
    warc,
)
from amicus.session import scratch_path

# Wanted shares of tokens by domain.
MIXTURE = {"good": 0.93, "poor": 0.07, "toxic": 0.0}
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; documents of one fifth of the ids are never learned from."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language_model(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language.identify_language(spark, model, F.col("text")).alias("found")
    )
    return found.select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its group of near copies."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    text = html_text.main_text(spark, F.col("html"))
    pages = _table(spark, folder, "pages").select("page_id", "url", text.alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, text="text_crc32").select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page, by rule list or by the trees."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from a token store.

    ``tokenizers`` is the folder of tokenizer files, by default that in TOKENIZER_DIR.
    """
    definition = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    path = scratch_path(spark, "token-store")
    token_store.write_token_store(_table(spark, folder, "documents"), path, definition, end_id=2)
    return token_store.read_token_store(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    items = _table(spark, folder, "benchmark")
    found = decontaminate.benchmark_passages(F.col("text"), items)
    docs = _table(spark, folder, "documents").select("doc_id", found.alias("found"))
    return docs.select(
        "doc_id",
        "found.n_words",
        decontaminate.hit_words(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("found")).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth embedding."""
    return permutation_index.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as its record in a web archive says, read back from the archives."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit the text of every test item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def domain_model(docs: DataFrame, labels: DataFrame) -> mixing.DomainModel | None:
    """Domains of documents as a table of quality and toxicity labels knows them."""
    toxic, good = F.col("toxic") == 1, F.col("quality") == 1
    domain = F.when(toxic, "toxic").when(good, "good").when(F.col("quality") == 0, "poor")
    return mixing.fit_domain_model(docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id"))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that the corpus meets the target mixture of domains."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    mixed = mixing.mix_to_weights(docs, domain_model(docs, _table(spark, folder, "labels")), MIXTURE)
    return mixed.select("row.doc_id", "tokens", "shares", "rate", "copies")

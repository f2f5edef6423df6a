"""Allowing and blocking pages by url: a rule list, and gradient-boosted trees where no rule fits.

A rule is a host suffix with a path prefix, like ``example.com/en/``; the longest rule that fits
decides. Urls that a rule decides are labelled urls, and trees learn from them by lexical features
alone: lengths, depth, digit ratio, entropy, parameter counts and statistics of the host's suffix.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amicus.llm.samples import first_by_hash
from amicus.session import materialize

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLDS = 8
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = [
    "url_length", "host_length", "path_length", "depth", "labels", "digits", "hyphens", "entropy",
    "parameters", "suffix_blocked",
]


def host_of(url: Column) -> Column:
    """Lower-cased text between the first '://' and the next '/', '?' or '#'; '' without '://'."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text from the host's end to the next '?' or '#'; '' without '://'."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules that fits, or null. Hosts match whole labels, paths any prefix."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of a whole string's characters, in bits."""

    @F.arrow_udf("double")
    def entropy(column: pa.Array) -> pa.Array:
        found = []
        for one in column.to_pylist():
            n = len(one)
            found.append(math.log2(n) - sum(c * math.log2(c) for c in Counter(one).values()) / n if n else 0.0)
        return pa.array(found, pa.float64())

    return entropy(text)


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    """All features of :data:`FEATURES` but the suffix statistics."""
    text = F.coalesce(url, F.lit(""))
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    digits = F.length(text) - F.length(F.translate(text, "0123456789", ""))
    return [
        F.length(text).alias("url_length"),
        F.length(host).alias("host_length"),
        F.length(path).alias("path_length"),
        (F.length(path) - F.length(F.translate(path, "/", ""))).alias("depth"),
        F.size(F.split(host, r"\.")).alias("labels"),
        (digits / F.greatest(F.length(text), F.lit(1))).alias("digits"),
        (F.length(text) - F.length(F.translate(text, "-_", ""))).alias("hyphens"),
        _entropy(text).alias("entropy"),
        F.when(query == "", 0).otherwise(F.size(F.split(query, "[&;]"))).alias("parameters"),
    ]


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """(suffix, fold, suffix_blocked): the suffix's share of blocked urls among the labelled ones outside the fold.

    A url's fold follows from its text. So neither its own label nor that of a copy is among its
    features, and the trees can't read the answer off them. Without labels in other folds the share is 1/2.
    A suffix's size is no feature: with labels for few suffixes it would only tell them apart.
    """
    per_fold = urls.groupBy("suffix", "fold").agg(
        F.coalesce(F.sum("blocked"), F.lit(0.0)).alias("blocked"), F.count("blocked").alias("labelled")
    )
    whole = Window.partitionBy("suffix")
    elsewhere = {c: F.sum(c).over(whole) - F.col(c) for c in ("blocked", "labelled")}
    return per_fold.select(
        "suffix",
        "fold",
        ((elsewhere["blocked"] + 1) / (elsewhere["labelled"] + 2)).alias("suffix_blocked"),
    )


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    key: str = "page_id",
    url: str = "url",
    max_training_rows: int = 20_000,
    trees: int = 10,
    depth: int = 4,
) -> DataFrame:
    """(key, host, path, rule, verdict, score) for every row; ``score`` is the trees' for blocking.

    ``rules`` maps a rule to 'allow' or 'block'. The trees learn from at most ``max_training_rows``
    rows that a rule decides, the first by hashed key; suffix statistics are taken over all rows.
    Null urls and urls without '://' have an empty host and path, and the trees judge them too.
    Where rules decide no row, or all the same way, there is nothing to learn: ``score`` is null
    and the rest get that one verdict, or 'allow'.
    """
    verdict_of = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).select(
        "key", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    ruled = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("blocked", (verdict_of[F.col("rule")] == BLOCK).cast("double") if rules else F.lit(None).cast("double"))
    ruled = ruled.withColumn("suffix", F.substring_index("host", ".", -1))
    ruled = ruled.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
    described = ruled.join(suffix_statistics(ruled), ["suffix", "fold"]).select(
        "key", "host", "path", "rule", "blocked", "suffix_blocked",
        *lexical_features(F.col("url"), F.col("host"), F.col("path")),
    )
    sample = materialize(
        first_by_hash(described.where(F.col("blocked").isNotNull()), "key", max_training_rows).select("blocked", *FEATURES),
        "labelled-urls",
    )
    seen = sorted(r.blocked for r in sample.select("blocked").distinct().collect())
    columns = ["key", "host", "path", "rule"]
    if len(seen) < 2:
        other = F.lit(BLOCK if seen == [1.0] else ALLOW)
        judged = described.select(*columns, other.alias("learned"), F.lit(None).cast("double").alias("score"))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        boosted = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=5)
        model = boosted.fit(assembler.transform(sample).select("features", "blocked"))
        scored = model.transform(assembler.transform(described))
        judged = scored.select(
            *columns,
            F.when(F.col("prediction") > 0.5, BLOCK).otherwise(ALLOW).alias("learned"),
            vector_to_array("probability")[1].alias("score"),
        )
    ruling = verdict_of[F.col("rule")] if rules else F.lit(None).cast("string")
    return judged.select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce(ruling, "learned").alias("verdict"), "score"
    )

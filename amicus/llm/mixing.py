"""Mixing a corpus to target weights when domain membership is soft.

A softmax classifier, learned from a labelled table, gives every document a probability for each
domain. A document's tokens then count towards all domains in those shares. Every document gets a
rate, the expected number of times it is used, and the rates minimise the squared distance between the
expected tokens of each domain and their targets, by projected gradient from using every document once.

A step moves every rate against the gradient and cuts it at the bounds. It needs the domain totals
alone, which every task sums over its part of a narrow table. Steps are scaled by how much the domains
share documents, so that such domains don't slow them down. The rates themselves are never stored on
the way: they follow from the few numbers of each step so far.
"""

from __future__ import annotations

import sys
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amicus.llm.samples import first_by_hash
from amicus.session import materialize

SHAPES = 6
# Steps end when they come nearer by less than this, as a change of the mean rate.
STILL = 1e-4


@cache
def _uppers() -> np.ndarray:
    """For every code point whether it is an upper-case letter."""
    return np.fromiter((chr(i).isupper() for i in range(sys.maxunicode + 1)), bool)


def _shape(text: str, words: list[str], distinct: set[str]) -> list[float]:
    """A text's form apart from its words, each value between 0 and about 1."""
    n = max(len(text), 1)
    marks = sum(map(text.count, "#%&$*!"))
    return [
        1.0,
        min(marks / n * 5, 1.0),
        _uppers()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")].sum() / n,
        len(distinct) / max(len(words), 1),
        min(len(words), 1000) / 1000,
        min(n / max(len(words), 1), 20) / 20,
    ]


@dataclass
class DomainModel:
    """Weights of the known words and of the text's shape for each domain."""

    domains: list[str]
    words: dict[str, int]
    weights: np.ndarray  # (words + SHAPES, domains)

    def row(self, text: str) -> tuple[list[int], list[float]]:
        words = text.split()
        distinct = set(words)
        return [i for i in map(self.words.get, distinct) if i is not None], _shape(text, words, distinct)

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        scores = np.empty((len(texts), len(self.domains)))
        for i, text in enumerate(texts):
            known, shape = self.row(text or "")
            scores[i] = self.weights[known].sum(axis=0) + shape @ self.weights[len(self.words) :]
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def train_domain_model(texts: list[str], labels: list[str], steps: int = 150, rate: float = 0.05, decay: float = 2e-4) -> DomainModel:
    """Softmax regression on which words occur and on the text's shape, by Adam in numpy."""
    seen = Counter(w for t in texts for w in set(t.split()))
    words = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= 5))}
    domains = sorted(set(labels))
    model = DomainModel(domains, words, np.zeros((len(words) + SHAPES, len(domains))))
    rows = [model.row(t) for t in texts]
    known = [np.append(r, 0).astype(np.int64) for r, _ in rows]  # a first word keeps rows from being empty
    flat = np.concatenate(known)
    real = np.concatenate([np.append(np.ones(len(r)), 0) for r, _ in rows])[:, None]
    starts = np.cumsum([0] + [len(r) for r in known[:-1]])
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in known])
    shapes = np.array([s for _, s in rows])
    truth = np.eye(len(domains))[[domains.index(x) for x in labels]]
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        scores = np.add.reduceat(model.weights[flat] * real, starts) + shapes @ model.weights[len(words) :]
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        gap = (e / e.sum(axis=1, keepdims=True) - truth) / len(rows)
        down = np.empty_like(model.weights)
        for k in range(len(domains)):
            down[: len(words), k] = np.bincount(flat, gap[owner, k] * real[:, 0], len(words))[: len(words)]
        down[len(words) :] = shapes.T @ gap
        down += decay * model.weights
        first = 0.9 * first + 0.1 * down
        second = 0.99 * second + 0.01 * down**2
        model.weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def fit_domain_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", domain: str = "domain", max_rows: int = 4000) -> DomainModel | None:
    """Train on at most ``max_rows`` labelled rows, the first by hashed key; None without any."""
    usable = labelled.where(F.col(text).isNotNull() & F.col(domain).isNotNull())
    found = first_by_hash(usable, key, max_rows).select(F.col(text).alias("text"), F.col(domain).alias("domain"))
    rows = sorted(found.collect())
    return train_domain_model([r.text for r in rows], [r.domain for r in rows]) if rows else None


def _posteriors(spark, model: DomainModel, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(model)
    n = len(model.domains)

    @F.arrow_udf("array<double>")
    def predicted(column: pa.Array) -> pa.Array:
        p = shared.value.probabilities(column.to_pylist())
        return pa.ListArray.from_arrays(np.arange(len(p) + 1, dtype=np.int32) * n, pa.array(p.ravel()))

    return predicted(text)


def _stepped(shares: np.ndarray, steps: list[np.ndarray], top: float) -> np.ndarray:
    """The rates after some steps, each given by how far it goes for every domain."""
    rate = np.full(len(shares), min(1.0, top))
    for step in steps:
        rate = np.clip(rate - shares @ step, 0, top)
    return rate


def _gradient_steps(weighed: DataFrame, target: np.ndarray, top: float, tolerance: float) -> list[np.ndarray]:
    """Steps that bring the domains' tokens to ``target``, or as near to it as the bounds allow.

    A step goes along the gradient, scaled by how the domains overlap: over all documents, which never
    goes too far, or over those whose rates are free to move, which gets there sooner. Several lengths
    are tried in one pass over the documents, and the one that comes nearest is taken.
    """
    n = len(target)

    def totals(steps: list[np.ndarray], tries: list[np.ndarray]) -> np.ndarray:
        """For each try all tokens by domain, the overlap of documents within the bounds, and that of all."""

        def sums(batches):
            out = np.zeros((len(tries), n + 2 * n * n))
            for batch in batches:
                tokens = batch.column(0).to_numpy()
                shares = batch.column(1).flatten().to_numpy().reshape(-1, n)
                held, rate = shares * tokens[:, None], _stepped(shares, steps, top)
                for row, step in zip(out, tries, strict=True):
                    now = np.clip(rate - shares @ step, 0, top)
                    free = (now > 0) & (now < top)
                    row += np.concatenate([now @ held, (held[free].T @ shares[free]).ravel(), (held.T @ shares).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([out.ravel()])], names=["sums"])

        rows = weighed.mapInArrow(sums, "sums array<double>").collect()
        return np.sum([r.sums for r in rows], axis=0).reshape(len(tries), -1)

    steps: list[np.ndarray] = []
    now = totals(steps, [np.zeros(n)])[0] if not weighed.isEmpty() else np.zeros(n + 2 * n * n)
    overlap = now[n + n * n :].reshape(n, n)
    scale, tokens = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True), overlap.sum()

    def distance(row: np.ndarray) -> float:
        return float(np.sqrt(max((row[:n] - target) @ scale @ (row[:n] - target), 0) / tokens))

    while tokens > 0 and (np.abs(now[:n] - target) > tolerance * np.maximum(target, tokens / n / 10)).any():
        gradient, free = scale @ (now[:n] - target), now[n : n + n * n].reshape(n, n)
        tries = [gradient, 4 * gradient]
        if free.any():
            sooner = np.linalg.solve(free + 1e-6 * np.trace(free) * np.eye(n), now[:n] - target)
            tries += [sooner * 0.5**i for i in range(8)]
        found = totals(steps, tries)
        best = min(range(len(tries)), key=lambda i: distance(found[i]))
        gained = distance(now) - distance(found[best])
        if gained > 0:
            now = found[best]
            steps.append(tries[best])
        if gained < STILL:
            break
    return steps


def _rates(steps: list[np.ndarray], top: float, n: int) -> Column:
    """Every document's rate from its shares."""

    @F.arrow_udf("double")
    def rate(shares: pa.Array) -> pa.Array:
        return pa.array(_stepped(shares.flatten().to_numpy().reshape(-1, n), steps, top))

    return rate("shares")


def mix_to_weights(
    docs: DataFrame,
    model: DomainModel | None,
    weights: dict[str, float],
    key: str = "doc_id",
    text: str = "text",
    max_rate: float | None = None,
    at_most: tuple[str, ...] = (),
    tolerance: float = 1e-4,
    seed: int = 23,
) -> DataFrame:
    """Columns ``row`` (a struct of all columns), ``tokens``, ``shares``, ``rate`` and ``copies``.

    ``weights`` are the wanted shares of tokens by domain; domains without one get none. The token
    budget is the corpus's own size, or with ``max_rate`` the most that the scarcest domain allows.
    Domains in ``at_most`` don't count for that: their weights are upper bounds, and where they have
    less, all of it is used and the others keep what is theirs.
    The fit ends when no domain is further than ``tolerance`` of its target from it, or when the rates
    stand still because the bounds allow nothing nearer. Without a model, or one that knows no domain
    with a weight, nothing tells documents apart: all have the rate 1.
    ``copies`` is the rate, rounded up or down at random by key so that its mean is the rate. A null
    text has no tokens and counts as an empty one.
    """
    spark = docs.sparkSession
    domains = model.domains if model else []
    total_weight = sum(weights.get(d, 0.0) for d in domains)
    want = np.array([weights.get(d, 0.0) for d in domains]) / (total_weight or 1.0)
    tokens = F.size(F.split(F.btrim(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(" \t\n\r\x0b\x0c")), r"\s+"))
    scored = materialize(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
            F.when(F.col(f"`{text}`").rlike(r"\S"), tokens).otherwise(0).cast("double").alias("tokens"),
            (_posteriors(spark, model, F.col(f"`{text}`")) if model else F.array().cast("array<double>")).alias("shares"),
        ),
        "domain-shares",
    )

    steps: list[np.ndarray] = []
    top = np.inf if max_rate is None else max_rate
    if total_weight > 0:
        weighed = materialize(scored.select("tokens", "shares"), "domain-tokens")
        sums = [F.sum(F.col("tokens") * F.get("shares", F.lit(i))) for i in range(len(want))]
        have = np.array([x or 0.0 for x in weighed.agg(*sums).first()])
        budget = have.sum()
        if max_rate is not None:
            bounding = [w > 0 and d not in at_most for d, w in zip(domains, want, strict=True)]
            budget = max_rate * min(have[bounding] / want[bounding], default=budget)
        target = budget * want if max_rate is None else np.minimum(budget * want, max_rate * have)
        steps = _gradient_steps(weighed, target, top, tolerance)
    uniform = F.xxhash64(F.lit(seed), F.col("row")[key]) / F.lit(2.0**64) + 0.5
    mixed = scored.withColumn("rate", _rates(steps, top, len(want)) if steps else F.lit(min(1.0, top)))
    return mixed.withColumn("copies", F.floor(F.col("rate") + uniform).cast("int"))


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mixture with their own columns, each as often as its copies say."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")

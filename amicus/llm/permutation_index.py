"""Approximate nearest neighbours by a permutation index.

Every vector is represented by its nearest pivots, in order. It is posted in the inverted files of
the first few, and a query looks into the files of its own first few. There the postings are ranked
by the footrule distance between the two orders, and the best are reranked by exact inner product.

Equal vectors are searched as one, with their smallest ids, so copies cost nothing. Files that hold
many postings or queries are split into cells of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amicus.llm.samples import first_by_hash
from amicus.session import materialize


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of each vector's ``length`` nearest pivots by inner product, nearest first."""
    score = -(vectors @ pivots.T)
    some = np.argpartition(score, length - 1, axis=1)[:, :length] if length < len(pivots) else None
    if some is None:
        return np.argsort(score, axis=1, kind="stable")[:, :length]
    return np.take_along_axis(some, np.argsort(np.take_along_axis(score, some, 1), axis=1, kind="stable"), 1)


def _matrix(column: pd.Series, kind) -> np.ndarray:
    return np.array(column.tolist(), kind)


def search_cell(vectors, orders, ids, query_vectors, query_orders, pivots: int, share: float, k: int):
    """For each query the best ``k`` of one cell: (query row, id, score).

    Two orders of length L that share pivots at places a and b have footrule distance
    L(L+1) - 2 * sum(L - max(a, b)), so the sum over shared pivots ranks postings.
    """
    length = orders.shape[1]
    by_pivot = np.argsort(orders, axis=None, kind="stable")
    begins = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))
    rows, places = by_pivot // length, by_pivot % length
    candidates = max(10 * k, int(share * len(ids)))
    for q, order in enumerate(query_orders):
        if len(ids) > candidates:
            near = np.zeros(len(ids), np.int64)
            for place, pivot in enumerate(order.tolist()):
                one = slice(begins[pivot], begins[pivot + 1])
                near[rows[one]] += length - np.maximum(places[one], place)
            some = np.argpartition(near, len(ids) - candidates)[-candidates:]
        else:
            some = np.arange(len(ids))
        score = np.einsum("ij,j->i", vectors[some], query_vectors[q])
        best = np.lexsort((ids[some], -score))[:k]
        yield q, ids[some[best]], score[best]


# Files that a query reads, as a share of all, and the best share of each that is reranked. The last finds all.
EFFORTS = ((1 / 8, 0.3), (1 / 8, 0.6), (1 / 4, 0.6), (1 / 2, 0.8), (1.0, 1.0))


def least_effort(vectors: np.ndarray, pivots: np.ndarray, length: int, posted: int, k: int, recall: float) -> tuple[int, float]:
    """(files read, share reranked): the first of ``EFFORTS`` that finds a share of ``recall`` among ``vectors``.

    Every n-th vector is searched for, two hundred in all, and compared with a search through all others.
    """
    asked = np.arange(0, len(vectors), max(1, len(vectors) // 200))
    k = min(k, len(vectors) - 1)
    orders, ids = nearest_pivots(vectors, pivots, length), np.arange(len(vectors))
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    true = [set(row.tolist()) for row in np.argpartition(-scores, k - 1, axis=1)[:, :k]] if k > 0 else []
    for files, share in EFFORTS:
        probed = max(1, round(files * len(pivots)))
        if files == 1 or not true:
            break
        found: list[dict[int, float]] = [{} for _ in asked]
        for pivot in range(len(pivots)):
            rows = np.flatnonzero((orders[:, :posted] == pivot).any(axis=1))
            who = np.flatnonzero((orders[asked][:, :probed] == pivot).any(axis=1))
            if len(rows) and len(who):
                mine = asked[who]
                for q, near, score in search_cell(vectors[rows], orders[rows], ids[rows], vectors[mine], orders[mine], len(pivots), share, k + 1):
                    found[who[q]].update(zip(near.tolist(), score.tolist(), strict=True))
        hits = 0
        for one, best, own in zip(found, true, asked.tolist(), strict=True):
            one.pop(own, None)
            hits += len(best & set(sorted(one, key=one.get, reverse=True)[:k]))
        if hits >= recall * k * len(asked):
            break
    return probed, share


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    pivots: int = 128,
    length: int = 32,
    posted: int = 8,
    recall: float = 0.95,
    sample_rows: int = 8000,
    cell_rows: int = 20_000,
) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` nearest found for every row that ``is_query`` selects.

    Nearness is the inner product in double precision; ties go to the smaller key, and a query is
    no neighbour of itself. Vectors that are null, all zero or hold a null or non-finite component
    take no part, nor do those whose length differs from the most common one. The pivots are a
    bounded sample of the vectors; every vector is posted in the files of its ``posted`` nearest.

    How many files a query reads, and how much of each it reranks, depends on how the vectors lie: a
    sample of at most ``sample_rows`` is searched with ever more effort until ``recall`` of its true
    neighbours are found. If nothing less does, queries look at all vectors.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where(
        F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
        & F.col("id").isNotNull()
    )
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = f"query_id bigint, rank int, {key} bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("vector") == sizes.n).dropDuplicates(["id"])
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = materialize(
        usable.withColumn("n", first).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("class", F.element_at("ids", 1)),
        "distinct-vectors",
    )
    chosen = first_by_hash(classes, "class", sample_rows).select("class", "vector").toArrow().sort_by("class")
    if not chosen.num_rows:
        return spark.createDataFrame([], result)
    flat = chosen["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    sample = np.random.default_rng(0).permutation(flat.reshape(chosen.num_rows, -1))
    directions = sample[:pivots] / np.linalg.norm(sample[:pivots], axis=1, keepdims=True)
    n_pivots, length = len(directions), min(length, len(directions))
    probed, share = least_effort(sample, directions, length, posted, k, recall)
    length = max(length, min(probed, n_pivots))
    shared = spark.sparkContext.broadcast(directions)

    @F.arrow_udf("array<smallint>")
    def order(column: pa.Array) -> pa.Array:
        matrix = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
        near = nearest_pivots(matrix, shared.value, length)
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * length, pa.array(near.ravel(), pa.int16()))

    ordered = materialize(classes.withColumn("order", order("vector")), "pivot-orders")
    asking = usable.where("asks").select(F.col("id").alias("query_id"), "vector").join(
        classes.select("vector", "class"), "vector"
    ).select("query_id", "class")
    asking = materialize(asking, "queries")
    queries = ordered.join(asking.select("class").distinct(), "class", "left_semi")

    def dealt(rows: DataFrame, files: int):
        """Rows in each of their first files, and the number of parts that each file needs."""
        spread = rows.select("class", "vector", "order", F.explode(F.slice("order", 1, files)).alias("pivot"))
        return spread, {r.pivot: -(-r["count"] // cell_rows) for r in spread.groupBy("pivot").count().collect()}

    postings, posting_parts = dealt(ordered, posted)
    looking, query_parts = dealt(queries, probed)
    plan = [
        (pivot, a, b)
        for pivot in sorted(posting_parts.keys() & query_parts.keys())
        for a in range(posting_parts[pivot])
        for b in range(query_parts[pivot])
    ]
    if not plan:
        return spark.createDataFrame([], result)
    cells = spark.createDataFrame([(i, *row) for i, row in enumerate(plan)], "cell int, pivot int, posting_part int, query_part int")

    def placed(rows: DataFrame, parts: dict[int, int], name: str) -> DataFrame:
        count = F.get(F.array(*[F.lit(parts.get(p, 1)) for p in range(n_pivots)]), F.col("pivot"))
        part = F.pmod(F.xxhash64("class"), count).cast("int").alias(name)
        joined = rows.select("*", part).join(F.broadcast(cells), ["pivot", name])
        return joined.select("cell", "class", "vector", "order").toDF("cell", "class", "vector", "order")

    def search(posted_rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(posted_rows) and len(asked):
            ids, who = posted_rows["class"].to_numpy(), asked["class"].to_numpy()
            found = search_cell(
                _matrix(posted_rows["vector"], np.float64), _matrix(posted_rows["order"], np.int64), ids,
                _matrix(asked["vector"], np.float64), _matrix(asked["order"], np.int64), n_pivots, share, k + 1,
            )
            out = [pd.DataFrame({"query": who[q], "found": i, "score": s}) for q, i, s in found]
        return pd.concat(out) if out else pd.DataFrame({"query": [], "found": [], "score": []})

    near = (
        placed(postings, posting_parts, "posting_part").groupBy("cell")
        .cogroup(placed(looking, query_parts, "query_part").groupBy("cell"))
        .applyInPandas(search, "query bigint, found bigint, score double")
        .groupBy("query", "found").agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    top = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    members = top.join(classes.select(F.col("class").alias("found"), "ids"), "found").select(
        "query", "score", F.explode("ids").alias("id")
    )
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    members = members.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
    lists = members.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("near"))
    own = asking.join(lists, F.col("class") == F.col("query")).select(
        "query_id", F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k).alias("near")
    )
    return own.select("query_id", F.posexplode("near").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("near.id").alias(key), F.col("near.score").alias("score")
    )

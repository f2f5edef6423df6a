"""Ranked lexical search: the documents that fit a text best, exactly, by balls of sparse vectors.

A document is a sparse vector with one whole number per term, a search a vector of ones, and the score
their inner product. Documents are put into blocks, and every block into a binary tree of balls. A ball
has a centroid, a radius, and for each term how far its documents rise above the centroid. These bound
the score of all its documents, so a search opens the most promising balls first and leaves out those
that can't reach its best scores so far. Documents of opened leaves are scored in whole numbers. Bounds
are rounded up, so no document is ever lost.

Only terms that some search holds enter the vectors; others never add to a score.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.llm.decontaminate import words_of
from amicus.operators.ranking import top_k_per_group
from amicus.session import RoundTables, materialize

LEAF_ROWS = 16
BLOCK_ROWS = 1 << 14
SEARCH_BYTES = 4 << 20
_SKETCH = 32


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from every start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


class BallTree:
    """Rows of whole numbers by term (``row``, ``term``, ``value``) in nested balls, for searches by terms.

    Node 1 is the root and node i has the children 2i and 2i + 1. On every level the nodes cut the rows
    into equal parts, so a node's rows follow from its number. ``keys`` settle equal scores.
    """

    def __init__(self, keys: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray):
        n = self.n = len(keys)
        self.depth = max(0, math.ceil(math.log2(max(n, 1) / LEAF_ROWS)))
        place = np.empty(n, np.int64)
        order = self._nearby(row, term, value)
        place[order] = np.arange(n)
        self.keys = keys[order]
        at = place[row]
        by_term = np.argsort(term * n + at)
        at, term, value = at[by_term], term[by_term], value[by_term]
        self.cells, self.values, self.at = term * n + at, value, at
        self._balls(at, term, value.astype(float))

    def bounds_of(self, level: int) -> np.ndarray:
        """First rows of a level's nodes, and the number of rows."""
        return (np.arange((1 << level) + 1) * self.n) >> level

    def _nearby(self, row, term, value) -> np.ndarray:
        """An order of the rows that keeps alike ones together: split again and again across their widest direction.

        It looks at a few random sums of each row; that only decides how tight the balls are.
        """
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (int(term.max(initial=0)) + 1, _SKETCH))
        sketch = np.stack([np.bincount(row, value * signs[term, j], self.n) for j in range(_SKETCH)], 1)
        order = np.arange(self.n)
        for level in range(self.depth):
            edges, middles = self.bounds_of(level), self.bounds_of(level + 1)[1::2]
            for start, middle, end in zip(edges[:-1], middles, edges[1:], strict=True):
                part = sketch[order[start:end]]
                part = part - part.mean(0)
                along = part @ np.linalg.eigh(part.T @ part)[1][:, -1]
                order[start:end] = order[start:end][np.argpartition(along, middle - start)]
        return order

    def _balls(self, at, term, value) -> None:
        """Centroids and highest values, as sparse (term, node) rows in order of terms, and radii."""
        squares = np.bincount(at, value * value, self.n)
        self.radius = np.zeros(2 << self.depth)
        nodes, terms, centres, highest = [], [], [], []
        for level in range(self.depth + 1):
            edges = self.bounds_of(level)
            sizes = np.diff(edges)
            node = np.repeat(np.arange(len(sizes)), sizes)
            mine = node[at]
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(term) != 0) | (np.diff(mine) != 0)]))
            centre = np.add.reduceat(value, starts) / sizes[mine[starts]]
            lengths = np.diff(np.concatenate([starts, [len(at)]]))
            across = np.bincount(at, value * np.repeat(centre, lengths), self.n)
            length = np.bincount(mine[starts], centre * centre, len(sizes))[node]
            # Squares cancel out; what rounding may have taken from them is added again.
            apart = squares - 2 * across + length + 1e-12 * (squares + length)
            farthest = np.maximum.reduceat(apart, edges[:-1])
            self.radius[1 << level : 2 << level] = np.sqrt(np.maximum(farthest, 0))
            nodes.append(mine[starts] + (1 << level))
            terms.append(term[starts])
            centres.append(centre)
            highest.append(np.maximum.reduceat(value, starts))
        terms = np.concatenate(terms)
        order = np.argsort(terms, kind="stable")
        self.terms = terms[order]
        self.nodes, self.centres, self.highest = (np.concatenate(x)[order] for x in (nodes, centres, highest))

    def limits(self, terms: np.ndarray) -> np.ndarray:
        """For every node a number that no score of its rows exceeds."""
        held = spans(np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right"))
        nodes, size = self.nodes[held], len(self.radius)
        ball = np.bincount(nodes, self.centres[held], size) + math.sqrt(len(terms)) * self.radius
        return np.minimum(ball * (1 + 1e-9) + 1, np.bincount(nodes, self.highest[held], size) * (1 + 1e-12))

    def leaf_scores(self, leaves: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(keys, scores) of some leaves' rows, in 64-bit integers."""
        edges, first = self.bounds_of(self.depth), leaves - (1 << self.depth)
        starts, ends = edges[first], edges[first + 1]
        cells = (terms * self.n)[:, None]
        held = spans(*(np.searchsorted(self.cells, (cells + x).ravel()) for x in (starts, ends)))
        scores = np.zeros(self.n, np.int64)
        np.add.at(scores, self.at[held], self.values[held])
        rows = spans(starts, ends)
        return self.keys[rows], scores[rows]

    def search(self, terms: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best (-score, key) of ``best`` and this tree; scores are above 0, ties go to smaller keys.

        Balls are opened in order of their bounds, and leaves scored a few at a time, ever more at once.
        """
        limits = self.limits(terms).tolist()
        open_balls, together = [(-limits[1], 1)], 4
        while open_balls:
            least = -best[-1][0] if len(best) == k else 1
            leaves = []
            while open_balls and len(leaves) < together:
                limit, node = heapq.heappop(open_balls)
                if -limit < least:
                    open_balls = []
                elif node >> self.depth:
                    leaves.append(node)
                else:
                    for child in (2 * node, 2 * node + 1):
                        if limits[child] >= least:
                            heapq.heappush(open_balls, (-limits[child], child))
            if leaves:
                keys, scores = self.leaf_scores(np.array(leaves), terms)
                good = np.flatnonzero(scores >= least)
                best = sorted(chain(best, zip((-scores[good]).tolist(), keys[good].tolist(), strict=True)))[:k]
            together = min(2 * together, 64)
        return best


def _known_terms(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """(key, words, terms, times): a document's number of words, and how often it holds each known term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = shared.value
        for batch in batches:
            words, terms, times = [], [], []
            for one in batch.column(1):
                found = words_of(one.as_py())
                counts = Counter(found)
                held = counts.keys() & known.keys()
                words.append(len(found))
                terms.append([known[t] for t in held])
                times.append([counts[t] for t in held])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), *lists], names=["key", "words", "terms", "times"]
            )

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("key"), F.col(text))
    return rows.mapInArrow(count, "key bigint, words bigint, terms array<int>, times array<int>")


def _search_blocks(counted: DataFrame, searches: list[np.ndarray], weights: np.ndarray, n: int, total: int, k: int) -> DataFrame:
    """(search, doc_id, score): the best ``k`` documents of every block of documents for each search."""
    shared = counted.sparkSession.sparkContext.broadcast((searches, weights))

    def blocks(batches):
        parts, size = [], 0
        for batch in batches:
            parts.append(batch)
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield pa.Table.from_batches(parts)
                parts, size = [], 0
        if size:
            yield pa.Table.from_batches(parts)

    def tree_of(block: pa.Table) -> BallTree:
        block = block.combine_chunks()
        keys, words = (block.column(c).to_numpy() for c in ("key", "words"))
        lists = block.column("terms").combine_chunks()
        row = np.repeat(np.arange(len(keys)), lists.value_lengths().to_numpy())
        term = lists.flatten().to_numpy().astype(np.int64)
        times = block.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        longer = np.array([100 - 90 + 90 * w * n // total for w in words.tolist()], np.int64)
        return BallTree(keys, row, term, shared.value[1][term] * (1_000_000_000 * times // (1000 * times + 8 * longer[row])))

    def search(batches):
        texts = shared.value[0]
        best: list[list[tuple[int, int]]] = [[] for _ in texts]
        for block in blocks(batches):
            tree = tree_of(block)
            best = [tree.search(terms, found, k) for terms, found in zip(texts, best, strict=True)]
        rows = [(i, key, -score) for i, found in enumerate(best) for score, key in found]
        columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))]
        if rows:
            yield pa.RecordBatch.from_arrays(columns, names=["search", "doc_id", "score"])

    held = counted.where(F.size("terms") > 0)
    tasks = max(counted.sparkSession.sparkContext.defaultParallelism, n // BLOCK_ROWS + 1)
    return held.repartition(tasks, "key").mapInArrow(search, "search int, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that fit each item's text best.

    A term is a run of ASCII letters and digits and of characters outside ASCII, with A-Z lower-cased.
    It weighs more the fewer documents hold it. Its count in a document adds ever less, and less in long
    documents. A score sums an item's different terms; equal scores go to the smaller ``doc_id``.

    Rows of ``items`` with one ``item_id`` (null included) are one item with all their terms. Null and
    empty texts have no terms; they find nothing and are not found. Documents without a key are left out.
    Items are searched in groups of about 4 MB of text, so that no group of terms outgrows a task.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // SEARCH_BYTES + 1
    found = None
    with RoundTables(spark, "search") as rounds:
        for group in range(groups):
            mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).select("item_id", "text")
            texts: dict[str | None, set[bytes]] = {}
            for item, one in mine.toLocalIterator():
                texts.setdefault(item, set()).update(words_of(one))
            vocabulary = {t: i for i, t in enumerate(sorted(set().union(*texts.values())))}
            counted = rounds.cut(_known_terms(docs, key, text, vocabulary))
            n, total = counted.agg(F.count(F.when(F.col("words") > 0, 1)), F.coalesce(F.sum("words"), F.lit(0))).first()
            holding = np.zeros(len(vocabulary))
            for term, number in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
                holding[term] = number
            weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in holding], np.int64)
            # Terms that no document holds can't add anything.
            searches = [np.array(sorted(i for t in held if holding[i := vocabulary[t]]), np.int64) for held in texts.values()]
            best = _search_blocks(counted, searches, weights, n, total, k)
            names = spark.createDataFrame(list(enumerate(texts)), f"search int, item_id {items.schema['item_id'].dataType.simpleString()}")
            best = top_k_per_group(best, "search", "score", ["doc_id"], k).join(names, "search")
            best = rounds.cut(best.select("item_id", F.col("rank").cast("int"), "doc_id", "score"))
            found = best if found is None else found.unionByName(best)
        return materialize(found, "ranked")

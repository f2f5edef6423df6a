"""Ranked search against a plain scorer, and the tree of balls against a full scan."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from amicus.llm import ranked_search
from amicus.llm.ranked_search import BallTree, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, terms string, score string"


def terms_of(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), " ".join(TERM.findall(text or ""))).split(" ")


def plain_ranking(docs, items, k=10):
    """Every document scored for every item, one term after the other."""
    counts = [(key, Counter(t for t in terms_of(text) if t)) for key, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    merged = {}
    for item, text in items:
        merged.setdefault(item, set()).update(t for t in terms_of(text) if t)
    rows = set()
    for item, terms in merged.items():
        found = []
        for key, c in counts:
            score = 0
            for t in terms & c.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                longer = 10 + 90 * c.total() * n // total
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * longer))
            if score > 0:
                found.append((-score, key))
        rows |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:k], 1)}
    return rows


def made_up_documents(n):
    """Texts of random words, some of them copies, with odd ones among them."""
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(60)] + ["École", "élan", "ÀB", "x-Y_z", "7", "İstanbul"])
    odd = [None, "", " \n\t", "!?", "w1 " * 3000, "W1 w2 w3", "w1\x00w2"]
    texts = [" ".join(words[rng.geometric(0.06, rng.integers(1, 40)) % len(words)]) for _ in range(n)]
    return list(enumerate(odd + texts + texts[: n // 3]))


def test_ranking_agrees_with_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEARCH_BYTES", 60)  # several groups of items
    docs = made_up_documents(150)
    items = [("a", "w1 w2 W2 w40"), ("b", docs[30][1]), ("b", "école ÉCOLE"), ("c", None), ("d", "zzz"), (None, "W7"), ("a", "w1 w2 W2 w40")]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], DOCS)
    found = rank_documents(table, spark.createDataFrame(items, "item_id string, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_ranking(docs, items)


def test_empty_tables_and_missing_keys(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id bigint, text string")
    assert rank_documents(none, items).isEmpty()
    assert rank_documents(spark.createDataFrame([(None, "one"), (5, None)], none.schema), items).isEmpty()
    assert rank_documents(spark.createDataFrame([(5, "one")], none.schema), items.limit(0)).isEmpty()


@pytest.mark.parametrize("rows", [1, 16, 17, 1000])
def test_tree_finds_what_a_full_scan_finds_and_opens_fewer_leaves(rows):
    rng = np.random.default_rng(rows)
    table = np.where(rng.random((rows, 40)) < 0.2, rng.integers(1, 10**9, (rows, 40)), 0)
    table[:, 20:][: rows // 2] = 0
    table[:, :20][rows // 2 :] = 0
    table[:, 0] += 1
    row, term = np.nonzero(table)
    tree = BallTree(np.arange(rows) * 3, row, term, table[row, term])
    opened = []
    scored = tree.leaf_scores
    tree.leaf_scores = lambda leaves, terms: opened.extend(leaves) or scored(leaves, terms)
    terms = np.array([1, 5, 6])
    scores = table[:, terms].sum(1)
    best = sorted((-int(s), i * 3) for i, s in enumerate(scores) if s > 0)[:10]
    assert tree.search(terms, [], 10) == best
    assert rows < 1000 or len(opened) < (1 << tree.depth)

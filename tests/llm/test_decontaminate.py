"""Phrase search by FM-index against a plain search over every position."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from amicus.llm import decontaminate
from amicus.llm.decontaminate import benchmark_passages, find_phrases, hit_words, phrases_of


def _plain(text, items, window):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(pattern, (text or "").translate(lower))
    hit, found = set(), set()
    for item, item_text in items:
        own = re.findall(pattern, (item_text or "").translate(lower))
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_random_texts_match_a_plain_search():
    rng = random.Random(2)
    letters = ["a", "b", "C", "é", "4", "zz"]
    for trial in range(60):
        def make(n):
            return " ".join(rng.choices(letters, k=n))

        items = [(str(i), make(rng.randrange(0, 9))) for i in range(5)] + [("9", None)]
        texts = [make(rng.randrange(0, 60)) for _ in range(8)] + [None, "", "..", "unknown a b"]
        texts += texts[:2]
        blocks = [phrases_of(items[:3], 4), phrases_of(items[3:], 4)] if trial % 2 else [phrases_of(items, 4)]
        got = [(n, sum(b - a for a, b in s), i) for n, s, i in find_phrases(texts, blocks)]
        assert got == [_plain(t, items, 4) for t in texts]


def test_column_on_small_tables(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, passage), (2, "Short item"), (3, None)], "item_id bigint, text string")
    docs = [(1, f"before, {passage.upper()} after"), (2, "a SHORT--item"), (3, None), (4, passage[: len(passage) // 2])]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = frame.select("doc_id", benchmark_passages(F.col("text"), items).alias("p"))
    rows = {r.doc_id: (r.p.n_words, r.hit, r.p["items"]) for r in found.select("*", hit_words(F.col("p")).alias("hit")).collect()}
    assert rows == {1: (22, 20, ["1"]), 2: (3, 2, ["2"]), 3: (0, 0, []), 4: (rows[4][0], 0, [])}
    empty = frame.select(benchmark_passages(F.col("text"), items.limit(0)).alias("p"))
    assert [r.p["items"] for r in empty.collect()] == [[]] * 4


def test_texts_are_searched_in_shards_of_bounded_size():
    texts = ["a" * 30, None, "b" * 80, "", "c" * 10]
    shards = list(decontaminate._shards(pa.array(texts), most=100))
    assert shards == [texts[:3], texts[3:]]

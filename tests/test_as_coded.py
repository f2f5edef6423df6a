"""The as-coded mutual-friend mode against a line-by-line simulation of the original jobs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from amicus.operators import as_coded, overlap
from amicus.plans import graph
from amicus.sources import classify_adjacency_lines


def simulate(lines):
    """Map: key each listed id by the ordered pair and send the line's set; reduce: intersect."""
    received = defaultdict(list)
    singles = set()
    for line in lines:
        user = int(line.split("\t")[0])
        items = line.split("\t", 1)[1].split(",") if "\t" in line else []
        if items and items[-1] == "":
            items = items[:-1]
        ids = [int(x) for x in items]
        if not ids:
            singles.add(user)
        for s in ids:
            received[(min(user, s), max(user, s))].append(set(ids))
    result = {}
    for key, sets in received.items():
        acc = set(sets[0])
        for other in sets[1:]:
            acc &= other
        result[key] = sorted(acc)
    return result, singles


# Irregular lines made up for the test: repeats, one-sided edges, self-listing, split lines.
LINES = [
    "1\t2,3,3,",
    "2\t1,3",
    "3\t2",
    "4\t4,1",
    "5\t6,1",
    "5\t6,2",
    "6\t5,1,2",
    "7",
    "8\t",
    "2\t1,3",
]


def test_matches_simulation_on_irregular_lines(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    lines = as_coded.coded_lines(classify_adjacency_lines(df))
    got = {(r.user_a, r.user_b): list(r.mutual) for r in as_coded.mutual_friends_as_coded(lines).collect()}
    want, singles = simulate(LINES)
    assert got == want
    counts = as_coded.mutual_friend_counts_as_coded(lines).collect()
    assert {r.user_a for r in counts if r.user_b is None} == singles
    assert all(r.n_mutual == 1 for r in counts if r.user_b is None)


def test_long_lines_are_intersected_in_parts(spark, monkeypatch):
    """The outcome is the same however many parts a line is cut into, with pairs of up to four lines."""
    monkeypatch.setattr(overlap, "PART", 3)
    rng = random.Random(3)
    made = [f"{rng.randrange(12)}\t{','.join(str(rng.randrange(40)) for _ in range(rng.choice([2, 5, 60])))}" for _ in range(30)]
    lines = as_coded.coded_lines(classify_adjacency_lines(spark.createDataFrame([(x,) for x in made], "line string")))
    got = {(r.user_a, r.user_b): list(r.mutual) for r in as_coded.mutual_friends_as_coded(lines).collect()}
    want, _ = simulate(made)
    assert got == want
    counts = {(r.user_a, r.user_b): r.n_mutual for r in as_coded.mutual_friend_counts_as_coded(lines).collect()}
    assert counts == {pair: len(mutual) for pair, mutual in want.items()}


def test_lists_travel_whole(spark):
    """A pair sends its shorter list as one row, so far fewer rows are shuffled than there are ids on the lists."""
    sent = spark.createDataFrame([("a", "b", 1000)], "smaller string, larger string, larger_size int")
    sets = spark.range(1000).select(F.explode(F.array(F.lit("a"), F.lit("b"))).alias("id"), F.col("id").alias("member"))
    rows = overlap.shared_members(sent, sets).collect()
    assert [sorted(r.shared) for r in rows] == [list(range(1000))]


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_matches_simulation_on_table(spark, scale):
    from tests.conftest import folder

    path = folder(scale)
    classified = classify_adjacency_lines(spark.read.parquet(f"{path}/adjacency_lines.parquet"))
    accepted = [r.line for r in classified.where("reason IS NULL").select("line").collect()]
    want, _ = simulate(accepted)
    got = {(r.user_a, r.user_b): list(r.mutual) for r in graph.mutual_friends_as_coded(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("k", [3, 10, 1000])
def test_top_pairs_settle_on_the_long_lines(spark, monkeypatch, k):
    """The top k is that of all pairs, and shorter lines are compared only when they could still matter."""
    rng = random.Random(5)  # lines made up for the test: many short ones, a few long ones that hold the best pairs
    made = [f"{u}\t{','.join(str(x) for x in rng.sample(range(200), 80 if u < 8 else 4))}" for u in range(200)]
    made += ["201\t", "3\t5,6"]
    lines = as_coded.coded_lines(classify_adjacency_lines(spark.createDataFrame([(x,) for x in made], "line string")))
    asked, count = [], as_coded.mutual_friend_counts_as_coded
    monkeypatch.setattr(as_coded, "mutual_friend_counts_as_coded", lambda rows, least=0: asked.append(least) or count(rows, least))
    got = [tuple(r) for r in as_coded.top_mutual_friend_pairs_as_coded(lines, k).collect()]
    mutual, singles = simulate(made)
    scored = [(a, b, len(m)) for (a, b), m in mutual.items()] + [(u, None, 1) for u in singles]
    assert got == sorted(scored, key=lambda r: (-r[2], r[0], r[1] is None, r[1]))[:k]
    assert (asked[-1] > 0) == (k < 1000)

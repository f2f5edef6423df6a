"""Top-k helpers against plain sorting, with ties and one very large group."""

from __future__ import annotations

import random

from amicus.operators import ranking
from amicus.operators.ranking import best_unseen, top_k, top_k_per_group


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(3)
    # Made-up scores: group 0 is much larger than the rest, and scores repeat to force ties.
    rows = [(0, i, rng.randint(0, 20)) for i in range(5000)]
    rows += [(g, i, rng.randint(0, 5)) for g in range(1, 40) for i in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "g long, item long, score long")
    got = {}
    for r in top_k_per_group(df, "g", "score", ["item"], k=10, buckets=8).collect():
        got.setdefault(r.g, []).append((r.rank, r.item, r.score))
    want = {}
    for g in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want[g] = [(i + 1, r[1], r[2]) for i, r in enumerate(best)]
    assert {g: sorted(v) for g, v in got.items()} == want


def test_top_k_order_and_ties(spark):
    df = spark.createDataFrame([(3, 5), (1, 5), (2, 7), (4, 1)], "id long, score long")
    assert [tuple(r) for r in top_k(df, "score", 3, ["id"]).collect()] == [(2, 7), (1, 5), (3, 5)]


def test_best_unseen_in_small_blocks(spark):
    """Items seen in runs and gaps across blocks, unknown items, and one user who has seen everything."""
    rng = random.Random(3)
    items = [(f"i{n:02d}", float(rng.randint(0, 5))) for n in range(37)]
    names = [i for i, _ in sorted(items, key=lambda x: (-x[1], x[0]))]
    seen = {u: set(rng.sample(names, u)) for u in range(1, 36)}
    seen |= {100: set(names), 101: set(names[:20]), 102: {"unknown"}, 103: set(names[:3] + names[4:12])}
    rows = [(u, i) for u, some in seen.items() for i in some] * 2
    got = best_unseen(
        spark.createDataFrame(rows, "u int, i string"), spark.createDataFrame(items, "i string, score double"), "u", "i", k=3, block=4
    )
    want = {(u, n + 1, i) for u, some in seen.items() for n, i in enumerate([x for x in names if x not in some][:3])}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want


def test_best_unseen_looks_through_blocks_only_for_users_who_know_the_first(spark, monkeypatch):
    """Made-up users: one has seen nearly all of the best items, the others any few."""
    looked = []
    by_blocks = ranking._unseen_by_blocks
    monkeypatch.setattr(ranking, "_unseen_by_blocks", lambda seen, *rest: looked.extend(seen.distinct().collect()) or by_blocks(seen, *rest))
    rng = random.Random(8)
    seen = {u: set(rng.sample(range(100), 6)) for u in range(50)} | {50: set(range(15))}
    rows = spark.createDataFrame([(u, i) for u, some in seen.items() for i in some], "u int, i int")
    got = best_unseen(rows, spark.createDataFrame([(i, -i) for i in range(100)], "i int, score int"), "u", "i", k=3, block=16)
    want = {(u, n + 1, i) for u, some in seen.items() for n, i in enumerate(sorted(set(range(100)) - some)[:3])}
    assert {tuple(r) for r in got.collect()} == want
    assert {r.u for r in looked} == {50}

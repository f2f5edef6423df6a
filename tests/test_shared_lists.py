"""Mutual friends from lists that are sent whole."""

from __future__ import annotations

import random

from amicus.operators import mutual, overlap, triangles


def test_one_row_for_each_pair(spark):
    """A pair's shared friends come as one list, not as one row each, and long lists in a few parts."""
    everyone = range(30)
    edges = spark.createDataFrame([(a, b) for a in everyone for b in everyone if a != b], "user_id bigint, friend_id bigint")
    pairs = edges.where("user_id < friend_id").toDF("user_a", "user_b")
    rows = mutual.shared_neighbors(pairs, edges).collect()
    assert len(rows) == 30 * 29 // 2
    assert all(set(r.shared) == set(everyone) - {r.user_a, r.user_b} for r in rows)


def test_triangles_with_lists_in_parts(spark, monkeypatch):
    monkeypatch.setattr(overlap, "PART", 4)
    rng = random.Random(1)
    friends = {u: set() for u in range(40)}
    for u in friends:
        for v in rng.sample(range(40), 30 if u < 3 else 4):
            if u != v:
                friends[u].add(v)
                friends[v].add(u)
    edges = spark.createDataFrame([(u, v) for u, vs in friends.items() for v in vs], "user_id bigint, friend_id bigint")
    want = {u: sum(len(friends[u] & friends[v]) for v in vs) // 2 for u, vs in friends.items()}
    users = edges.select("user_id").distinct()
    assert {r.user_id: r.triangles for r in triangles.triangles_per_user(users, edges).collect()} == want
    assert triangles.triangle_count(edges).first().triangles == sum(want.values()) // 3


def test_every_triangle_is_found_once(spark):
    """Nine friends around two hubs: each triangle comes once, not once for each of its three friendships."""
    links = {(h, u) for h in (0, 1) for u in range(2, 9)} | {(0, 1), (2, 3), (3, 4)}
    edges = spark.createDataFrame([e for a, b in links for e in [(a, b), (b, a)]], "user_id bigint, friend_id bigint")
    found = [frozenset((r.user_a, r.user_b, w)) for r in triangles.triangle_corners(edges).collect() for w in r.shared]
    want = {frozenset((a, b, c)) for a, b in links for c in range(9) if {(min(a, c), max(a, c)), (min(b, c), max(b, c))} <= links}
    assert len(found) == len(want) and set(found) == want


def test_top_pairs_compare_long_lists_first(spark, monkeypatch):
    """The top k is that of all pairs, ties and pairs without mutual friends included."""
    rng = random.Random(2)
    links = {(a, b) for a in range(25) for b in range(a) if rng.random() < 0.8}
    links |= {(a, rng.randrange(a)) for a in range(25, 900)}
    edges = spark.createDataFrame([e for a, b in links for e in [(a, b), (b, a)]], "user_id bigint, friend_id bigint")
    pairs = edges.where("user_id < friend_id").toDF("user_a", "user_b")
    want = [tuple(r) for r in mutual.top_pairs(mutual.mutual_friend_counts(pairs, edges), 2000).collect()]
    compared, count = [], mutual.mutual_friend_counts
    monkeypatch.setattr(mutual, "mutual_friend_counts", lambda asked, lists: compared.append(asked.count()) or count(asked, lists))
    for k in (10, 2000):
        assert [tuple(r) for r in mutual.top_mutual_pairs(pairs, edges, k).collect()] == want[:k]
        assert (compared[-1] < len(links) / 2) == (k == 10)

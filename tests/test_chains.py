"""Friend chains against a breadth-first search per pair."""

from __future__ import annotations

import random
from collections import deque

import pytest

from amicus.operators.chains import _hub_levels, friend_chains
from amicus.plans import graph, inputs
from amicus.session import RoundTables
from tests.conftest import folder


def hops_from(friends, source):
    seen, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for v in friends.get(u, ()):
            if v not in seen:
                seen[v] = seen[u] + 1
                queue.append(v)
    return seen


def check(rows, friends, pairs):
    assert len(rows) == len(pairs) and {(r.user_a, r.user_b) for r in rows} == set(pairs)
    known = {a: hops_from(friends, a) for a, _ in pairs}
    for r in rows:
        assert r.hops == known[r.user_a].get(r.user_b)
        if r.hops is None:
            assert r.chain is None
        else:
            assert (r.chain[0], r.chain[-1], len(r.chain)) == (r.user_a, r.user_b, r.hops + 1)
            assert all(v in friends[u] for u, v in zip(r.chain, r.chain[1:]))


def symmetric(pairs):
    friends = {}
    for a, b in pairs:
        friends.setdefault(a, set()).add(b)
        friends.setdefault(b, set()).add(a)
    return friends


@pytest.mark.parametrize("n_hubs", [1, 3, 16])
def test_chains_are_shortest(spark, n_hubs):
    """A ring with a few short cuts, one hub with many friends, a path of its own, and a separate triangle."""
    rng = random.Random(n_hubs)
    ring = [(i, (i + 1) % 60) for i in range(60)] + [(i, (i + 2) % 60) for i in range(0, 60, 2)]
    cuts = [tuple(rng.sample(range(60), 2)) for _ in range(3)]
    star = [(1000, i) for i in range(20, 45, 2)]
    path = [(2000 + i, 2001 + i) for i in range(9)]
    friends = symmetric(ring + cuts + star + path + [(3000, 3001), (3001, 3002), (3000, 3002)])
    users = [*friends, 9999, 9998]
    asked = {tuple(sorted(rng.sample(users, 2))) for _ in range(250)} | {(2000, 2009), (9998, 9999), (3000, 3002), (1000, 2000)}
    edges = spark.createDataFrame([(u, v) for u in friends for v in friends[u]], "user_id bigint, friend_id bigint")
    pairs = spark.createDataFrame(sorted(asked), "user_a bigint, user_b bigint")
    check(friend_chains(edges, pairs, n_hubs).collect(), friends, sorted(asked))


def test_chains_of_requests(spark):
    for name in ("sf0.001", "odd"):
        edges = inputs.Graph.read(spark, folder(name)).edges.collect()
        friends = {}
        for u, v in edges:
            friends.setdefault(u, set()).add(v)
        asked = {
            (min(r.user_x, r.user_y), max(r.user_x, r.user_y))
            for r in inputs.pair_requests(spark, folder(name)).collect()
            if r.user_x is not None and r.user_y is not None and r.user_x != r.user_y
        }
        check(graph.friend_chains_for_requested_pairs(spark, folder(name)).collect(), friends, sorted(asked))


def test_no_friends_no_chains(spark):
    edges = spark.createDataFrame([], "user_id bigint, friend_id bigint")
    pairs = spark.createDataFrame([(1, 2)], "user_a bigint, user_b bigint")
    assert [tuple(r) for r in friend_chains(edges, pairs).collect()] == [(1, 2, None, None)]
    assert friend_chains(edges, pairs.limit(0)).isEmpty()


def test_all_hubs_share_a_row_for_each_user(spark):
    """A path of six users, searched from both ends at once."""
    friends = symmetric([(i, i + 1) for i in range(5)])
    edges = spark.createDataFrame([(u, v) for u in friends for v in friends[u]], "user_id bigint, friend_id bigint")
    with RoundTables(spark, "test") as rounds:
        levels = [{tuple(r) for r in level.collect()} for level in _hub_levels([0, 4], edges, rounds)]
    assert levels == [{(0, 1), (4, 2)}, {(1, 1), (3, 2), (5, 2)}, {(2, 3)}, {(3, 1), (1, 2)}, {(4, 1), (0, 2)}, {(5, 1)}]

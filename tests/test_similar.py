"""Users with nearly the same friends against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from amicus.operators import similar
from amicus.operators.mutual import mutual_friend_counts
from amicus.operators.similar import similar_users
from amicus.plans import graph, inputs
from tests.conftest import folder


def _all_pairs(friends: dict[int, frozenset], least: float) -> dict[tuple[int, int], float]:
    """Equal sets with the smallest id of their group, and those ids among each other."""
    first: dict[frozenset, int] = {}
    want = {}
    for user in sorted(friends):
        if first.setdefault(friends[user], user) != user:
            want[first[friends[user]], user] = 1.0
    members: dict[int, set] = {}
    for fs, user in first.items():
        for f in fs:
            members.setdefault(f, set()).add(user)
    for a, b in {pair for users in members.values() for pair in combinations(sorted(users), 2)}:
        overlap = len(friends[a] & friends[b]) / len(friends[a] | friends[b])
        if overlap >= least:
            want[a, b] = overlap
    return want


@pytest.mark.parametrize("least", [0.6, 0.8])
def test_groups_of_equal_and_nearly_equal_lists(spark, least):
    rng = random.Random(9)
    friends = {}
    for group in range(60):  # made-up circles: one list each, kept as it is or changed a little
        base = rng.sample(range(10_000, 20_000), rng.randint(1, 40))
        for _ in range(rng.randint(1, 12)):
            kept = [f for f in base if rng.random() < 0.95] if rng.random() < 0.6 else base
            if kept:
                friends[len(friends)] = frozenset(kept)
    rows = [(u, f) for u, fs in friends.items() for f in fs]
    got = similar_users(spark.createDataFrame(rows, "user_id long, friend_id long"), least=least).collect()
    want = _all_pairs(friends, least)
    found = {(r.user_a, r.user_b): r.similarity for r in got}
    assert len(found) == len(got)
    assert all(abs(want[pair] - overlap) < 1e-12 for pair, overlap in found.items())
    assert found.keys() == want.keys()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_users_of_the_graph(spark, scale):
    path = folder(scale)
    lines = inputs.adjacency_lines(spark, path).unionByName(inputs.signup_lines(spark, path))
    friends: dict[int, set] = {}
    for r in inputs.Graph(lines).edges.collect():
        friends.setdefault(r.user_id, set()).add(r.friend_id)
    want = _all_pairs({user: frozenset(fs) for user, fs in friends.items()}, 0.8)
    found = {(r.user_a, r.user_b): r.similarity for r in graph.similar_users_approx(spark, path).collect()}
    assert found.keys() == want.keys() and found


def test_strangers_who_share_one_popular_friend_are_not_compared(spark, monkeypatch):
    """Made-up users who all know user 0 and otherwise only people of their own."""
    compared = []
    monkeypatch.setattr(similar, "mutual_friend_counts", lambda pairs, _edges: compared.append(pairs.count()) or mutual_friend_counts(pairs, _edges))
    rows = [(u, f) for u in range(1, 1500) for f in (0, 10_000 + 3 * u, 10_001 + 3 * u, 10_002 + 3 * u)]
    assert similar_users(spark.createDataFrame(rows, "user_id long, friend_id long")).isEmpty()
    assert compared == [0]


def test_friend_lists_stay_in_place(spark, monkeypatch):
    """Counting by user moves no list: they are dealt out by user once."""
    plans = []

    def counted(pairs, lists):
        plans.append(lists.groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString())
        return mutual_friend_counts(pairs, lists)

    monkeypatch.setattr(similar, "mutual_friend_counts", counted)
    rows = [(u, f) for u in range(3) for f in range(10, 20) if (u, f) != (2, 10)]
    got = similar_users(spark.createDataFrame(rows, "user_id long, friend_id long")).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 1.0), (0, 2, 0.9)]
    assert len(plans) == 1 and "hashpartitioning(user_id" not in plans[0]

"""Iterative graph algorithms against brute-force versions computed in plain Python/numpy."""

from __future__ import annotations

from collections import Counter, deque

import numpy as np
import pytest
from amicus.plans import graph
from tests.conftest import folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean_graph(request, spark):
    path = folder(request.param)
    adj = {r.user_id: list(r.friends) for r in graph.symmetric_adjacency(spark, path).collect()}
    return path, adj


def _components(adj):
    label = {}
    for u in sorted(adj):
        if u in label:
            continue
        label[u] = u
        queue = deque([u])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in label:
                    label[y] = u
                    queue.append(y)
    return label


def test_connected_components(spark, clean_graph):
    path, adj = clean_graph
    got = {r.user_id: r.component_id for r in graph.connected_components(spark, path).collect()}
    assert got == _components(adj)


def test_component_sizes_law(spark, clean_graph):
    path, adj = clean_graph
    rows = graph.component_sizes(spark, path).collect()
    assert sum(r.n_users for r in rows) == len(adj)
    assert sum(r.n_friendships for r in rows) == sum(len(v) for v in adj.values()) // 2


def test_degrees_of_separation(spark, clean_graph):
    path, adj = clean_graph
    got = {r.user_id: r.hops for r in graph.degrees_of_separation(spark, path).collect()}
    want = {}
    if 0 in adj:
        want[0] = 0
        queue = deque([0])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in want:
                    want[y] = want[x] + 1
                    queue.append(y)
    assert got == want


def test_pagerank_fixed_point(spark, clean_graph):
    path, adj = clean_graph
    ids = sorted(adj)
    index = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    dangling = np.zeros(n, dtype=bool)
    for u, fs in adj.items():
        if not fs:
            dangling[index[u]] = True
        for v in fs:
            m[index[v], index[u]] = 1.0 / len(fs)
    # Solve rank = 0.15/n + 0.85 (M rank + dangling mass / n) exactly.
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling.astype(float)) / n)
    want = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {r.user_id: r.rank for r in graph.pagerank(spark, path).collect()}
    assert set(got) == set(ids)
    rel = max(abs(got[u] - want[index[u]]) / want[index[u]] for u in ids)
    assert rel < 1e-3


def _cores(adj):
    deg = {u: len(v) for u, v in adj.items()}
    core = {}
    remaining = set(adj)
    k = 0
    while remaining:
        k = max(k, min(deg[u] for u in remaining))
        stack = [u for u in remaining if deg[u] <= k]
        while stack:
            u = stack.pop()
            if u not in remaining:
                continue
            remaining.discard(u)
            core[u] = k
            for v in adj[u]:
                if v in remaining:
                    deg[v] -= 1
                    if deg[v] <= k:
                        stack.append(v)
    return core


def test_k_core_numbers(spark, clean_graph):
    path, adj = clean_graph
    got = {r.user_id: r.core for r in graph.k_core_numbers(spark, path).collect()}
    assert got == _cores(adj)


def test_label_propagation_ends_when_nobody_wants_to_change(spark, clean_graph):
    path, adj = clean_graph
    comp = _components(adj)
    got = {r.user_id: r.community_id for r in graph.label_propagation_communities(spark, path).collect()}
    assert set(got) == set(adj)
    assert all(comp[got[u]] == comp[u] for u in adj)
    for user, friends in adj.items():
        labels = Counter(got[f] for f in friends)
        assert labels[got[user]] == max(labels.values(), default=0)

"""Components by contraction against a plain search, on paths, stars and random small graphs."""

from __future__ import annotations

import random

from amicus.operators.components import component_labels


def _search(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    label = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            x = stack.pop()
            if x not in label:
                label[x] = start
                stack.extend(near[x])
    return label


def test_many_small_graphs_at_once(spark):
    rng = random.Random(5)
    edges = [(1, 5), (5, 4), (4, 3), (3, 2)]  # a path whose small ends are far apart
    edges += [(i, i + 1) for i in range(100, 400)]
    edges += [(1000, 1000 + i) for i in range(1, 200)]
    for graph in range(300):
        base = 10_000 + 10 * graph
        edges += [(base + rng.randrange(8), base + rng.randrange(8)) for _ in range(rng.randrange(1, 9))]
    edges = [e for e in edges if e[0] != e[1]]
    frame = spark.createDataFrame(edges + edges[:20] + [(7, 7), (None, 3)], "a bigint, b bigint")
    got = {r.node: r.component for r in component_labels(frame).collect()}
    assert got == _search(edges)


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "a bigint, b bigint")).collect() == []

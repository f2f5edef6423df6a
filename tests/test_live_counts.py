"""Live counts of mutual friends against a full recount after every delivery, across stops."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from amicus.sources.tables import FRIENDSHIP_CHANGE_SCHEMA
from amicus.streaming import mutual
from amicus.streaming.changes import read_change_stream

START = dt.datetime(2026, 3, 1)


def recount(pairs, changes):
    """Counts of all pairs after the latest change of each."""
    latest = {}
    for number, user, friend, action, at, _ in changes:
        action = action.strip().lower()
        if friend is not None and user != friend and action in ("add", "remove"):
            pair = min(user, friend), max(user, friend)
            latest[pair] = max(latest.get(pair, (START - dt.timedelta(1), 0, "")), (at, number, action))
    friends = ({*pairs} | {p for p, x in latest.items() if x[2] == "add"}) - {p for p, x in latest.items() if x[2] == "remove"}
    near = {}
    for a, b in friends:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    return {(a, b): len(near[a] & near[b]) for a, b in friends}


@pytest.mark.parametrize("whole_every", [2, 20])
def test_counts_equal_a_recount_after_every_delivery(spark, tmp_path, monkeypatch, whole_every):
    """Made-up changes among a few users, some delivered again or long after later ones."""
    monkeypatch.setattr(mutual, "WHOLE_EVERY", whole_every)
    rng = random.Random(whole_every)
    pairs = rng.sample(list(combinations(range(12), 2)), 30)
    changes = [
        (i, rng.randrange(12), rng.choice([None, *range(13)]), rng.choice(["add", "remove", " ADD", "block"]), START + dt.timedelta(hours=rng.randrange(40)), START)
        for i in range(100)
    ]
    rng.shuffle(changes)
    friends = spark.createDataFrame(pairs, "user_a bigint, user_b bigint")
    landing, root, seen = str(tmp_path / "landing"), str(tmp_path / "counts"), []
    for number in range(4):
        delivery = changes[25 * number : 25 * number + 25] + rng.sample(seen, min(len(seen), 5))
        seen += delivery
        spark.createDataFrame(delivery, FRIENDSHIP_CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the second run finds nothing new
            mutual.live_counts_query(friends, read_change_stream(spark, landing), root).awaitTermination()
        rows = mutual.current_counts(spark, root).collect()
        assert {(r.user_a, r.user_b): r.n_mutual for r in rows} == recount(pairs, seen)
        assert len(rows) == len({r[:2] for r in rows})


def test_a_batch_that_stopped_half_way_is_done_again(spark, tmp_path):
    changes = spark.createDataFrame([(1, 1, 3, "add", START, START)], FRIENDSHIP_CHANGE_SCHEMA)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "counts")
    changes.write.parquet(landing)
    friends = spark.createDataFrame([(1, 2), (2, 3)], "user_a bigint, user_b bigint")
    (tmp_path / "counts/changed/0_half/").mkdir(parents=True)
    (tmp_path / "counts/changed/0_half/part-0.parquet").write_text("half a file")
    mutual.live_counts_query(friends, read_change_stream(spark, landing), root).awaitTermination()
    assert sorted(map(tuple, mutual.current_counts(spark, root).collect())) == [(1, 2, 1), (1, 3, 1), (2, 3, 1)]

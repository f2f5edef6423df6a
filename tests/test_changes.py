"""Change-feed queries against reference SQL, plus the idempotence of the pair-state merge."""

from __future__ import annotations

import datetime as dt

import pytest

from amicus.operators import changes as c
from amicus.operators import history as h
from amicus.plans import changes, changes_sql
from tests.conftest import duck, duck_rows, folder, normalize, spark_rows

CASES = [
    (changes.dedupe_friendship_changes, changes_sql.CLEAN_FRIENDSHIP_CHANGES_SQL, False),
    (changes.late_friendship_changes, changes_sql.LATE_FRIENDSHIP_CHANGES_SQL, False),
    (changes.apply_friendship_changes, changes_sql.GRAPH_AFTER_CHANGES_SQL, False),
    (changes.friendship_history, changes_sql.FRIENDSHIP_PERIODS_SQL, False),
    (changes.mutual_friends_when_befriended, changes_sql.MUTUAL_FRIENDS_AT_START_SQL, False),
    (changes.degree_change_per_user, changes_sql.DEGREE_CHANGES_SQL, False),
    (changes.top_mutual_friend_pairs_after_changes, changes_sql.TOP_PAIRS_AFTER_CHANGES_SQL, True),
    (changes.hourly_friendship_activity, changes_sql.HOURLY_FRIENDSHIP_ACTIVITY_SQL, False),
]


def _plain(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[q.__name__ for q, _, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql, ordered):
    path = folder(scale)
    got = normalize(_plain(spark_rows(query(spark, path))), ordered)
    want = normalize(_plain(duck_rows(duck(path), sql)), ordered)
    assert got == want


def _change(cid, u, f, action, minute):
    t = dt.datetime(2026, 3, 1, 0, minute)
    return (cid, u, f, action, t, t)


def test_merge_is_idempotent_and_order_free(spark):
    schema = "change_id bigint, user_id bigint, friend_id bigint, action string, changed_at timestamp, received_at timestamp"
    start = spark.createDataFrame([(1, 2), (2, 3)], "user_a bigint, user_b bigint")
    batch1 = spark.createDataFrame(
        [_change(10, 1, 2, "remove", 5), _change(11, 3, 1, "add", 6)], schema
    )
    # An older change arriving after a newer one for the same pair must not win.
    batch2 = spark.createDataFrame([_change(9, 2, 1, "add", 1), _change(12, 2, 3, "remove", 7)], schema)
    state = c.merge_pair_state(c.pair_state(start), batch1)
    state = c.merge_pair_state(state, batch2)
    replayed = c.merge_pair_state(c.merge_pair_state(state, batch1), batch2)
    pairs = sorted(tuple(r) for r in c.state_pairs(state).collect())
    assert pairs == [(1, 3)]
    assert sorted(tuple(r) for r in c.state_pairs(replayed).collect()) == pairs


def test_stored_upserts_apply_each_change_once(spark):
    import tempfile

    from amicus.plans.changes import ChangedGraph, stored_graph, upsert_friendship_changes

    path = folder("sf0.01")
    cg = ChangedGraph(spark, path)
    feed = inputs_changes(spark, path)
    first, second = feed.randomSplit([0.5, 0.5], seed=11)
    root = tempfile.mkdtemp(prefix="amicus-upsert-", dir="/tmp") + "/state"
    upsert_friendship_changes(spark, root, first, cg.before.pairs)
    upsert_friendship_changes(spark, root, second, cg.before.pairs)
    # A restart that replays the second batch changes nothing.
    upsert_friendship_changes(spark, root, second, cg.before.pairs)
    got = normalize(spark_rows(stored_graph(spark, root, cg.users)), False)
    want = normalize(spark_rows(changes.apply_friendship_changes(spark, path)), False)
    assert got == want


def test_upserts_go_on_after_a_crash_during_a_write(spark, tmp_path):
    schema = "change_id bigint, user_id bigint, friend_id bigint, action string, changed_at timestamp, received_at timestamp"
    start = spark.createDataFrame([(1, 2)], "user_a bigint, user_b bigint")
    root = str(tmp_path / "state")
    changes.upsert_friendship_changes(spark, root, spark.createDataFrame([_change(1, 2, 3, "add", 1)], schema), start)
    # What a job leaves that dies while it writes: a part of the next version, and no mark of success.
    (tmp_path / "state" / "version=2").mkdir()
    (tmp_path / "state" / "version=2" / "part-0").write_text("")
    changes.upsert_friendship_changes(spark, root, spark.createDataFrame([_change(2, 1, 2, "remove", 2)], schema), start)
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    got = {r.user_id: r.friends for r in changes.stored_graph(spark, root, users).collect()}
    assert got == {1: [], 2: [3], 3: [2]}


def test_periods_of_one_pair(spark):
    schema = "change_id bigint, user_id bigint, friend_id bigint, action string, changed_at timestamp, received_at timestamp"
    feed = [
        _change(1, 1, 2, "add", 1),  # friends already
        _change(2, 2, 1, "remove", 2),
        _change(3, 1, 2, "remove", 3),
        _change(5, 1, 2, "add", 4),
        _change(4, 1, 2, "remove", 4),  # the same instant: the greater id counts
    ]
    pairs = spark.createDataFrame([(1, 2)], "user_a bigint, user_b bigint")
    got = h.friendship_periods(pairs, spark.createDataFrame(feed, schema)).collect()
    at = lambda minute: dt.datetime(2026, 3, 1, 0, minute)
    assert sorted((r.period, r.friends_from, r.friends_until) for r in got) == [(1, None, at(2)), (2, at(4), None)]


def inputs_changes(spark, path):
    from amicus.plans import inputs

    return inputs.friendship_changes(spark, path)

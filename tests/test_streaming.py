"""Streaming jobs: restarts, replayed batches and final results equal to the batch queries."""

from __future__ import annotations

import os
import tempfile

import pytest

from amicus.plans import changes, inputs, ratings, streams
from amicus.streaming import changes as sc
from amicus.streaming import reviews as sr
from tests.conftest import folder, normalize, spark_rows


@pytest.fixture(scope="module")
def landing(spark):
    """The sf0.01 review lines split into a first and a second delivery of files."""
    root = tempfile.mkdtemp(prefix="amicus-landing-", dir="/tmp")
    lines = spark.read.parquet(f"{folder('sf0.01')}/review_lines.parquet")
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.parquet(f"{root}/part1")
    second.repartition(3).write.parquet(f"{root}/part2")
    return root


def _deliver(spark, landing_root, target, part):
    spark.read.parquet(f"{landing_root}/{part}").write.mode("append").parquet(target)


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_business_ratings_survive_restart_and_replay(spark, landing):
    work = tempfile.mkdtemp(prefix="amicus-stream-", dir="/tmp")
    incoming = f"{work}/incoming"
    paths = sr.StreamPaths(f"{work}/job")
    _deliver(spark, landing, incoming, "part1")
    sr.run_to_end(sr.business_ratings_queries(sr.read_line_stream(spark, incoming), paths))
    _deliver(spark, landing, incoming, "part2")
    sr.run_to_end(sr.business_ratings_queries(sr.read_line_stream(spark, incoming), paths))
    # Forget that the last batch was committed: the restart replays it with the same id.
    _drop_last_commit(paths.checkpoint("results"))
    sr.run_to_end(sr.business_ratings_queries(sr.read_line_stream(spark, incoming), paths))
    got = normalize(spark_rows(sr.current_business_ratings(spark, paths)), False)
    want = normalize(spark_rows(ratings.business_avg_rating(spark, folder("sf0.01"))), False)
    assert got == want
    rejected = spark.read.parquet(paths.quarantine)
    assert rejected.count() == ratings.inputs.review_lines(spark, folder("sf0.01")).count() - inputs.reviews(
        spark, folder("sf0.01")
    ).count()


def test_user_locality_and_top_rated_streams(spark, landing):
    work = tempfile.mkdtemp(prefix="amicus-stream-", dir="/tmp")
    incoming = f"{work}/incoming"
    businesses = inputs.businesses(spark, folder("sf0.01"))
    users = sr.StreamPaths(f"{work}/users")
    top = sr.StreamPaths(f"{work}/top")
    for part in ["part1", "part2"]:
        _deliver(spark, landing, incoming, part)
        sr.run_to_end(sr.user_locality_queries(sr.read_line_stream(spark, incoming), businesses, users))
        sr.run_to_end(sr.top_rated_queries(sr.read_line_stream(spark, incoming), businesses, top))
    got = normalize(spark_rows(sr.current_user_ratings(spark, users)), False)
    want = normalize(spark_rows(ratings.user_ratings_in_locality(spark, folder("sf0.01"))), False)
    assert got == want
    got_top = normalize(spark_rows(sr.current_top_rated(spark, top)), True)
    want_top = normalize(spark_rows(ratings.top_rated_businesses(spark, folder("sf0.01"))), True)
    assert got_top == want_top


@pytest.mark.parametrize(
    ("streamed", "batch"),
    [
        (streams.stream_business_ratings, ratings.business_avg_rating),
        (streams.stream_top_rated_businesses, ratings.top_rated_businesses),
        (streams.stream_user_ratings_in_locality, ratings.user_ratings_in_locality),
    ],
)
def test_streams_over_a_table_of_several_files(spark, streamed, batch):
    """A table may be a folder of files as well as a single one."""
    work = tempfile.mkdtemp(prefix="amicus-files-", dir="/tmp")
    for table in ("review_lines", "business_lines"):
        rows = spark.read.parquet(f"{folder('sf0.001')}/{table}.parquet")
        rows.repartition(2).write.parquet(f"{work}/{table}.parquet")
    assert normalize(spark_rows(streamed(spark, work)), False) == normalize(spark_rows(batch(spark, work)), False)


def test_live_counts_over_a_table_of_several_files(spark):
    work = tempfile.mkdtemp(prefix="amicus-files-", dir="/tmp")
    for table in ("adjacency_lines", "friendship_changes"):
        rows = spark.read.parquet(f"{folder('sf0.001')}/{table}.parquet")
        rows.repartition(2).write.parquet(f"{work}/{table}.parquet")
    got = streams.live_mutual_friend_counts(spark, work)
    want = streams.live_mutual_friend_counts(spark, folder("sf0.001"))
    assert want.count() > 0
    assert normalize(spark_rows(got), False) == normalize(spark_rows(want), False)


def test_hourly_windows_emitted_are_final(spark):
    path = folder("sf0.01")
    work = tempfile.mkdtemp(prefix="amicus-hourly-", dir="/tmp")
    stream = sc.read_change_stream(spark, path, "friendship_changes.parquet")
    q = sc.hourly_activity_query(stream, f"{work}/hourly", f"{work}/ck")
    q.awaitTermination()
    emitted = {r.window_start: (r.adds, r.removes) for r in spark.read.parquet(f"{work}/hourly").collect()}
    final = {r.window_start: (r.adds, r.removes) for r in changes.hourly_friendship_activity(spark, path).collect()}
    assert all(final[w] == v for w, v in emitted.items())


def test_stream_dedupe_matches_batch(spark):
    path = folder("sf0.01")
    work = tempfile.mkdtemp(prefix="amicus-dedupe-", dir="/tmp")
    stream = sc.read_change_stream(spark, path, "friendship_changes.parquet")
    sc.clean_changes_query(stream, f"{work}/clean", f"{work}/ck").awaitTermination()
    got = normalize(spark_rows(spark.read.parquet(f"{work}/clean")), False)
    want = normalize(spark_rows(changes.dedupe_friendship_changes(spark, path)), False)
    assert got == want

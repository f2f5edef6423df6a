"""Stored tables hold what the queries over the text give, also after a rerun."""

from __future__ import annotations

import pytest

from amicus.plans import changes, graph, inputs, loading, ratings, stored, streams
from tests.conftest import folder, normalize, spark_rows

QUERIES = {
    "adjacency": loading.parse_adjacency,
    "reviews": loading.parse_reviews,
    "businesses": loading.parse_businesses,
    "friend_graph": graph.symmetric_adjacency,
    "business_ratings": ratings.business_avg_rating,
    "unique_businesses": ratings.dedupe_businesses,
    "rated_businesses": ratings.business_ratings_with_details,
}


def _store(spark, path, root):
    lines = inputs.adjacency_lines(spark, path), inputs.review_lines(spark, path), inputs.business_lines(spark, path)
    return {r.table_name: r.n_rows for r in stored.store_tables(*lines, root).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_equal_the_queries_over_text(spark, scale, tmp_path):
    path, root = folder(scale), str(tmp_path)
    counts = _store(spark, path, root)
    assert _store(spark, path, root) == counts and len(counts) == 9
    for name, query in QUERIES.items():
        got = normalize(spark_rows(stored.read_stored_table(spark, root, name)), False)
        assert got == normalize(spark_rows(query(spark, path)), False), name
        assert len(got) == counts[name]
    errors = [loading.adjacency_line_errors, loading.review_line_errors, loading.business_line_errors]
    assert counts["rejected_lines"] == sum(query(spark, path).count() for query in errors)
    coded = [r.line.split("\t")[0] for r in stored.read_stored_table(spark, root, "coded_third_job").collect()]
    assert coded == [r.business_id for r in ratings.top_rated_businesses_as_coded(spark, path).collect()]


def test_empty_text_gives_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "line string")
    counts = {r.table_name: r.n_rows for r in stored.store_tables(none, none, none, str(tmp_path)).collect()}
    assert len(counts) == 9 and not any(counts.values())


def test_answers_come_from_the_tables_of_an_earlier_load(spark, monkeypatch):
    path = folder("odd")
    first = normalize(spark_rows(stored.answers_from_stored_tables(spark, path)), False)
    monkeypatch.setattr(stored, "build_stored_tables", None)  # a second load would fail
    monkeypatch.setattr(inputs, "review_lines", None)
    assert normalize(spark_rows(stored.answers_from_stored_tables(spark, path)), False) == first
    monkeypatch.undo()
    want = [(1, f"{a},{b}", ",".join(map(str, mutual)), float(len(mutual))) for a, b, mutual in graph.mutual_friends_for_pairs(spark, path).collect()]
    want += [(2, f"{a},{b}", "", float(n)) for a, b, n in graph.top_mutual_friend_pairs(spark, path).collect()]
    want += [(3, i, f"{address}\t{categories}", mean) for i, address, categories, mean in ratings.top_rated_businesses(spark, path).collect()]
    want += [(4, user, "", mean) for user, mean in ratings.user_ratings_in_locality(spark, path).collect()]
    assert first == normalize(want, False)
    root = stored.tables_folder(spark, path)
    assert [line.split("\t")[0] for (line,) in stored.read_answers(spark, root, 3).collect()] == [w[1] for w in want if w[0] == 3]


def test_streams_go_on_in_the_folder_of_their_input(spark):
    path = folder("sf0.001")
    for query, same in [
        (streams.stream_business_ratings, ratings.business_avg_rating),
        (streams.live_mutual_friend_counts, None),
        (changes.apply_friendship_changes, None),
    ]:
        once, again = (normalize(spark_rows(query(spark, path)), False) for _ in range(2))
        assert once == again and once
        assert same is None or once == normalize(spark_rows(same(spark, path)), False)
    friends = {r.user_id: set(r.friends) for r in changes.apply_friendship_changes(spark, path).collect()}
    want = sorted((a, b, len(friends[a] & friends[b])) for a in friends for b in friends[a] if a < b)
    assert sorted(map(tuple, streams.live_mutual_friend_counts(spark, path).collect())) == want

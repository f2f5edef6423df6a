"""Queries that use several relations of one text parse it once."""

from __future__ import annotations

import pytest

from amicus.plans import changes, graph, jobs
from amicus.sources import adjacency
from tests.conftest import folder

QUERIES = [
    graph.mutual_friends,
    graph.top_mutual_friend_pairs,
    graph.top_non_friend_pairs,
    graph.user_degrees,
    graph.friendless_users,
    graph.mutual_friends_as_coded,
    graph.top_mutual_friend_pairs_as_coded,
    changes.degree_change_per_user,
    changes.top_mutual_friend_pairs_after_changes,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_a_stored_parse_takes_the_place_of_the_text(spark, query):
    plan = query(spark, folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "split(line" not in plan and "Relation" in plan


def test_jobs_classify_each_line_once(spark, tmp_path):
    lines = spark.createDataFrame([("1\t2,3",), ("x",), ("2\t3",), ("",)], "line string")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    classified = adjacency.classify_adjacency_lines(lines.mapInArrow(counted, "line string"))
    accepted = jobs._checked(classified, ["user_id", "friend_ids"], str(tmp_path), "adjacency_lines")
    assert sorted((r.user_id, r.friend_ids) for r in accepted.collect()) == [(1, [2, 3]), (2, [3])]
    assert sorted(r.line for r in jobs.rejected_lines(spark, str(tmp_path), "adjacency_lines").collect()) == ["", "x"]
    assert seen.value == 4

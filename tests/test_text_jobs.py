"""The text-to-text jobs: layouts, write modes, quarantine and round trips through text."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from amicus.plans import graph, jobs, ratings, results
from amicus.sources import read_tab_separated, write_tab_separated
from tests.conftest import folder, normalize, spark_rows


@pytest.fixture(scope="module")
def text_inputs(spark):
    """The sf0.01 line tables written out as plain text files, as the jobs read them."""
    root = tempfile.mkdtemp(prefix="amicus-text-", dir="/tmp")
    src = folder("sf0.01")
    for name in ["adjacency_lines", "review_lines", "business_lines"]:
        spark.read.parquet(f"{src}/{name}.parquet").coalesce(1).write.text(f"{root}/{name}")
    return root, src


def _lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_mutual_friend_counts_job_writes_rank_order(spark, text_inputs):
    root, src = text_inputs
    out = f"{root}/counts"
    jobs.mutual_friend_counts_job(spark, f"{root}/adjacency_lines", out, quarantine=f"{root}/q1")
    want = [f"{r.user_a},{r.user_b}\t{r.n_mutual}" for r in graph.top_mutual_friend_pairs(spark, src).collect()]
    assert _lines(out) == want
    # Replacing earlier output is allowed for this job.
    jobs.mutual_friend_counts_job(spark, f"{root}/adjacency_lines", out)
    assert _lines(out) == want
    # A rerun sets the same lines aside again, and readers see them once.
    jobs.mutual_friend_counts_job(spark, f"{root}/adjacency_lines", out, quarantine=f"{root}/q1")
    rejected = jobs.rejected_lines(spark, f"{root}/q1", "adjacency_lines")
    from amicus.plans import loading

    assert normalize(spark_rows(rejected), False) == normalize(
        spark_rows(loading.adjacency_line_errors(spark, src)), False
    )


def test_mutual_friends_job_refuses_existing_output(spark, text_inputs):
    root, src = text_inputs
    out = f"{root}/pairs"
    jobs.mutual_friends_job(spark, f"{root}/adjacency_lines", out)
    rows = graph.mutual_friends_for_pairs(spark, src).collect()
    want = sorted(f"{r.user_a},{r.user_b}\t[{', '.join(str(x) for x in r.mutual)}]" for r in rows)
    assert sorted(_lines(out)) == want
    assert jobs.rejected_lines(spark, f"{out}_rejected", "adjacency_lines").count() > 0
    before = sorted(str(p) for p in Path(root).rglob("*"))
    with pytest.raises(FileExistsError):
        jobs.mutual_friends_job(spark, f"{root}/adjacency_lines", out)
    assert sorted(str(p) for p in Path(root).rglob("*")) == before


def test_top_businesses_job(spark, text_inputs):
    root, src = text_inputs
    out = f"{root}/top"
    jobs.top_businesses_job(spark, f"{root}/review_lines", f"{root}/business_lines", out, f"{root}/q3")
    got = _lines(out)
    want = ratings.top_rated_businesses(spark, src).collect()
    assert len(got) == len(want)
    for line, row in zip(got, want):
        fields = line.split("\t")
        assert fields[0] == row.business_id and float(fields[3]) == row.avg_stars
        assert len(fields) == 4
    assert spark.read.parquet(f"{root}/q3/review_lines").count() > 0


def test_user_ratings_job(spark, text_inputs):
    root, src = text_inputs
    out = f"{root}/users"
    jobs.user_ratings_job(spark, f"{root}/review_lines", out, f"{root}/business_lines")
    want = {r.user_id: r.avg_stars for r in ratings.user_ratings_in_locality(spark, src).collect()}
    got = dict((line.split("\t")[0], float(line.split("\t")[1])) for line in _lines(out))
    assert got == want
    before = sorted(str(p) for p in Path(root).rglob("*"))
    with pytest.raises(FileExistsError):
        jobs.user_ratings_job(spark, f"{root}/review_lines", out, f"{root}/business_lines")
    assert sorted(str(p) for p in Path(root).rglob("*")) == before


def test_top_businesses_job_as_coded(spark, text_inputs):
    root, src = text_inputs
    out = f"{root}/coded"
    jobs.top_businesses_job(spark, f"{root}/review_lines", f"{root}/business_lines", out, as_coded=True)
    want = ratings.top_rated_businesses_as_coded(spark, src).collect()
    assert [line.split("\t")[0] for line in _lines(out)] == [r.business_id for r in want]


def test_round_trip_of_awkward_values(spark):
    # Made-up rows: a tab and a line break inside text, a null, an empty array.
    df = spark.createDataFrame(
        [("a\tb", 1, 2.5, [1, 2]), ("c\nd", None, None, []), ("", 3, -0.5, None)],
        "s string, n bigint, x double, ids array<bigint>",
    )
    out = tempfile.mkdtemp(prefix="amicus-rt-", dir="/tmp") + "/t"
    write_tab_separated(df, out)
    back = read_tab_separated(spark, out, "s string, n bigint, x double, ids array<bigint>")
    got = sorted(spark_rows(back), key=str)
    assert ("a b", 1, 2.5, [1, 2]) in got
    assert ("c d", None, None, []) in got


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_result_queries_round_trip(spark, scale):
    path = folder(scale)
    back = results.read_tab_separated_results(spark, path)
    want = ratings.business_ratings_with_details(spark, path)
    # Tabs inside fields become spaces; compare after the same replacement.
    want = want.select(
        "business_id",
        F.regexp_replace("address", r"[\t\r\n]", " ").alias("address"),
        F.regexp_replace("categories", r"[\t\r\n]", " ").alias("categories"),
        "avg_stars",
    )
    got = normalize(spark_rows(back.fillna("", ["address", "categories"])), False)
    exp = normalize(spark_rows(want.fillna("", ["address", "categories"])), False)
    assert got == exp
    lines = results.write_tab_separated_results(spark, path)
    assert lines.count() == graph.friend_pairs(spark, path).count()

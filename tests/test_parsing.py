"""Parsers on hand-made irregular lines, and operators on small hand-traced fixtures."""

from __future__ import annotations

import pytest

from amicus.operators import graph as g
from amicus.operators import mutual as m
from amicus.operators import ratings as r
from amicus.sources import (
    accepted_adjacency_lines,
    classify_adjacency_lines,
    classify_business_lines,
    classify_review_lines,
    listed_edges,
    listing,
    parse_businesses,
    parse_reviews,
)


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


# Irregular adjacency lines made up for the test, with the reason each must get.
ADJACENCY_CASES = [
    ("7", None, 7, []),
    ("7\t", None, 7, []),
    ("1\t2,3,", None, 1, [2, 3]),
    ("1\t2, 3", None, 1, [2, 3]),
    (" 1 \t 2 ,3", None, 1, [2, 3]),
    ("1\t3000000000", None, 1, [3000000000]),
    ("07\t007", None, 7, [7]),
    ("1\t2,,3", "bad_number", None, None),
    ("1\tx", "bad_number", None, None),
    ("x", "bad_number", None, None),
    ("5\t-", "bad_number", None, None),
    ("5\t+3", "bad_number", None, None),
    ("1\t2 3", "bad_number", None, None),
    ("1\t2,3, ", "bad_number", None, None),
    ("1\t,", "bad_number", None, None),
    ("1\t99999999999999999999", "bad_number", None, None),
    ("1\t9223372036854775807", None, 1, [9223372036854775807]),
    ("1\t9223372036854775808", "bad_number", None, None),
    ("", "blank", None, None),
    ("  \t ", "blank", None, None),
    (" ", "blank", None, None),
]


def test_adjacency_reasons(spark):
    rows = classify_adjacency_lines(lines_df(spark, [c[0] for c in ADJACENCY_CASES])).collect()
    got = {row.line: (row.reason, row.user_id, row.friend_ids) for row in rows}
    for line, reason, user, ids in ADJACENCY_CASES:
        assert got[line] == (reason, user, ids), line


# Irregular review lines made up for the test.
REVIEW_CASES = [
    ("r::u::b::4.0", None, ("r", "u", "b", 4.0)),
    ("r::u::b:: 4.0", None, ("r", "u", "b", 4.0)),
    ("r::u::b::4", None, ("r", "u", "b", 4.0)),
    ("r::u::b::4.0::useful=12", None, ("r", "u", "b", 4.0)),
    ("r::u::b::-1.5", None, ("r", "u", "b", -1.5)),
    ("r::u::b::", "too_few_fields", None),
    ("r::u::b", "too_few_fields", None),
    ("junk", "too_few_fields", None),
    ("review_id::user_id::business_id::stars", "bad_number", None),
    ("r::u::b::five", "bad_number", None),
    ("r::u::b::NaN", "bad_number", None),
    ("r::u::b::4,0", "bad_number", None),
    ("r::u::b::n/a", "bad_number", None),
    ("r::u::b::4.", "bad_number", None),
    ("r::u::b::.5", "bad_number", None),
    ("", "blank", None),
    ("   ", "blank", None),
]


def test_a_line_with_a_hundred_thousand_friends_is_read(spark):
    line = "7\t" + ",".join(str(i) for i in range(100_000))
    row = accepted_adjacency_lines(lines_df(spark, [line])).first()
    assert row.user_id == 7 and row.friend_ids == list(range(100_000))


def test_review_reasons(spark):
    rows = classify_review_lines(lines_df(spark, [c[0] for c in REVIEW_CASES])).collect()
    got = {row.line: row for row in rows}
    for line, reason, values in REVIEW_CASES:
        row = got[line]
        assert row.reason == reason, line
        if values:
            assert (row.review_id, row.user_id, row.business_id, row.stars) == values


# Irregular business lines made up for the test: ':' runs, tabs, missing categories.
BUSINESS_CASES = [
    ("b::addr", None, ("b", "addr", "")),
    ("b::addr::", None, ("b", "addr", "")),
    ("b::addr::::", None, ("b", "addr", "")),
    ("b::addr:::", None, ("b", "addr", ":")),
    ("b::a\tddr::c, d::extra", None, ("b", "a\tddr", "c, d")),
    (" b ::addr ::cats ", None, (" b ", "addr ", "cats ")),
    ("::addr", None, ("", "addr", "")),
    ("junk", "too_few_fields", None),
    ("palo alto", "too_few_fields", None),
    ("::::", "too_few_fields", None),
    ("b::", "too_few_fields", None),
    ("", "blank", None),
]


def test_business_reasons(spark):
    rows = classify_business_lines(lines_df(spark, [c[0] for c in BUSINESS_CASES])).collect()
    got = {row.line: row for row in rows}
    for line, reason, values in BUSINESS_CASES:
        row = got[line]
        assert row.reason == reason, line
        if values:
            assert (row.business_id, row.address, row.categories) == values


CLEAN_GRAPH = ["0\t1,2,3,4", "1\t0,2,4", "2\t0,1,3", "3\t0,2", "4\t0,1,10", "10\t4", "7\t"]


def test_clean_graph_mutual_friends(spark):
    listed = listed_edges(listing(accepted_adjacency_lines(lines_df(spark, CLEAN_GRAPH))))
    pairs = g.friend_pairs(listed)
    got = {(x.user_a, x.user_b): list(x.mutual) for x in m.mutual_friend_sets(pairs, listed).collect()}
    assert got == {
        (0, 1): [2, 4], (0, 2): [1, 3], (0, 3): [2], (0, 4): [1],
        (1, 2): [0], (1, 4): [0], (2, 3): [0], (4, 10): [],
    }
    top = [(x.user_a, x.user_b, x.n_mutual) for x in m.top_pairs(m.mutual_friend_counts(pairs, listed), 3).collect()]
    assert top == [(0, 1, 2), (0, 2, 2), (0, 3, 1)]


DIRTY_GRAPH = ["1\t2,3,3,", "2\t1,3", "3\t2", "4\t4,1", "5\t6,1", "5\t6,2", "6\t5,1,2"]


def test_dirty_graph_mutual_friends_on_cleaned_pairs(spark):
    accepted = accepted_adjacency_lines(lines_df(spark, DIRTY_GRAPH))
    listed = listed_edges(listing(accepted))
    pairs = g.friend_pairs(listed)
    got = {(x.user_a, x.user_b): list(x.mutual) for x in m.mutual_friend_sets(pairs, listed).collect()}
    assert got == {
        (1, 2): [3], (1, 3): [2], (1, 4): [], (1, 5): [2], (1, 6): [2],
        (2, 3): [], (2, 5): [1], (2, 6): [1], (5, 6): [1, 2],
    }


BUSINESSES = [
    "A1::1 Main St, Palo Alto, CA::Cafes",
    "B2::2 Bay Rd, East PALO ALTO, CA::Bars, Pubs",
    'C3::3 Oak Ave, Menlo Park, CA::"Best" Books',
    "D4::4 Elm St, Stanford, CA::Palo Alto Tours",
    "E5::5 Pine St, San Jose, CA::Gyms",
    "A1::1 Main St, Palo Alto, CA::Cafes",
]
REVIEWS = [
    "r1::u1::A1::5.0", "r2::u2::A1::4.0", "r3::u1::B2::2.0", "r4::u3::B2::4.0",
    "r5::u2::C3::5.0", "r6::u1::D4::4.0", "r7::u3::D4::5.0",
]


@pytest.fixture
def small(spark):
    return parse_reviews(lines_df(spark, REVIEWS)), parse_businesses(lines_df(spark, BUSINESSES))


def test_small_rating_fixture(small):
    reviews, businesses = small
    top = [(x.business_id, x.avg_stars) for x in r.top_rated_businesses(reviews, businesses).collect()]
    assert top == [("C3", 5.0), ("A1", 4.5), ("D4", 4.5), ("B2", 3.0), ("E5", 0.0)]
    reps = [(x.business_id, x.avg_stars) for x in r.list_rating_representatives(reviews, businesses).collect()]
    assert reps == [("B2", 3.0), ("C3", 5.0), ("D4", 4.5), ("E5", 0.0)]
    coded = [(x.business_id, x.avg_stars) for x in r.top_rated_businesses_as_coded(reviews, businesses).collect()]
    assert coded == [("B2", 5.0), ("C3", 5.0), ("D4", 5.0), ("E5", 5.0)]
    matching = sorted(x.business_id for x in r.businesses_matching(businesses).collect())
    assert matching == ["A1", "A1", "B2", "D4"]
    users = {x.user_id: x.avg_stars for x in r.user_ratings_in_locality(reviews, businesses).collect()}
    assert users == pytest.approx({"u1": 11 / 3, "u2": 4.0, "u3": 4.5})


def test_lower_cased_id_joins_locality_but_not_ratings(spark, small):
    reviews, businesses = small
    extra = parse_reviews(lines_df(spark, REVIEWS + ["r8::u4::a1::1.0"]))
    users = {x.user_id: x.avg_stars for x in r.user_ratings_in_locality(extra, businesses).collect()}
    assert users["u4"] == 1.0
    joined = {x.business_id: (x.address, x.avg_stars) for x in r.business_ratings_with_details(extra, businesses).collect()}
    assert joined["a1"] == (None, 1.0)
    assert [x.business_id for x in r.top_rated_businesses(extra, businesses).collect()][:2] == ["C3", "A1"]

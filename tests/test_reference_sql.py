"""Every query with a reference SQL statement gives the same rows in Spark and DuckDB.

Runs on the sf0.01 tables and on the small 'odd' copy full of nulls, repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from amicus.plans import graph, graph_sql, loading, loading_sql, ratings, ratings_sql
from tests.conftest import duck, duck_rows, folder, normalize, spark_rows

CASES = [
    (loading.parse_adjacency, loading_sql.PARSED_ADJACENCY_SQL, False),
    (loading.parse_reviews, loading_sql.PARSED_REVIEWS_SQL, False),
    (loading.parse_businesses, loading_sql.PARSED_BUSINESSES_SQL, False),
    (loading.adjacency_line_errors, loading_sql.REJECTED_ADJACENCY_LINES_SQL, False),
    (loading.review_line_errors, loading_sql.REJECTED_REVIEW_LINES_SQL, False),
    (loading.business_line_errors, loading_sql.REJECTED_BUSINESS_LINES_SQL, False),
    (loading.line_quality_summary, loading_sql.LINE_OUTCOME_COUNTS_SQL, False),
    (graph.friend_pairs, graph_sql.FRIEND_PAIRS_SQL, False),
    (graph.symmetric_adjacency, graph_sql.SYMMETRIC_ADJACENCY_SQL, False),
    (graph.friendless_users, graph_sql.FRIENDLESS_USERS_SQL, False),
    (graph.one_sided_friendships, graph_sql.ONE_SIDED_FRIENDSHIPS_SQL, False),
    (graph.adjacency_anomalies, graph_sql.ADJACENCY_ANOMALIES_SQL, False),
    (graph.user_degrees, graph_sql.USER_DEGREES_SQL, False),
    (graph.degree_distribution, graph_sql.DEGREE_DISTRIBUTION_SQL, False),
    (graph.top_degree_users, graph_sql.TOP_DEGREE_USERS_SQL, True),
    (graph.mutual_friends, graph_sql.MUTUAL_FRIENDS_SQL, False),
    (graph.mutual_friend_counts, graph_sql.MUTUAL_FRIEND_COUNTS_SQL, False),
    (graph.mutual_count_histogram, graph_sql.MUTUAL_COUNT_HISTOGRAM_SQL, False),
    (graph.top_mutual_friend_pairs, graph_sql.TOP_MUTUAL_FRIEND_PAIRS_SQL, True),
    (graph.mutual_friends_for_pairs, graph_sql.MUTUAL_FRIENDS_FOR_FIXED_PAIRS_SQL, False),
    (graph.mutual_friends_for_requested_pairs, graph_sql.MUTUAL_FRIENDS_FOR_REQUESTED_PAIRS_SQL, False),
    (graph.requested_pairs_that_are_friends, graph_sql.REQUESTED_FRIEND_PAIR_COUNTS_SQL, False),
    (graph.triangle_count, graph_sql.TRIANGLE_COUNT_SQL, False),
    (graph.triangles_per_user, graph_sql.TRIANGLES_PER_USER_SQL, False),
    (graph.local_clustering_coefficient, graph_sql.LOCAL_CLUSTERING_SQL, False),
    (graph.friend_jaccard_similarity, graph_sql.FRIEND_JACCARD_SQL, False),
    (graph.closest_friend_per_user, graph_sql.CLOSEST_FRIEND_SQL, False),
    (ratings.business_star_pairs, ratings_sql.BUSINESS_STAR_PAIRS_SQL, False),
    (ratings.business_avg_rating, ratings_sql.BUSINESS_AVG_RATING_SQL, False),
    (ratings.user_avg_rating, ratings_sql.USER_AVG_RATING_SQL, False),
    (ratings.dedupe_businesses, ratings_sql.DEDUPED_BUSINESSES_SQL, False),
    (ratings.conflicting_business_records, ratings_sql.CONFLICTING_BUSINESS_RECORDS_SQL, False),
    (ratings.business_ratings_with_details, ratings_sql.BUSINESS_RATINGS_WITH_DETAILS_SQL, False),
    (ratings.top_rated_businesses, ratings_sql.TOP_RATED_BUSINESSES_SQL, True),
    (ratings.top_rated_businesses_min_reviews, ratings_sql.TOP_RATED_WITH_MIN_REVIEWS_SQL, True),
    (ratings.top_rated_businesses_as_coded, ratings_sql.RATING_REPRESENTATIVES_AS_CODED_SQL, True),
    (ratings.one_per_rating, ratings_sql.ONE_PER_RATING_SQL, False),
    (ratings.list_rating_representatives, ratings_sql.RATING_REPRESENTATIVES_SQL, True),
    (ratings.unreviewed_businesses, ratings_sql.UNREVIEWED_BUSINESSES_SQL, False),
    (ratings.orphan_reviews, ratings_sql.ORPHAN_REVIEWS_SQL, False),
    (ratings.businesses_matching, ratings_sql.BUSINESSES_MATCHING_SQL, False),
    (ratings.locality_reviews, ratings_sql.LOCALITY_REVIEWS_SQL, False),
    (ratings.locality_business_ratings, ratings_sql.LOCALITY_BUSINESS_RATINGS_SQL, False),
    (ratings.user_ratings_in_locality, ratings_sql.USER_RATINGS_IN_LOCALITY_SQL, False),
    (ratings.duplicate_review_lines, ratings_sql.DUPLICATE_REVIEW_LINES_SQL, False),
    (ratings.repeat_reviews, ratings_sql.REPEAT_REVIEWS_SQL, False),
    (ratings.top_reviewers, ratings_sql.TOP_REVIEWERS_SQL, True),
    (ratings.business_star_histogram, ratings_sql.BUSINESS_STAR_HISTOGRAM_SQL, False),
    (ratings.best_value_businesses, ratings_sql.BEST_VALUE_BUSINESSES_SQL, False),
    (ratings.business_search, ratings_sql.BUSINESS_SEARCH_SQL, False),
    (ratings.category_ratings, ratings_sql.CATEGORY_RATINGS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql, ordered):
    path = folder(scale)
    got = normalize(spark_rows(query(spark, path)), ordered)
    want = normalize(duck_rows(duck(path), sql), ordered)
    assert len(got) == len(want)
    assert got == want

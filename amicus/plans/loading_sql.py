"""DuckDB reference SQL for the loading queries (see :mod:`amicus.plans.loading`)."""

from amicus.plans.parsing_sql import ADJACENCY_CTES, BUSINESS_CTES, REVIEW_CTES, with_ctes

PARSED_ADJACENCY_SQL = with_ctes(
    ADJACENCY_CTES,
    query="""
SELECT h.user_id,
       list_sort(coalesce(list(l.friend_id) FILTER (WHERE l.friend_id IS NOT NULL), []::BIGINT[])) AS friends
FROM heads h LEFT JOIN listed l USING (user_id)
GROUP BY h.user_id""",
)

PARSED_REVIEWS_SQL = with_ctes(REVIEW_CTES, query="SELECT * FROM reviews")

PARSED_BUSINESSES_SQL = with_ctes(BUSINESS_CTES, query="SELECT * FROM businesses")

REJECTED_ADJACENCY_LINES_SQL = with_ctes(
    ADJACENCY_CTES, query="SELECT line, reason FROM adj_checked WHERE reason IS NOT NULL"
)

REJECTED_REVIEW_LINES_SQL = with_ctes(
    REVIEW_CTES, query="SELECT line, reason FROM rev_checked WHERE reason IS NOT NULL"
)

REJECTED_BUSINESS_LINES_SQL = with_ctes(
    BUSINESS_CTES, query="SELECT line, reason FROM bus_checked WHERE reason IS NOT NULL"
)

LINE_OUTCOME_COUNTS_SQL = with_ctes(
    ADJACENCY_CTES,
    REVIEW_CTES,
    BUSINESS_CTES,
    query="""
SELECT 'adjacency_lines' AS source, coalesce(reason, 'accepted') AS outcome, count(*) AS n_lines FROM adj_checked GROUP BY 1, 2
UNION ALL
SELECT 'review_lines', coalesce(reason, 'accepted'), count(*) FROM rev_checked GROUP BY 1, 2
UNION ALL
SELECT 'business_lines', coalesce(reason, 'accepted'), count(*) FROM bus_checked GROUP BY 1, 2""",
)

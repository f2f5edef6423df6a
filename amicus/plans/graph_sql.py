"""DuckDB reference SQL for the graph queries (see :mod:`amicus.plans.graph`).

Common neighbours are found here by joining both ends' lists on the shared friend, a different
method from the Spark plan (which expands the shorter list and probes the other).
"""

from amicus.plans.parsing_sql import ADJACENCY_CTES, with_ctes

_MUTUAL_CTES = """
mutual_rows AS (
    SELECT p.a, p.b, la.friend_id AS w
    FROM fpairs p
    JOIN listed la ON la.user_id = p.a
    JOIN listed lb ON lb.user_id = p.b AND lb.friend_id = la.friend_id
),
mutual_counts AS (
    SELECT p.a, p.b, count(m.w) AS n
    FROM fpairs p LEFT JOIN mutual_rows m ON m.a = p.a AND m.b = p.b
    GROUP BY p.a, p.b
),
tri AS (
    SELECT p1.a AS x, p1.b AS y, p2.b AS z
    FROM fpairs p1 JOIN fpairs p2 ON p2.a = p1.b JOIN fpairs p3 ON p3.a = p1.a AND p3.b = p2.b
),
tri_user AS (
    SELECT g.user_id, count(t.u) AS triangles
    FROM gusers g LEFT JOIN (SELECT x AS u FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) t
      ON t.u = g.user_id
    GROUP BY g.user_id
),
nsupport AS (
    SELECT p.a, p.b, count(e2.v) AS n
    FROM fpairs p
    LEFT JOIN nedges e1 ON e1.u = p.a
    LEFT JOIN nedges e2 ON e2.u = p.b AND e2.v = e1.v
    GROUP BY p.a, p.b
)
"""


def _graph(query: str) -> str:
    return with_ctes(ADJACENCY_CTES, _MUTUAL_CTES, query=query)


FRIEND_PAIRS_SQL = _graph("SELECT a AS user_a, b AS user_b FROM fpairs")

SYMMETRIC_ADJACENCY_SQL = _graph(
    """
SELECT g.user_id, list_sort(coalesce(list(e.v) FILTER (WHERE e.v IS NOT NULL), []::BIGINT[])) AS friends
FROM gusers g LEFT JOIN nedges e ON e.u = g.user_id
GROUP BY g.user_id"""
)

FRIENDLESS_USERS_SQL = _graph(
    """
SELECT h.user_id, (SELECT count(DISTINCT l.user_id) FROM listed l WHERE l.friend_id = h.user_id) AS named_by
FROM heads h
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.user_id = h.user_id)"""
)

ONE_SIDED_FRIENDSHIPS_SQL = _graph(
    """
SELECT l.user_id, l.friend_id FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM listed r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)"""
)

ADJACENCY_ANOMALIES_SQL = _graph(
    """
SELECT * FROM (
  SELECT o.user_id,
         count(*) AS n_lines,
         bool_or(list_contains(o.ids, o.user_id)) AS self_listed,
         sum(len(list_filter(o.ids, lambda x: x <> o.user_id)))
           - (SELECT count(*) FROM listed l WHERE l.user_id = o.user_id) AS repeated_ids,
         (SELECT count(*) FROM listed l WHERE l.user_id = o.user_id AND NOT EXISTS
            (SELECT 1 FROM listed r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)) AS one_sided
  FROM adj_ok o GROUP BY o.user_id
) WHERE n_lines > 1 OR self_listed OR repeated_ids > 0 OR one_sided > 0"""
)

USER_DEGREES_SQL = _graph(
    """
SELECT d.user_id, d.degree, (SELECT count(*) FROM listed l WHERE l.user_id = d.user_id) AS listed
FROM ndeg d"""
)

DEGREE_DISTRIBUTION_SQL = _graph("SELECT degree, count(*) AS n_users FROM ndeg GROUP BY degree")

TOP_DEGREE_USERS_SQL = _graph(
    "SELECT user_id, degree FROM ndeg ORDER BY degree DESC, user_id LIMIT 10"
)

MUTUAL_FRIENDS_SQL = _graph(
    """
SELECT p.a AS user_a, p.b AS user_b,
       list_sort(coalesce(list(m.w) FILTER (WHERE m.w IS NOT NULL), []::BIGINT[])) AS mutual
FROM fpairs p LEFT JOIN mutual_rows m ON m.a = p.a AND m.b = p.b
GROUP BY p.a, p.b"""
)

MUTUAL_FRIEND_COUNTS_SQL = _graph("SELECT a AS user_a, b AS user_b, n AS n_mutual FROM mutual_counts")

MUTUAL_COUNT_HISTOGRAM_SQL = _graph(
    "SELECT n AS n_mutual, count(*) AS n_pairs FROM mutual_counts GROUP BY n"
)

TOP_MUTUAL_FRIEND_PAIRS_SQL = _graph(
    "SELECT a AS user_a, b AS user_b, n AS n_mutual FROM mutual_counts ORDER BY n DESC, a, b LIMIT 10"
)

MUTUAL_FRIENDS_FOR_FIXED_PAIRS_SQL = _graph(
    """
SELECT p.a AS user_a, p.b AS user_b,
       list_sort(coalesce(list(m.w) FILTER (WHERE m.w IS NOT NULL), []::BIGINT[])) AS mutual
FROM fpairs p
JOIN (VALUES (0, 4), (20, 22939), (1, 29826), (6222, 19272), (28041, 28056)) AS want(x, y)
  ON p.a = least(want.x, want.y) AND p.b = greatest(want.x, want.y)
LEFT JOIN mutual_rows m ON m.a = p.a AND m.b = p.b
GROUP BY p.a, p.b"""
)

_REQUESTS = """
(SELECT DISTINCT request_id, least(user_x, user_y) AS a, greatest(user_x, user_y) AS b
 FROM pair_requests WHERE user_x IS NOT NULL AND user_y IS NOT NULL AND user_x <> user_y)"""

MUTUAL_FRIENDS_FOR_REQUESTED_PAIRS_SQL = _graph(
    f"""
SELECT p.a AS user_a, p.b AS user_b,
       list_sort(coalesce(list(m.w) FILTER (WHERE m.w IS NOT NULL), []::BIGINT[])) AS mutual
FROM fpairs p
LEFT JOIN mutual_rows m ON m.a = p.a AND m.b = p.b
WHERE EXISTS (SELECT 1 FROM {_REQUESTS} r WHERE r.a = p.a AND r.b = p.b)
GROUP BY p.a, p.b"""
)

REQUESTED_FRIEND_PAIR_COUNTS_SQL = _graph(
    f"""
SELECT r.a AS user_a, r.b AS user_b, count(DISTINCT r.request_id) AS n_requests
FROM {_REQUESTS} r JOIN fpairs p ON p.a = r.a AND p.b = r.b
GROUP BY r.a, r.b"""
)

TRIANGLE_COUNT_SQL = _graph("SELECT count(*) AS triangles FROM tri")

TRIANGLES_PER_USER_SQL = _graph("SELECT user_id, triangles FROM tri_user")

LOCAL_CLUSTERING_SQL = _graph(
    """
SELECT t.user_id,
       CASE WHEN d.degree >= 2 THEN t.triangles / (d.degree * (d.degree - 1) / 2.0) END AS clustering
FROM tri_user t JOIN ndeg d USING (user_id)"""
)

FRIEND_JACCARD_SQL = _graph(
    """
SELECT s.a AS user_a, s.b AS user_b, s.n AS n_common,
       s.n / (da.degree + db.degree - s.n)::DOUBLE AS jaccard
FROM nsupport s JOIN ndeg da ON da.user_id = s.a JOIN ndeg db ON db.user_id = s.b"""
)

CLOSEST_FRIEND_SQL = _graph(
    """
SELECT user_id, friend_id, n_mutual FROM (
  SELECT user_id, friend_id, n_mutual,
         row_number() OVER (PARTITION BY user_id ORDER BY n_mutual DESC, friend_id) AS rk
  FROM (SELECT a AS user_id, b AS friend_id, n AS n_mutual FROM nsupport
        UNION ALL SELECT b, a, n FROM nsupport)
) WHERE rk = 1"""
)

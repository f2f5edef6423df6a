"""DuckDB reference SQL for the change-feed queries (see :mod:`amicus.plans.changes`)."""

from amicus.plans.parsing_sql import ADJACENCY_CTES, WS_CLASS, with_ctes

_CHANGE_CTES = f"""
clean AS (
    SELECT change_id, user_id, friend_id, action, changed_at, received_at FROM (
        SELECT DISTINCT change_id, user_id, friend_id,
               lower(regexp_replace(action, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) AS action,
               changed_at, received_at
        FROM friendship_changes)
    WHERE action IN ('add', 'remove') AND friend_id IS NOT NULL AND friend_id <> user_id
),
last_change AS (
    SELECT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b,
           arg_max(action, [epoch_us(changed_at), change_id]) AS action
    FROM clean GROUP BY 1, 2
),
after_pairs AS (
    SELECT a, b FROM fpairs p WHERE NOT EXISTS (SELECT 1 FROM last_change l WHERE l.a = p.a AND l.b = p.b)
    UNION ALL
    SELECT a, b FROM last_change WHERE action = 'add'
),
after_edges AS (
    SELECT a AS u, b AS v FROM after_pairs UNION ALL SELECT b, a FROM after_pairs
),
after_users AS (
    SELECT user_id FROM gusers UNION SELECT user_id FROM clean UNION SELECT friend_id FROM clean
)
"""


def _changes(query: str) -> str:
    return with_ctes(ADJACENCY_CTES, _CHANGE_CTES, query=query)


CLEAN_FRIENDSHIP_CHANGES_SQL = _changes("SELECT * FROM clean")

LATE_FRIENDSHIP_CHANGES_SQL = _changes(
    """
SELECT DISTINCT change_id, user_id, friend_id, changed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM friendship_changes
WHERE epoch_us(received_at) - epoch_us(changed_at) > 7200000000"""
)

GRAPH_AFTER_CHANGES_SQL = _changes(
    """
SELECT u.user_id, list_sort(coalesce(list(e.v) FILTER (WHERE e.v IS NOT NULL), []::BIGINT[])) AS friends
FROM after_users u LEFT JOIN after_edges e ON e.u = u.user_id
GROUP BY u.user_id"""
)

DEGREE_CHANGES_SQL = _changes(
    """
SELECT * FROM (
  SELECT u.user_id,
         (SELECT count(*) FROM nedges e WHERE e.u = u.user_id) AS degree_before,
         (SELECT count(*) FROM after_edges e WHERE e.u = u.user_id) AS degree_after
  FROM after_users u)
WHERE degree_before <> degree_after"""
)

TOP_PAIRS_AFTER_CHANGES_SQL = _changes(
    """
SELECT p.a AS user_a, p.b AS user_b, count(e2.v) AS n_mutual
FROM after_pairs p
LEFT JOIN after_edges e1 ON e1.u = p.a
LEFT JOIN after_edges e2 ON e2.u = p.b AND e2.v = e1.v
GROUP BY p.a, p.b
ORDER BY n_mutual DESC, user_a, user_b LIMIT 10"""
)

HOURLY_FRIENDSHIP_ACTIVITY_SQL = _changes(
    """
SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start,
       count(*) FILTER (WHERE action = 'add') AS adds,
       count(*) FILTER (WHERE action = 'remove') AS removes
FROM clean
WHERE epoch_us(received_at) - epoch_us(changed_at) <= 7200000000
GROUP BY 1"""
)

_PERIOD_CTES = """
instants AS (
    SELECT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b, changed_at AS moment,
           arg_max(action, change_id) = 'add' AS friends
    FROM clean GROUP BY 1, 2, 3
),
timeline AS (
    SELECT *, coalesce(lag(friends) OVER (PARTITION BY a, b ORDER BY moment NULLS FIRST), false) AS before
    FROM (SELECT * FROM instants UNION ALL SELECT a, b, NULL, true FROM fpairs)
),
periods AS (
    SELECT a AS user_a, b AS user_b, row_number() OVER (PARTITION BY a, b ORDER BY moment NULLS FIRST) AS period,
           moment AS friends_from,
           (SELECT min(i.moment) FROM instants i
            WHERE i.a = t.a AND i.b = t.b AND NOT i.friends AND (t.moment IS NULL OR i.moment > t.moment)) AS friends_until
    FROM timeline t WHERE friends AND NOT before
)
"""

FRIENDSHIP_PERIODS_SQL = with_ctes(ADJACENCY_CTES, _CHANGE_CTES, _PERIOD_CTES, query="SELECT * FROM periods")

MUTUAL_FRIENDS_AT_START_SQL = with_ctes(
    ADJACENCY_CTES,
    _CHANGE_CTES,
    _PERIOD_CTES,
    query="""
, spans AS (
    SELECT user_a AS u, user_b AS v, coalesce(friends_from, '-infinity'::TIMESTAMPTZ) AS since,
           coalesce(friends_until, 'infinity'::TIMESTAMPTZ) AS until FROM periods
    UNION ALL
    SELECT user_b, user_a, coalesce(friends_from, '-infinity'::TIMESTAMPTZ),
           coalesce(friends_until, 'infinity'::TIMESTAMPTZ) FROM periods
)
SELECT p.user_a, p.user_b, p.friends_from AS befriended_at, count(y.v) AS n_mutual
FROM periods p
LEFT JOIN spans x ON x.u = p.user_a AND x.since < p.friends_from AND x.until >= p.friends_from
LEFT JOIN spans y ON y.u = p.user_b AND y.v = x.v AND y.since < p.friends_from AND y.until >= p.friends_from
WHERE p.friends_from IS NOT NULL
GROUP BY ALL""",
)

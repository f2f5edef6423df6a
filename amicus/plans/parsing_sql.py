"""DuckDB reference SQL for parsing the three line tables, shared by the query references.

Each constant is a list of common table expressions (no leading WITH) over views named after the
input tables. They restate the parsing rules in plain SQL so tests can check the Spark parsers
against an independent implementation.
"""

# White space as a regular expression class: ASCII white space, U+001C-U+001F, NEL, no-break
# space and the Unicode space separators.
WS_CLASS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def _is_id(expr: str) -> str:
    s = _strip(expr)
    return f"coalesce(regexp_full_match({s}, '[0-9]+') AND TRY_CAST({s} AS BIGINT) IS NOT NULL, false)"


def _drop_trailing_empty(expr: str) -> str:
    last = f"coalesce(list_max(list_transform({expr}, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)"
    return f"({expr})[1:{last}]"


ADJACENCY_CTES = f"""
adj_split AS (
    SELECT line,
           CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS head,
           CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS rest
    FROM adjacency_lines
),
adj_items AS (
    SELECT line, head, string_split(rest, ',') AS parts FROM adj_split
),
adj_class AS (
    SELECT line, head,
           CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS items
    FROM adj_items
),
adj_checked AS (
    SELECT line, head, items,
           CASE WHEN regexp_full_match(line, '{WS_CLASS}*') THEN 'blank'
                WHEN NOT {_is_id('head')}
                  OR len(list_filter(items, lambda x: NOT {_is_id('x')})) > 0 THEN 'bad_number'
           END AS reason
    FROM adj_class
),
adj_ok AS (
    SELECT CAST({_strip('head')} AS BIGINT) AS user_id,
           list_transform(items, lambda x: CAST({_strip('x')} AS BIGINT)) AS ids
    FROM adj_checked WHERE reason IS NULL
),
listed AS (
    SELECT DISTINCT user_id, friend_id
    FROM (SELECT user_id, unnest(ids) AS friend_id FROM adj_ok)
    WHERE friend_id <> user_id
),
heads AS (SELECT DISTINCT user_id FROM adj_ok),
fpairs AS (
    SELECT DISTINCT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b FROM listed
),
nedges AS (
    SELECT a AS u, b AS v FROM fpairs UNION ALL SELECT b AS u, a AS v FROM fpairs
),
gusers AS (
    SELECT user_id FROM heads UNION SELECT friend_id FROM listed
),
ndeg AS (
    SELECT g.user_id, count(e.v) AS degree FROM gusers g LEFT JOIN nedges e ON e.u = g.user_id GROUP BY g.user_id
)
"""

REVIEW_CTES = f"""
rev_fields AS (
    SELECT line, {_drop_trailing_empty("string_split(line, '::')")} AS f FROM review_lines
),
rev_checked AS (
    SELECT line, f,
           CASE WHEN regexp_full_match(line, '{WS_CLASS}*') THEN 'blank'
                WHEN len(f) < 4 THEN 'too_few_fields'
                WHEN NOT coalesce(regexp_full_match({_strip('f[4]')}, '[+-]?[0-9]+(\\.[0-9]+)?'), false)
                  OR TRY_CAST({_strip('f[4]')} AS DOUBLE) IS NULL THEN 'bad_number'
           END AS reason
    FROM rev_fields
),
reviews AS (
    SELECT f[1] AS review_id, f[2] AS user_id, f[3] AS business_id,
           CAST({_strip('f[4]')} AS DOUBLE) AS stars
    FROM rev_checked WHERE reason IS NULL
)
"""

BUSINESS_CTES = f"""
bus_fields AS (
    SELECT line, {_drop_trailing_empty("string_split(line, '::')")} AS f FROM business_lines
),
bus_checked AS (
    SELECT line, f,
           CASE WHEN regexp_full_match(line, '{WS_CLASS}*') THEN 'blank'
                WHEN len(f) < 2 THEN 'too_few_fields'
           END AS reason
    FROM bus_fields
),
businesses AS (
    SELECT f[1] AS business_id, f[2] AS address, coalesce(f[3], '') AS categories
    FROM bus_checked WHERE reason IS NULL
),
dedup AS (
    SELECT business_id, arg_max(address, [address, categories]) AS address,
           arg_max(categories, [address, categories]) AS categories
    FROM businesses GROUP BY business_id
)
"""


def with_ctes(*blocks: str, query: str) -> str:
    """Join CTE blocks and a final SELECT into one statement."""
    return "WITH " + ",\n".join(b.strip() for b in blocks) + "\n" + query

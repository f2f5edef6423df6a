"""DuckDB reference SQL for the review and business queries (see :mod:`amicus.plans.ratings`)."""

from amicus.plans.parsing_sql import WS_CLASS, BUSINESS_CTES, REVIEW_CTES, with_ctes

_RATING_CTES = """
means AS (
    SELECT business_id, avg(stars) AS avg_stars, count(*) AS n_reviews FROM reviews GROUP BY business_id
),
rated AS (
    SELECT d.business_id, d.address, d.categories, coalesce(m.avg_stars, 0.0) AS avg_stars,
           coalesce(m.n_reviews, 0) AS n_reviews
    FROM dedup d LEFT JOIN means m USING (business_id)
),
reps AS (
    SELECT arg_max(business_id, business_id) AS business_id, avg_stars FROM rated GROUP BY avg_stars
),
worded AS (
    SELECT business_id, regexp_extract_all(lower(concat_ws(' ', address, categories)), '[\\p{L}\\p{M}\\p{Nd}]+') AS words
    FROM dedup
),
matching AS (
    SELECT * FROM businesses
    WHERE strpos(lower(business_id || '::' || address || '::' || categories), 'palo alto') > 0
),
mkeys AS (SELECT DISTINCT lower(business_id) AS business_key FROM matching),
loc_reviews AS (
    SELECT r.* FROM reviews r WHERE lower(r.business_id) IN (SELECT business_key FROM mkeys)
)
"""


def _ratings(query: str) -> str:
    return with_ctes(REVIEW_CTES, BUSINESS_CTES, _RATING_CTES, query=query)


BUSINESS_STAR_PAIRS_SQL = _ratings("SELECT business_id, stars FROM reviews")

BUSINESS_AVG_RATING_SQL = _ratings("SELECT business_id, avg_stars, n_reviews FROM means")

USER_AVG_RATING_SQL = _ratings(
    "SELECT user_id, avg(stars) AS avg_stars, count(*) AS n_reviews FROM reviews GROUP BY user_id"
)

DEDUPED_BUSINESSES_SQL = _ratings("SELECT business_id, address, categories FROM dedup")

CONFLICTING_BUSINESS_RECORDS_SQL = _ratings(
    """
SELECT business_id, count(DISTINCT [address, categories]) AS n_records, count(*) AS n_lines
FROM businesses GROUP BY business_id HAVING count(DISTINCT [address, categories]) >= 2"""
)

BUSINESS_RATINGS_WITH_DETAILS_SQL = _ratings(
    """
SELECT coalesce(d.business_id, m.business_id) AS business_id, d.address, d.categories,
       coalesce(m.avg_stars, 0.0) AS avg_stars
FROM dedup d FULL OUTER JOIN means m ON m.business_id = d.business_id"""
)

TOP_RATED_BUSINESSES_SQL = _ratings(
    """
SELECT business_id, address, categories, avg_stars FROM rated
ORDER BY avg_stars DESC, business_id LIMIT 10"""
)

TOP_RATED_WITH_MIN_REVIEWS_SQL = _ratings(
    """
SELECT business_id, address, categories, avg_stars, n_reviews FROM rated
WHERE n_reviews >= 20 ORDER BY avg_stars DESC, business_id LIMIT 10"""
)

ONE_PER_RATING_SQL = _ratings(
    """
SELECT r.business_id, r.address, r.categories, r.avg_stars
FROM rated r JOIN reps USING (business_id)"""
)

RATING_REPRESENTATIVES_SQL = _ratings(
    """
SELECT r.business_id, r.address, r.categories, r.avg_stars
FROM rated r JOIN reps USING (business_id) ORDER BY r.business_id LIMIT 10"""
)

RATING_REPRESENTATIVES_AS_CODED_SQL = _ratings(
    """
SELECT r.business_id, r.address, r.categories, (SELECT max(avg_stars) FROM rated) AS avg_stars
FROM rated r JOIN reps USING (business_id) ORDER BY r.business_id LIMIT 10"""
)

UNREVIEWED_BUSINESSES_SQL = _ratings(
    """
SELECT business_id, address, categories FROM dedup d
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.business_id = d.business_id)"""
)

ORPHAN_REVIEWS_SQL = _ratings(
    """
SELECT r.review_id, r.user_id, r.business_id, r.stars,
       EXISTS (SELECT 1 FROM businesses b WHERE lower(b.business_id) = lower(r.business_id)) AS case_only
FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)"""
)

BUSINESSES_MATCHING_SQL = _ratings("SELECT business_id, address, categories FROM matching")

LOCALITY_REVIEWS_SQL = _ratings("SELECT review_id, user_id, business_id, stars FROM loc_reviews")

LOCALITY_BUSINESS_RATINGS_SQL = _ratings(
    """
SELECT k.business_key, count(l.stars) AS n_reviews, avg(l.stars) AS avg_stars
FROM mkeys k LEFT JOIN loc_reviews l ON lower(l.business_id) = k.business_key
GROUP BY k.business_key"""
)

USER_RATINGS_IN_LOCALITY_SQL = _ratings(
    "SELECT user_id, avg(stars) AS avg_stars FROM loc_reviews GROUP BY user_id"
)

DUPLICATE_REVIEW_LINES_SQL = _ratings(
    f"""
SELECT line, count(*) AS n_copies FROM review_lines
WHERE NOT regexp_full_match(line, '{WS_CLASS}*')
GROUP BY line HAVING count(*) >= 2"""
)

REPEAT_REVIEWS_SQL = _ratings(
    """
SELECT user_id, business_id, count(DISTINCT review_id) AS n_reviews FROM reviews
GROUP BY user_id, business_id HAVING count(DISTINCT review_id) >= 2"""
)

TOP_REVIEWERS_SQL = _ratings(
    """
SELECT user_id, count(DISTINCT review_id) AS n_reviews FROM reviews
GROUP BY user_id ORDER BY n_reviews DESC, user_id LIMIT 10"""
)

BUSINESS_STAR_HISTOGRAM_SQL = _ratings(
    "SELECT business_id, stars, count(*) AS n_reviews FROM reviews GROUP BY business_id, stars"
)

CATEGORY_RATINGS_SQL = _ratings(
    f"""
SELECT c.category, count(DISTINCT c.business_id) AS n_businesses, count(r.stars) AS n_reviews,
       avg(r.stars) AS avg_stars
FROM (SELECT DISTINCT business_id,
             regexp_replace(unnest(string_split(categories, ',')), '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') AS category
      FROM dedup) c
LEFT JOIN reviews r ON r.business_id = c.business_id
WHERE c.category <> ''
GROUP BY c.category"""
)

BEST_VALUE_BUSINESSES_SQL = _ratings(
    """
SELECT business_id, address, categories, avg_stars, n_reviews FROM rated r
WHERE n_reviews > 0 AND NOT EXISTS (
    SELECT 1 FROM rated o
    WHERE o.n_reviews > 0 AND o.avg_stars >= r.avg_stars AND o.n_reviews >= r.n_reviews
      AND (o.avg_stars > r.avg_stars OR o.n_reviews > r.n_reviews)
)"""
)

BUSINESS_SEARCH_SQL = _ratings(
    """
SELECT search, CAST(rank AS INTEGER) AS rank, business_id, score FROM (
    SELECT search, business_id, score, row_number() OVER (PARTITION BY search ORDER BY score DESC, business_id) AS rank
    FROM (
        SELECT s.search, f.business_id,
               round(sum(ln(1 + (z.n_all - d.n + 0.5) / (d.n + 0.5)) * 2.2 * f.n / (f.n + 0.3 + 0.9 * f.len / z.mean)), 6) AS score
        FROM (
            SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\\p{L}\\p{M}\\p{Nd}]+')) AS word
            FROM (VALUES ('Palo Alto coffee'), ('vegan bakeries, Madison'), ('crêperies Montréal')) v(search)
        ) s
        JOIN (
            SELECT business_id, len, word, count(*) AS n
            FROM (SELECT business_id, len(words) AS len, unnest(words) AS word FROM worded) GROUP BY ALL
        ) f USING (word)
        JOIN (SELECT word, count(*) AS n FROM (SELECT DISTINCT business_id, unnest(words) AS word FROM worded) GROUP BY word) d USING (word)
        CROSS JOIN (SELECT count(*) AS n_all, avg(len(words)) AS mean FROM worded) z
        GROUP BY s.search, f.business_id
    )
) WHERE rank <= 10"""
)

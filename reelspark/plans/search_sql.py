"""DuckDB SQL equivalents of `plans.search`, using a brute-force comparison of every query with every title."""

from reelspark.plans.inputs_sql import CATALOG, SEARCHES, normalize_sql

LOOKUP_BY_ID = f"""
SELECT request_id, c.imdb_id IS NOT NULL AS found, c.imdb_id, c.title, release_year, genre, director, actors, plot,
       poster, imdb_rating, total_seasons
FROM api_requests r LEFT JOIN ({CATALOG}) c ON c.content_type = r.content_type AND c.imdb_id = r.item_id
WHERE route = 'lookup_id'
"""

LOOKUP_BY_TITLE = f"""
SELECT request_id, c.imdb_id IS NOT NULL AS found, c.imdb_id, c.title, release_year, genre, director, imdb_rating
FROM api_requests r
LEFT JOIN ({CATALOG}) c ON c.content_type = r.content_type AND lower(c.title) = lower(nullif(r.title, ''))
WHERE route = 'lookup_title'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.imdb_id) = 1
"""

RESOLVE_TITLE_ID = f"""
SELECT request_id, min(c.imdb_id) AS imdb_id, count(c.imdb_id) AS candidates
FROM api_requests r LEFT JOIN ({CATALOG}) c ON c.content_type = r.content_type AND c.title = nullif(r.title, '')
WHERE route = 'lookup_title'
GROUP BY request_id
"""

_QUERIES = f"""
SELECT request_id, r.content_type AS title_type,
       if(r.content_type = 'movie', 'movies', 'series') AS content_type, {normalize_sql("title")} AS asked
FROM api_requests r WHERE route = 'search' AND r.content_type <> '' AND asked <> ''
"""

_TITLES = f"SELECT *, {normalize_sql('title')} AS offered FROM ({CATALOG})"

_MATCHES = f"""
SELECT request_id, imdb_id, title, release_year,
       CASE WHEN offered = asked THEN 1 WHEN starts_with(offered, asked) THEN 2 ELSE 3 END AS tier_no
FROM ({_QUERIES}) q JOIN ({_TITLES}) t ON t.content_type = q.content_type AND contains(offered, asked)
"""

_BEST_MATCHES = f"FROM ({_MATCHES}) QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tier_no, imdb_id) = 1"

_EXTERNAL = f"SELECT *, {normalize_sql('title')} AS asked FROM external_catalog WHERE response = 'True'"

SEARCH_EXACT = f"""
SELECT request_id, min(m.imdb_id) AS imdb_id, arg_min(title, m.imdb_id) AS title, count(*) AS matches
FROM ({_MATCHES}) m WHERE tier_no = 1 GROUP BY request_id
"""

SEARCH_PREFIX = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY imdb_id)::INT AS rank, imdb_id, title
FROM ({_MATCHES}) WHERE tier_no <= 2 QUALIFY rank <= 5
"""

SEARCH_CONTAINS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY imdb_id)::INT AS rank, imdb_id, title
FROM ({_MATCHES}) QUALIFY rank <= 10
"""

SEARCH_TIERED = f"""
SELECT request_id, coalesce(['exact', 'prefix', 'contains'][tier_no], 'none') AS tier, imdb_id, title
FROM ({_QUERIES}) LEFT JOIN ({_BEST_MATCHES}) USING (request_id)
"""

TITLE_SEARCH = f"""
WITH answers (request_id, priority, source, imdb_id, title, release_year) AS (
    SELECT request_id, 1, 'external', imdb_id, title, release_year
    FROM ({_QUERIES}) JOIN ({_EXTERNAL}) USING (title_type, asked)
    UNION ALL SELECT request_id, 2, 'catalog', imdb_id, title, release_year FROM ({_BEST_MATCHES})
    UNION ALL SELECT request_id, 3, 'not_found', NULL, NULL, NULL FROM ({_QUERIES})
    UNION ALL SELECT request_id, 4, 'invalid', NULL, NULL, NULL FROM api_requests WHERE route = 'search'
)
SELECT * EXCLUDE (priority) FROM answers
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY priority, imdb_id, title, release_year) = 1
"""

SEARCH_MISS_REPORT = f"""
WITH demand AS (
    SELECT content_type, {normalize_sql("search_text")} AS asked, count(*) AS searches,
           count(DISTINCT user_id) AS uniq_users
    FROM ({SEARCHES}) GROUP BY ALL
)
SELECT content_type, asked AS search_text, searches, uniq_users,
       EXISTS (FROM ({_EXTERNAL}) e WHERE e.asked = d.asked AND title_type = replace(content_type, 'movies', 'movie'))
           AS in_external
FROM demand d
WHERE asked <> '' AND NOT EXISTS (FROM ({_TITLES}) t WHERE t.content_type = d.content_type AND contains(offered, asked))
"""

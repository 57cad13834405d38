"""DuckDB reference queries for `plans.favorites`. Each owner's requests are replayed sequentially."""

from reelspark.plans.inputs_sql import (
    CONTENT_TYPES_SQL,
    CATALOG,
    CHECKED_LIKES,
    FAVORITES,
    LIKES,
)

# Match a percent-encoded UTF-8 character or a valid prefix of one, falling back to a single escape, then any character.
_UTF8_CONTINUATION_BYTE = "(?:%[89AB][0-9A-F])"
_ESCAPED_CHARACTER = (
    f"(?is)%(?:C[2-9A-F]|D[0-9A-F]){_UTF8_CONTINUATION_BYTE}"
    f"|(?:%E0%[AB][0-9A-F]|%ED%[89][0-9A-F]|%E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:%F0%[9AB][0-9A-F]|%F4%8[0-9A-F]|%F[1-3]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?{_UTF8_CONTINUATION_BYTE}?"
    "|%[0-9A-F][0-9A-F]|."
)
_DECODED_TITLE = f"""array_to_string(list_transform(
    regexp_extract_all(title, '{_ESCAPED_CHARACTER}'), lambda piece: coalesce(try(url_decode(piece)), chr(65533))
), '')"""


def _replay_sql(condition: str) -> str:
    """Build the `outcomes` and `final` CTEs by replaying the changes that match `condition`."""
    return f"""
    WITH RECURSIVE initial AS ({FAVORITES}),
    changes AS (SELECT DISTINCT seq, op, content_type, email, title, imdb_id FROM favorite_changes WHERE {condition}),
    decoded AS (
        SELECT * REPLACE ({_DECODED_TITLE} AS title) FROM changes
        WHERE op IN ('add', 'delete') AND content_type IN {CONTENT_TYPES_SQL} AND email <> '' AND changes.title <> ''
    ),
    steps AS MATERIALIZED (
        SELECT seq, op, content_type, email, title, coalesce(nullif(imdb_id, ''), resolved_id) AS added_id,
               row_number() OVER (PARTITION BY content_type, email ORDER BY seq) AS step
        FROM decoded
        LEFT JOIN (SELECT content_type, title, min(imdb_id) AS resolved_id FROM ({CATALOG}) GROUP BY ALL)
        USING (content_type, title)
    ),
    states (content_type, email, step, held, target, outcome) AS (
        SELECT content_type, email, 0::BIGINT,
               coalesce(list({{'id': imdb_id, 'title': title}}) FILTER (imdb_id IS NOT NULL), []),
               NULL::VARCHAR, NULL::VARCHAR
        FROM initial FULL JOIN (SELECT DISTINCT content_type, email FROM steps) USING (content_type, email)
        GROUP BY content_type, email
        UNION ALL
        SELECT content_type, email, step,
               list_filter(held, lambda f: f.id IS DISTINCT FROM target)
                   || if(op = 'add' AND target IS NOT NULL, [{{'id': target, 'title': title}}], []),
               target,
               CASE WHEN target IS NULL THEN 'not_found' WHEN op = 'delete' THEN 'removed'
                    WHEN list_contains(list_transform(held, lambda f: f.id), target) THEN 'replaced' ELSE 'added' END
        FROM (
            SELECT n.*, held,
                   if(op = 'add', added_id, list_min(list_transform(held, lambda f: if(f.title = n.title, f.id, NULL))))
                       AS target
            FROM states s JOIN steps n ON n.content_type = s.content_type AND n.email = s.email AND n.step = s.step + 1
        )
    ),
    outcomes AS (
        SELECT seq, coalesce(outcome, 'invalid') AS outcome, title, target AS imdb_id, len(held) AS favorites_after
        FROM (SELECT seq FROM changes) LEFT JOIN (FROM steps JOIN states USING (content_type, email, step)) USING (seq)
    ),
    final AS (
        SELECT content_type, email, f.id AS imdb_id, f.title AS title
        FROM (SELECT content_type, email, unnest(arg_max(held, step)) AS f FROM states GROUP BY content_type, email)
    )
    """


FAVORITES_INITIAL_LOAD = FAVORITES
FAVORITES_ADD = (
    _replay_sql("op = 'add'") + "SELECT seq, outcome, title, imdb_id FROM outcomes"
)
FAVORITES_REMOVE = (
    _replay_sql("op = 'delete'") + "SELECT seq, outcome, title, imdb_id FROM outcomes"
)
FAVORITE_CHANGE_OUTCOMES = (
    _replay_sql("true") + "SELECT seq, outcome, imdb_id, favorites_after FROM outcomes"
)
FAVORITES_APPLY_CHANGES = _replay_sql("true") + "SELECT * FROM final"
FAVORITES_CHANGES_STREAM = FAVORITES_APPLY_CHANGES

LIKE_ITEMS = f"""
SELECT request_id, outcome, if(outcome = 'liked', l.title, NULL) AS title,
       if(outcome = 'liked', l.content_type || '_likes', NULL) AS event_type,
       if(outcome = 'liked', f.email IS NULL AND request_id = min(request_id) OVER same_favorite, NULL) AS is_new
FROM ({CHECKED_LIKES}) l
LEFT JOIN ({FAVORITES}) f ON f.content_type = l.content_type AND f.email = l.user_id AND f.imdb_id = l.item_id
WINDOW same_favorite AS (PARTITION BY l.content_type, l.user_id, l.item_id)
"""

_REQUESTED_FAVORITES = f"""
SELECT *, (row_number() OVER (PARTITION BY content_type, email ORDER BY imdb_id) + 49) // 50 AS page
FROM (
    SELECT DISTINCT content_type, user_id AS email FROM api_requests
    WHERE route = 'favorites' AND user_id <> '' AND content_type IN {CONTENT_TYPES_SQL}
) LEFT JOIN ({FAVORITES}) USING (content_type, email)
"""
_LIST_AGGREGATES = """
count(imdb_id) AS favorite_count,
coalesce(list(imdb_id ORDER BY imdb_id) FILTER (imdb_id IS NOT NULL), []) AS imdb_ids,
coalesce(list(coalesce(nullif(title, ''), 'Unknown') ORDER BY imdb_id) FILTER (imdb_id IS NOT NULL), []) AS titles
"""

FAVORITES_LIST = f"SELECT content_type, email, {_LIST_AGGREGATES} FROM ({_REQUESTED_FAVORITES}) GROUP BY ALL"
FAVORITES_PAGES = f"SELECT content_type, email, page, {_LIST_AGGREGATES} FROM ({_REQUESTED_FAVORITES}) GROUP BY ALL"

FAVORITES_WITH_POSTERS = f"""
SELECT content_type, email, imdb_id, coalesce(nullif(f.title, ''), 'Unknown') AS title,
       c.title IS NOT NULL AS in_catalog, if(c.poster IN ('', 'N/A'), NULL, c.poster) AS poster
FROM ({FAVORITES}) f LEFT JOIN ({CATALOG}) c USING (content_type, imdb_id)
"""

FAVORITE_COUNTS = f"""
SELECT email, count(*) FILTER (content_type = 'movies') AS movie_count,
       count(*) FILTER (content_type = 'series') AS series_count
FROM (SELECT DISTINCT user_id AS email FROM api_requests WHERE route = 'login' AND auth_ok AND user_id <> '')
LEFT JOIN ({FAVORITES}) USING (email)
GROUP BY email
"""

LIKES_FAVORITES_RECONCILIATION = f"""
SELECT content_type, imdb_id, count(*) FILTER (liked AND holds) AS both_users,
       count(*) FILTER (holds IS NULL) AS like_only_users, count(*) FILTER (liked IS NULL) AS favorite_only_users
FROM (
    SELECT DISTINCT content_type, user_id AS email, imdb_id, true AS liked
    FROM ({LIKES}) WHERE user_id <> '' AND imdb_id <> ''
) FULL JOIN (SELECT *, true AS holds FROM ({FAVORITES_APPLY_CHANGES})) USING (content_type, email, imdb_id)
GROUP BY content_type, imdb_id
"""

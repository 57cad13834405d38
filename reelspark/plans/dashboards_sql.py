"""DuckDB reference queries for `plans.dashboards`."""

from reelspark.plans.inputs_sql import (
    CATALOG,
    CHECKED_LIKES,
    EVENTS,
    LIKES,
    SEARCHES,
    genre_list_sql,
    normalize_sql,
)

UNIQUE_VIEWERS = f"""
SELECT content_type, title, count(DISTINCT user_id) AS uniq_users, count(*) AS like_events
FROM ({LIKES}) WHERE title IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
"""

_CHART_RANK = "row_number() OVER (PARTITION BY content_type ORDER BY uniq_users DESC, title)::INT AS rank"

TOP_TITLES_STREAM = f"SELECT content_type, {_CHART_RANK}, title, uniq_users FROM ({UNIQUE_VIEWERS}) QUALIFY rank <= 10"
TOP_MOVIES_DASHBOARD = f"SELECT rank, title, uniq_users FROM ({TOP_TITLES_STREAM}) WHERE content_type = 'movies'"
TOP_SERIES_DASHBOARD = f"SELECT rank, title, uniq_users FROM ({TOP_TITLES_STREAM}) WHERE content_type = 'series'"

LIKES_MANIFEST_IMPORT = f"SELECT content_type, event_type, user_id, imdb_id, event_time, title FROM ({LIKES})"

LIKE_TO_DASHBOARD = f"""
WITH likes AS (
    SELECT content_type, title, user_id, false AS is_new FROM ({LIKES}) WHERE title IS NOT NULL AND user_id IS NOT NULL
    UNION ALL SELECT content_type, title, user_id, true FROM ({CHECKED_LIKES}) WHERE outcome = 'liked'
), viewers AS (
    SELECT content_type, title, count(*) AS uniq_users, count(*) FILTER (only_new) AS new_users
    FROM (SELECT content_type, title, user_id, bool_and(is_new) AS only_new FROM likes GROUP BY ALL) GROUP BY ALL
)
SELECT content_type, {_CHART_RANK}, title, uniq_users, new_users FROM viewers QUALIFY rank <= 10
"""

TOP_TITLES_BY_GENRE = f"""
WITH entries AS (
    SELECT content_type, unnest({genre_list_sql("c.genre")}) AS genre, imdb_id, title, uniq_users
    FROM (SELECT content_type, imdb_id, count(DISTINCT user_id) AS uniq_users FROM ({LIKES}) GROUP BY ALL)
    JOIN ({CATALOG}) c USING (content_type, imdb_id)
    WHERE uniq_users > 0
)
SELECT content_type, genre,
       row_number() OVER (PARTITION BY content_type, genre ORDER BY uniq_users DESC, imdb_id)::INT AS rank,
       imdb_id, title, uniq_users
FROM entries QUALIFY rank <= 10
"""

_TIMED_EVENTS = rf"""
SELECT *, coalesce(
    CASE WHEN regexp_full_match(event_time, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?Z?')
         THEN try_cast(rtrim(event_time, 'Z') || '+00' AS TIMESTAMPTZ) END,
    arrived_at
) AS happened_at
FROM ({EVENTS})
"""

ACTIVITY_HOURLY_STREAM = f"""
SELECT event_type, to_timestamp(floor(epoch(happened_at) / 3600) * 3600) AS hour_start, count(*) AS event_count,
       count(DISTINCT user_id) AS uniq_users
FROM ({_TIMED_EVENTS}) GROUP BY ALL
"""

LIKES_CATALOG_STREAM = f"""
SELECT sequence_no, content_type, user_id, imdb_id, l.title AS liked_title, c.title IS NOT NULL AS in_catalog,
       c.title AS catalog_title, genre, imdb_rating
FROM ({LIKES}) l LEFT JOIN ({CATALOG}) c USING (content_type, imdb_id)
"""

USER_ACTIVITY_SUMMARY = f"""
SELECT account, count(*) FILTER (event_type = 'user_signup') AS signups,
       count(*) FILTER (event_type = 'user_login') AS logins,
       count(*) FILTER (event_type IN ('movies_search', 'series_search')) AS searches,
       count(*) FILTER (event_type IN ('movies_likes', 'series_likes')) AS likes,
       count(*) - signups - logins - searches - likes AS other_events,
       min(happened_at) AS first_at, max(happened_at) AS last_at
FROM (SELECT *, {normalize_sql("user_id")} AS account FROM ({_TIMED_EVENTS})) WHERE account <> '' GROUP BY account
"""

USER_VISITS = f"""
WITH marked AS (
    SELECT *, happened_at > lag(happened_at) OVER (PARTITION BY account ORDER BY happened_at) + INTERVAL 30 MINUTES
                  AS opens
    FROM (SELECT *, {normalize_sql("user_id")} AS account FROM ({_TIMED_EVENTS})) WHERE account NOT IN ('', 'anonymous')
)
SELECT account, min(happened_at) AS started_at, max(happened_at) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type IN ('movies_search', 'series_search')) AS searches,
       count(*) FILTER (event_type IN ('movies_likes', 'series_likes')) AS likes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account ORDER BY happened_at) AS visit FROM marked)
GROUP BY account, visit
"""

SEARCH_TO_LIKE_CONVERSION = f"""
WITH searches AS (
    SELECT content_type, make_timestamp(epoch_us(arrived_at))::DATE AS search_date,
           user_id NOT IN ('', 'anonymous') AS signed_in,
           EXISTS (
               FROM ({LIKES}) l
               WHERE l.user_id = s.user_id AND l.content_type = s.content_type
                 AND l.arrived_at > s.arrived_at AND l.arrived_at <= s.arrived_at + INTERVAL 30 MINUTES
           ) AS followed
    FROM ({SEARCHES}) s
)
SELECT content_type, search_date, count(*) AS searches, count(*) FILTER (signed_in) AS signed_in_searches,
       count(*) FILTER (signed_in AND followed) AS converted
FROM searches GROUP BY ALL
"""

"""DuckDB reference SQL for `plans.operations`."""

from reelspark.plans.inputs_sql import (
    CONTENT_TYPES_SQL,
    QUESTIONS,
    normalize_sql,
    strip_sql,
)

_TYPED_ROUTES = "('lookup_id', 'lookup_title', 'like', 'favorites', 'similar', 'recommend', 'create_event')"
_IS_EMAIL = "coalesce(contains(user_id, '@') AND contains(user_id, '.'), false)"

REQUEST_VALIDATION = f"""
WITH checked AS (
    SELECT request_id, route, content_type, list_filter([
        CASE WHEN route = 'chat' AND q.message IS NULL THEN 'body' END,
        CASE WHEN route IN {_TYPED_ROUTES} AND coalesce(content_type, '') NOT IN {CONTENT_TYPES_SQL}
               OR route = 'search' AND coalesce(content_type, '') = '' THEN 'content_type' END,
        CASE WHEN route IN ('lookup_id', 'similar', 'like', 'create_event') AND coalesce(item_id, '') = ''
             THEN 'item_id' END,
        CASE WHEN route IN ('similar', 'recommend') AND num_results NOT BETWEEN 1 AND 100 THEN 'num_results' END,
        CASE WHEN route NOT IN {_TYPED_ROUTES} AND route NOT IN ('search', 'signup', 'login', 'chat') THEN 'route' END,
        CASE WHEN route = 'lookup_title' AND coalesce(title, '') = ''
               OR route = 'search' AND coalesce({strip_sql("title")}, '') = '' THEN 'title' END,
        CASE WHEN route IN ('favorites', 'recommend', 'like', 'create_event') AND coalesce(user_id, '') = ''
               OR route IN ('signup', 'login') AND NOT {_IS_EMAIL} THEN 'user_id' END
    ], lambda name: name IS NOT NULL) AS errors
    FROM api_requests LEFT JOIN ({QUESTIONS}) q USING (request_id)
)
SELECT request_id, route, len(errors) = 0 AS valid, errors,
       CASE WHEN NOT valid THEN NULL WHEN route IN {_TYPED_ROUTES} THEN content_type
            WHEN route = 'search' THEN if(content_type = 'movie', 'movies', 'series') END AS routed_to
FROM checked
"""

ACCOUNT_REJECTIONS = f"""
SELECT request_id, route, user_id, if({strip_sql("user_id")} <> '', 'malformed', 'missing') AS reason
FROM api_requests WHERE route IN ('signup', 'login') AND NOT {_IS_EMAIL}
"""

USER_NORMALIZATION = f"""
SELECT email, split_part(email, '@', 1) AS username, count(*) AS requests, count(DISTINCT user_id) AS spellings,
       min(received_at) AS first_seen
FROM (SELECT *, {normalize_sql("user_id")} AS email FROM api_requests WHERE route IN ('signup', 'login') AND {_IS_EMAIL})
GROUP BY email
"""

LOAD_SUMMARY = f"""
WITH lines (source, file, ok) AS (
    SELECT 'favorites', content_type, email <> '' AND imdb_id <> '' AND content_type IN {CONTENT_TYPES_SQL}
    FROM favorite_imports
    UNION ALL SELECT 'likes', content_type, user_id <> '' OR imdb_id <> '' FROM like_imports
)
SELECT CASE grouping(source, file) WHEN 0 THEN 'file' WHEN 1 THEN 'loader' ELSE 'overall' END AS scope,
       coalesce(source, 'all') AS loader, coalesce(file, 'all') AS content_type,
       count(*) FILTER (ok) AS succeeded, count(*) FILTER (ok IS NOT TRUE) AS failed, count(*) AS total
FROM lines GROUP BY ROLLUP (source, file)
"""

RESOURCE_CREATION_TIMES = """
WITH named AS (
    SELECT stack_name, coalesce(resource_id, 'Unknown') AS resource_id,
           coalesce(resource_type, 'Unknown') AS resource_type, resource_status, logged_at
    FROM status_log
), resources AS (
    SELECT stack_name, resource_id, first(n.resource_type ORDER BY logged_at DESC, n.resource_type) AS resource_type,
           min(epoch_us(logged_at)) FILTER (resource_status IN ('CREATE_COMPLETE', 'CREATE_FAILED'))
               - min(epoch_us(logged_at)) FILTER (resource_status = 'CREATE_IN_PROGRESS') AS micros,
           first(resource_status = 'CREATE_COMPLETE' ORDER BY logged_at, resource_status DESC)
               FILTER (resource_status IN ('CREATE_COMPLETE', 'CREATE_FAILED')) AS succeeded
    FROM named n WHERE NOT (n.resource_type = 'Cloud::Stack' AND resource_id = stack_name)
    GROUP BY stack_name, resource_id
)
SELECT stack_name, resource_id, resource_type, (micros * 0.000001)::DECIMAL(18, 2) AS duration_s, succeeded,
       row_number() OVER (PARTITION BY stack_name ORDER BY micros DESC, resource_id)::INT AS rank
FROM resources WHERE micros IS NOT NULL
"""

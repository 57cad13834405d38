"""DuckDB reference queries for `plans.events`. Queries that return free-form JSON are not covered."""

from reelspark.plans.inputs_sql import CHECKED_LIKES, EVENTS

ACTIVITY_EVENTS_BUILD = f"""
WITH emitted (request_id, event_type, user_id, action, search_text, search_type, imdb_id, title) AS (
    SELECT request_id, 'user_' || route, user_id, route, NULL, NULL, NULL, NULL
    FROM api_requests WHERE route IN ('signup', 'login') AND auth_ok AND user_id <> ''
    UNION ALL
    SELECT request_id, if(content_type = 'movie', 'movies_search', 'series_search'),
           coalesce(nullif(user_id, ''), 'anonymous'), NULL, title, if(content_type = 'movie', 'movie', 'series'),
           NULL, NULL
    FROM api_requests WHERE route = 'search'
    UNION ALL
    SELECT request_id, content_type || '_likes', user_id, 'like', NULL, NULL, item_id, title
    FROM ({CHECKED_LIKES}) WHERE outcome = 'liked'
)
SELECT request_id, e.event_type, e.user_id AS partition_key, e.user_id,
       strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%f') AS event_time,
       action, search_text, search_type, imdb_id, e.title, 'frontend' AS source
FROM emitted e JOIN api_requests USING (request_id)
"""

EVENTS_CONSUME = f"""
SELECT sequence_no, arrived_at, partition_key, user_id, search_text, record_json
FROM ({EVENTS}) WHERE event_type = 'movies_search'
"""

EVENTS_RETAINED = """
SELECT sequence_no, arrived_at, partition_key, arrived_at + INTERVAL 24 HOURS AS expires_at,
       octet_length(payload)::INT AS payload_bytes
FROM activity_stream WHERE expires_at > (SELECT max(arrived_at) FROM activity_stream)
"""

EVENT_LAKE_DELIVERY = f"SELECT event_type, user_id, event_time, imdb_id, title, search_text FROM ({EVENTS})"

EVENT_DEAD_LETTERS = f"""
SELECT sequence_no, arrived_at, partition_key,
       CASE WHEN text IS NULL THEN 'invalid_utf8' WHEN NOT json_valid(text) THEN 'invalid_json'
            WHEN json_type(text) <> 'OBJECT' THEN 'not_object' ELSE 'no_event_type' END AS reason,
       lower(hex(payload)) AS payload_hex
FROM (SELECT *, try(decode(payload)) AS text FROM activity_stream) ANTI JOIN ({EVENTS}) USING (sequence_no)
"""

"""DuckDB SQL for derived inputs and shared expressions."""

from reelspark.schemas import (
    CATALOG_FIELDS,
    MOVIE_FIELDS,
    NUMERIC_FIELDS,
    SERIES_FIELDS,
)

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
CONTENT_TYPES_SQL = "('movies', 'series')"
MISSING_IDS = "('', 'N/A', 'n/a', 'NA')"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def normalize_sql(expr: str) -> str:
    return f"lower({strip_sql(expr)})"


def genre_list_sql(expr: str) -> str:
    trimmed_genres = (
        f"list_transform(string_split({expr}, ','), lambda piece: {strip_sql('piece')})"
    )
    return f"list_distinct(list_filter({trimmed_genres}, lambda piece: piece NOT IN ('', 'N/A')))"


def one_decimal_sql(expr: str) -> str:
    return f"{expr}::VARCHAR::DECIMAL(38, 1)::VARCHAR"


def json_string_field_sql(expr: str, field: str) -> str:
    return f"try(CASE WHEN json_type({expr}, '$.{field}') = 'VARCHAR' THEN json_extract_string({expr}, '$.{field}') END)"


def _clean_fields_sql(fields: tuple[str, ...]) -> str:
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return ", ".join(
        (
            f"CASE WHEN regexp_full_match({field}, '{decimal_pattern}') AND isfinite(try_cast({field} AS FLOAT)) "
            f"THEN try_cast({field} AS FLOAT) END AS {field}"
            if field in NUMERIC_FIELDS
            else f"coalesce({field}, '') AS {field}"
        )
        for field in fields
    )


CLEANED_LINES = f"""
SELECT 'movies' AS content_type, line_no, delivery = (SELECT max(delivery) FROM raw_movies) AS is_newest,
       {_clean_fields_sql(MOVIE_FIELDS)}
FROM (SELECT *, imdb_id AS item_id FROM raw_movies WHERE imdb_id <> '')
UNION ALL BY NAME
SELECT 'series' AS content_type, line_no, delivery = (SELECT max(delivery) FROM raw_series) AS is_newest,
       {_clean_fields_sql(SERIES_FIELDS)}
FROM (SELECT * FROM raw_series WHERE imdb_id NOT IN {MISSING_IDS} AND item_id NOT IN {MISSING_IDS})
"""


def catalog_sql(condition: str) -> str:
    return f"""
    SELECT content_type, {", ".join(CATALOG_FIELDS)} FROM ({CLEANED_LINES}) WHERE {condition}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY content_type, imdb_id)
    """


CATALOG = catalog_sql("true")

FAVORITES = f"""
SELECT content_type, email, imdb_id, arg_max(coalesce(title, ''), line_no) AS title
FROM favorite_imports WHERE content_type IN {CONTENT_TYPES_SQL} AND email <> '' AND imdb_id <> ''
GROUP BY ALL
"""

EVENTS = f"""
WITH texts AS (SELECT *, try(decode(payload)) AS record_json FROM activity_stream),
typed AS MATERIALIZED (
    SELECT *, {json_string_field_sql("record_json", "event_type")} AS event_type FROM texts WHERE event_type <> ''
)
SELECT sequence_no, arrived_at, partition_key, record_json, event_type,
       record_json ->> '$.user_id' AS user_id, record_json ->> '$.time' AS event_time,
       record_json ->> '$.imdbID' AS imdb_id, record_json ->> '$.title' AS title,
       record_json ->> '$.query' AS search_text
FROM typed
"""

LIKES = f"""
SELECT *, split_part(event_type, '_', 1) AS content_type
FROM ({EVENTS}) WHERE event_type IN ('movies_likes', 'series_likes')
"""

SEARCHES = f"""
SELECT *, split_part(event_type, '_', 1) AS content_type
FROM ({EVENTS}) WHERE event_type IN ('movies_search', 'series_search')
"""

INTEGER_EPOCH = r"CASE WHEN regexp_full_match(epoch_s, ' *[+-]?\d+ *') THEN try_cast(epoch_s AS BIGINT) END"

INTERACTIONS = f"""
SELECT content_type, user_id, item_id, {INTEGER_EPOCH} AS epoch_s FROM interactions
WHERE content_type IN {CONTENT_TYPES_SQL} AND user_id <> '' AND item_id <> '' AND {INTEGER_EPOCH} IS NOT NULL
"""


def items_sql(source_query: str) -> str:
    return f"""
    SELECT content_type, item_id, max(title) AS title,
           list_sort(list_distinct(flatten(list({genre_list_sql("genre")})))) AS genres
    FROM ({source_query}) GROUP BY content_type, item_id
    """


ITEMS = items_sql(CLEANED_LINES)

QUESTIONS = f"""
SELECT * FROM (SELECT request_id, {json_string_field_sql("body", "message")} AS message FROM api_requests WHERE route = 'chat')
WHERE {strip_sql("message")} <> ''
"""

CHECKED_LIKES = f"""
SELECT r.request_id, r.content_type, r.user_id, r.item_id, c.title,
       CASE WHEN (r.user_id <> '' AND r.item_id <> '' AND r.content_type IN {CONTENT_TYPES_SQL}) IS NOT TRUE THEN 'invalid'
            WHEN c.imdb_id IS NULL THEN 'not_found' WHEN c.title = '' THEN 'no_title' ELSE 'liked' END AS outcome
FROM api_requests r LEFT JOIN ({CATALOG}) c ON c.content_type = r.content_type AND c.imdb_id = r.item_id
WHERE r.route = 'like'
"""

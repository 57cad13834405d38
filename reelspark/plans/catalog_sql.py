"""DuckDB reference queries for `plans.catalog`."""

from reelspark.plans.inputs_sql import (
    CATALOG,
    CLEANED_LINES,
    FAVORITES,
    INTERACTIONS,
    LIKES,
    MISSING_IDS,
    catalog_sql,
    one_decimal_sql,
)
from reelspark.schemas import MOVIE_FIELDS, SERIES_FIELDS

CATALOG_UNION = CATALOG
MOVIES_CATALOG_ETL = (
    f"SELECT {', '.join(MOVIE_FIELDS)} FROM ({CATALOG}) WHERE content_type = 'movies'"
)
SERIES_CATALOG_ETL = (
    f"SELECT {', '.join(SERIES_FIELDS)} FROM ({CATALOG}) WHERE content_type = 'series'"
)

ITEM_FEATURES_EXPORT = f"""
SELECT content_type, item_id, title, genre, CASE WHEN content_type = 'movies' THEN release_year END AS release_year
FROM ({CLEANED_LINES})
"""

CATALOG_PREVIEW = f"""
SELECT content_type, line_no, imdb_id, title, release_year, genre FROM ({CLEANED_LINES})
QUALIFY row_number() OVER (PARTITION BY content_type ORDER BY line_no) <= 5
"""

_NOT_EMPTY = "concat(*COLUMNS(* EXCLUDE (line_no, delivery))) <> ''"
_SERIES_WITH_IDS = (
    f"raw_series WHERE item_id NOT IN {MISSING_IDS} AND imdb_id NOT IN {MISSING_IDS}"
)

CATALOG_CLEANING_AUDIT = f"""
WITH stages (content_type, stage, stage_no, row_count) AS (
    SELECT 'movies', 'read', 1, count(*) FROM raw_movies
    UNION ALL SELECT 'movies', 'not_empty', 2, count(*) FROM raw_movies WHERE {_NOT_EMPTY}
    UNION ALL SELECT 'movies', 'valid_imdb_id', 3, count(*) FROM raw_movies WHERE imdb_id <> ''
    UNION ALL SELECT 'movies', 'stored', 4, count(DISTINCT imdb_id) FROM raw_movies WHERE imdb_id <> ''
    UNION ALL SELECT 'series', 'read', 1, count(*) FROM raw_series
    UNION ALL SELECT 'series', 'not_empty', 2, count(*) FROM raw_series WHERE {_NOT_EMPTY}
    UNION ALL SELECT 'series', 'valid_item_id', 3, count(*) FROM raw_series WHERE item_id NOT IN {MISSING_IDS}
    UNION ALL SELECT 'series', 'valid_imdb_id', 4, count(*) FROM {_SERIES_WITH_IDS}
    UNION ALL SELECT 'series', 'stored', 5, count(DISTINCT imdb_id) FROM {_SERIES_WITH_IDS}
)
SELECT *, coalesce(lag(row_count) OVER (PARTITION BY content_type ORDER BY stage_no) - row_count, 0) AS dropped
FROM stages
"""

CATALOG_REFRESH_UPSERT = f"""
WITH stored AS ({catalog_sql("NOT is_newest")}), updates AS ({catalog_sql("is_newest")})
SELECT content_type, imdb_id,
       CASE WHEN s.title IS NULL THEN 'inserted' WHEN same.title IS NULL THEN 'updated' ELSE 'unchanged' END
           AS merge_action,
       u.title, u.genre, u.plot, u.poster, u.imdb_rating
FROM updates u
LEFT JOIN stored s USING (content_type, imdb_id)
LEFT JOIN (FROM stored INTERSECT FROM updates) same USING (content_type, imdb_id)
UNION ALL
SELECT content_type, imdb_id, 'kept', title, genre, plot, poster, imdb_rating
FROM stored ANTI JOIN updates USING (content_type, imdb_id)
"""

CATALOG_UPSERT_STREAM = f"""
SELECT content_type, imdb_id, line_no, item_id, title, genre, imdb_rating, count(*) OVER same_id AS versions
FROM ({CLEANED_LINES})
WINDOW same_id AS (PARTITION BY content_type, imdb_id)
QUALIFY line_no = max(line_no) OVER same_id
"""


def _number_as_text(column: str) -> str:
    return f"coalesce(rtrim(rtrim({column}::VARCHAR::DECIMAL(38, 4)::VARCHAR, '0'), '.'), '') AS {column}"


MOVIES_SERVED_SCAN = f"""
SELECT * EXCLUDE (item_id) REPLACE ({_number_as_text("metascore")}, {_number_as_text("imdb_rating")}) FROM ({MOVIES_CATALOG_ETL})
"""

SERIES_SERVED_SCAN = f"""
SELECT * REPLACE ({_number_as_text("imdb_rating")}, {_number_as_text("total_seasons")}) FROM ({SERIES_CATALOG_ETL})
"""

TITLE_CARDS = f"""
SELECT content_type, imdb_id,
       coalesce(nullif(title, ''), 'Unknown') AS title, coalesce(nullif(release_year, ''), 'Unknown') AS release_year,
       coalesce(nullif(genre, ''), 'Unknown') AS genre, coalesce(nullif(director, ''), 'Unknown') AS director,
       coalesce(nullif(plot, ''), 'Unknown') AS plot, coalesce({one_decimal_sql("imdb_rating")}, 'N/A') AS rating,
       CASE WHEN c.poster NOT IN ('', 'N/A') THEN c.poster END AS poster, c.poster NOT IN ('', 'N/A') AS has_poster
FROM ({CATALOG}) c
"""

CATALOG_ORPHAN_REFERENCES = f"""
WITH uses AS (
    SELECT content_type, imdb_id, 'favorite' AS source FROM ({FAVORITES})
    UNION ALL SELECT content_type, item_id, 'interaction' FROM ({INTERACTIONS})
    UNION ALL SELECT content_type, imdb_id, 'like' FROM ({LIKES}) WHERE imdb_id <> ''
)
SELECT content_type, imdb_id, count(*) FILTER (source = 'favorite') AS favorite_rows,
       count(*) FILTER (source = 'interaction') AS interaction_rows, count(*) FILTER (source = 'like') AS like_rows
FROM uses ANTI JOIN ({CATALOG}) USING (content_type, imdb_id)
GROUP BY ALL
"""

"""DuckDB reference SQL for `plans.recommendations`, using brute-force pairwise scoring for exact results."""

from reelspark.plans.inputs_sql import (
    CONTENT_TYPES_SQL,
    CATALOG,
    INTERACTIONS,
    ITEMS,
    INTEGER_EPOCH,
    catalog_sql,
    items_sql,
)

INTERACTIONS_IMPORT = INTERACTIONS
ITEM_FEATURES_IMPORT = ITEMS

INTERACTIONS_REJECTED = f"""
SELECT content_type, nullif(i.user_id, '') AS user_id, nullif(i.item_id, '') AS item_id,
       nullif(i.epoch_s, '') AS epoch_s,
       CASE WHEN content_type NOT IN {CONTENT_TYPES_SQL} THEN 'content_type'
            WHEN coalesce(i.user_id, '') = '' THEN 'user_id' WHEN coalesce(i.item_id, '') = '' THEN 'item_id'
            WHEN {INTEGER_EPOCH} IS NULL THEN 'epoch_s' END AS failed_field
FROM interactions i WHERE failed_field IS NOT NULL
"""

RECOMMENDER_CATALOG_REFRESH = f"""
WITH older AS ({catalog_sql("NOT is_newest")}), newest AS ({catalog_sql("is_newest")}),
refreshed AS (FROM newest UNION ALL FROM older ANTI JOIN newest USING (content_type, imdb_id))
SELECT content_type, item_id,
       CASE WHEN o.title IS NULL THEN 'added' WHEN n.title IS NULL THEN 'removed'
            WHEN n.title <> o.title OR n.genres <> o.genres THEN 'changed' ELSE 'unchanged' END AS refresh_action,
       n.title, n.genres
FROM ({items_sql("FROM refreshed")}) n FULL JOIN ({items_sql("FROM older")}) o USING (content_type, item_id)
"""

INTERACTIONS_RECORD = f"""
SELECT request_id, content_type, user_id, item_id, coalesce(event_type, 'VIEW') AS event_type,
       floor(epoch(received_at))::BIGINT AS epoch_s, concat_ws('_', user_id, item_id, epoch_s) AS event_id,
       concat_ws('_', 'session', user_id, epoch_s) AS session_id
FROM api_requests WHERE route = 'create_event' AND user_id <> '' AND item_id <> '' AND content_type IN {CONTENT_TYPES_SQL}
"""


def _build_model_ctes(interactions: str) -> str:
    """Build the `seen`, `audiences`, `items` and `model` CTEs for the given interactions query."""
    return f"""
    WITH seen AS MATERIALIZED (SELECT DISTINCT content_type, user_id, item_id FROM ({interactions})),
    audiences AS (SELECT content_type, item_id, count(*) AS users FROM seen GROUP BY ALL),
    items AS ({ITEMS}),
    profiles AS (FROM audiences LEFT JOIN items USING (content_type, item_id)),
    pairs AS (
        SELECT content_type, a.item_id, b.item_id AS similar_item_id, count(*) AS shared_users
        FROM seen a JOIN seen b USING (content_type, user_id) WHERE a.item_id <> b.item_id GROUP BY ALL
    ),
    scored AS (
        SELECT p.*, 0.8 * shared_users / sqrt(a.users * b.users) + 0.2 * coalesce(
            len(list_intersect(a.genres, b.genres)) / nullif(len(list_distinct(a.genres || b.genres)), 0), 0
        ) AS score
        FROM pairs p
        JOIN profiles a ON a.content_type = p.content_type AND a.item_id = p.item_id
        JOIN profiles b ON b.content_type = p.content_type AND b.item_id = p.similar_item_id
    ),
    model AS MATERIALIZED (
        SELECT content_type, item_id, row_number() OVER (
                   PARTITION BY content_type, item_id ORDER BY round(score, 9) DESC, similar_item_id
               )::INT AS rank, similar_item_id, shared_users, score
        FROM scored QUALIFY rank <= 100
    )
    """


ITEM_SIMILARITY = _build_model_ctes(INTERACTIONS) + "SELECT * FROM model"

RECOMMENDER_RETRAIN = f"""
{_build_model_ctes(f"FROM ({INTERACTIONS}) UNION ALL BY NAME FROM ({INTERACTIONS_RECORD})")}
SELECT content_type, item_id, m.rank, similar_item_id, m.score, earlier.rank AS previous_rank
FROM ({ITEM_SIMILARITY}) earlier RIGHT JOIN model m USING (content_type, item_id, similar_item_id)
WHERE m.rank <= 10
"""

COLD_ITEM_NEIGHBORS = f"""
{_build_model_ctes(INTERACTIONS)},
candidates AS (
    SELECT content_type, a.item_id, b.item_id AS similar_item_id, coalesce(b.users, 0) AS neighbor_users,
           len(list_intersect(a.genres, b.genres)) / len(list_distinct(a.genres || b.genres)) AS genre_overlap
    FROM (FROM items ANTI JOIN pairs USING (content_type, item_id)) a
    JOIN (FROM items LEFT JOIN audiences USING (content_type, item_id)) b USING (content_type)
    WHERE a.item_id <> b.item_id AND list_has_any(a.genres, b.genres)
)
SELECT content_type, item_id, row_number() OVER (
           PARTITION BY content_type, item_id ORDER BY genre_overlap DESC, neighbor_users DESC, similar_item_id
       )::INT AS rank, similar_item_id, genre_overlap, neighbor_users
FROM candidates QUALIFY rank <= 10
"""

_IS_SERVABLE = f"content_type IN {CONTENT_TYPES_SQL} AND coalesce(num_results, 1) BETWEEN 1 AND 100"

SIMILAR_ITEMS_SERVING = f"""
{_build_model_ctes(INTERACTIONS)},
asked AS (
    SELECT request_id, content_type, item_id, coalesce(num_results, 10) AS n
    FROM api_requests WHERE route = 'similar' AND item_id <> '' AND {_IS_SERVABLE}
)
SELECT request_id, rank, similar_item_id, score, false AS fallback
FROM asked JOIN model USING (content_type, item_id) WHERE rank <= n
UNION ALL
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY users DESC, p.item_id)::INT AS rank,
       p.item_id, 0, true
FROM (FROM asked ANTI JOIN model USING (content_type, item_id)) a JOIN audiences p USING (content_type)
WHERE p.item_id <> a.item_id QUALIFY rank <= n
"""

# Recommendation CTEs for the users in `askers`. Must follow the CTEs from `_build_model_ctes`.
_USER_RECOMMENDATION_CTES = """
theirs AS MATERIALIZED (FROM seen SEMI JOIN askers USING (content_type, user_id)),
personal AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY content_type, user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank
    FROM (
        SELECT content_type, user_id, similar_item_id AS item_id, sum(model.score) AS score
        FROM theirs JOIN model USING (content_type, item_id)
        GROUP BY content_type, user_id, similar_item_id
    ) ANTI JOIN seen USING (content_type, user_id, item_id)
),
by_audience AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY content_type ORDER BY users DESC, item_id) AS place FROM audiences
),
within_reach AS MATERIALIZED (
    SELECT content_type, user_id, item_id, place
    FROM (
        SELECT content_type, user_id, unnest(range(1, count(item_id) + 101)) AS place
        FROM askers LEFT JOIN theirs USING (content_type, user_id) GROUP BY content_type, user_id
    ) JOIN by_audience USING (content_type, place)
),
popular AS MATERIALIZED (
    SELECT content_type, user_id, item_id, 0 AS score,
           row_number() OVER (PARTITION BY content_type, user_id ORDER BY place)::INT AS rank
    FROM within_reach ANTI JOIN seen USING (content_type, user_id, item_id)
),
lists AS MATERIALIZED (
    SELECT *, false AS fallback FROM personal
    UNION ALL SELECT *, true FROM popular ANTI JOIN personal USING (content_type, user_id)
)
"""

RECOMMEND_FOR_USERS = f"""
{_build_model_ctes(INTERACTIONS)},
asked AS (
    SELECT request_id, content_type, user_id, coalesce(num_results, 5) AS n
    FROM api_requests WHERE route = 'recommend' AND user_id <> '' AND {_IS_SERVABLE}
),
askers AS (SELECT DISTINCT content_type, user_id FROM asked),
{_USER_RECOMMENDATION_CTES}
SELECT request_id, rank, content_type, item_id, score, fallback
FROM asked JOIN lists USING (content_type, user_id) WHERE rank <= n
"""

RECOMMENDATIONS_PAGE = f"""
SELECT request_id, rank, r.content_type, r.item_id, score, c.imdb_id IS NOT NULL AS found,
       coalesce(c.title, 'Series ' || rank) AS title, release_year, genre, imdb_rating,
       if(r.content_type = 'movies' AND c.poster NOT IN ('', 'N/A'), c.poster, NULL) AS poster
FROM ({RECOMMEND_FOR_USERS}) r LEFT JOIN ({CATALOG}) c ON c.content_type = r.content_type AND c.imdb_id = r.item_id
WHERE found OR r.content_type = 'series'
"""

_HELD_OUT = f"""
SELECT content_type, user_id, first(i.item_id ORDER BY epoch_s DESC, i.item_id) AS item_id
FROM ({INTERACTIONS}) i GROUP BY content_type, user_id HAVING count(DISTINCT i.item_id) > 1
"""

RECOMMENDER_HOLDOUT_EVALUATION = f"""
{_build_model_ctes(f"FROM ({INTERACTIONS}) ANTI JOIN ({_HELD_OUT}) USING (content_type, user_id, item_id)")},
held_out AS ({_HELD_OUT}),
askers AS (SELECT content_type, user_id FROM held_out),
{_USER_RECOMMENDATION_CTES},
trials AS (
    SELECT content_type, 'similarity' AS method, rank
    FROM held_out LEFT JOIN lists USING (content_type, user_id, item_id)
    UNION ALL
    SELECT content_type, 'popular', rank FROM held_out LEFT JOIN popular USING (content_type, user_id, item_id)
)
SELECT content_type, method, count(*) AS test_users, count(*) FILTER (rank <= 10) AS hits,
       hits / test_users AS hit_rate, avg(if(rank <= 10, 1 / rank, 0)) AS mrr
FROM trials GROUP BY content_type, method
"""

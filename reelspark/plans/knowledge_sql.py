"""DuckDB reference SQL for `plans.knowledge`, using brute-force pairwise scoring for exact results."""

from reelspark.operators.knowledge.chunks import DOCUMENT_FIELDS
from reelspark.plans.inputs_sql import (
    CATALOG,
    QUESTIONS,
    WHITE_SPACE,
    catalog_sql,
    one_decimal_sql,
    strip_sql,
)
from reelspark.schemas import NUMERIC_FIELDS


def _terms_sql(expr: str) -> str:
    return rf"regexp_extract_all(lower({expr}), '[\pL\p{{Nd}}]+')"


def _documents_sql(catalog_query: str) -> str:
    def format_field(field: str) -> str:
        value = (
            one_decimal_sql(field)
            if field in NUMERIC_FIELDS
            else f"nullif(nullif({field}, ''), 'N/A')"
        )
        return f"'{field}: ' || {value}"

    return f"""
    SELECT content_type || '/' || imdb_id AS doc_id, content_type, imdb_id,
           concat_ws(chr(10), {", ".join(map(format_field, DOCUMENT_FIELDS))}) AS doc_text
    FROM ({catalog_query})
    """


def _chunks_sql(documents_query: str) -> str:
    return f"""
    SELECT doc_id, (start // 680)::INT AS chunk_no, start::INT AS first_token,
           len(words[start + 1 : start + 800])::INT AS n_tokens,
           array_to_string(words[start + 1 : start + 800], ' ') AS chunk_text, doc_id || '#' || chunk_no AS chunk_id
    FROM (
        SELECT *, unnest(range(0, len(words), 680)) AS start
        FROM (SELECT doc_id, regexp_extract_all(doc_text, '[^{WHITE_SPACE}]+') AS words FROM ({documents_query}))
    )
    WHERE start = 0 OR start + 120 < len(words)
    """


def _term_vectors_sql(source_query: str, key_col: str, text_col: str) -> str:
    return f"""
    SELECT {key_col}, bucket, n / sqrt(sum(n * n) OVER (PARTITION BY {key_col})) AS weight
    FROM (
        SELECT {key_col}, (('0x' || md5(term)[:8])::BIGINT % 1536)::INT AS bucket, count(*) AS n
        FROM (SELECT {key_col}, unnest({_terms_sql(text_col)}) AS term FROM ({source_query})) GROUP BY ALL
    )
    """


KB_DOCUMENTS = _documents_sql(CATALOG)
DOCUMENT_CHUNKS = f"SELECT * EXCLUDE (chunk_id) FROM ({_chunks_sql('SELECT doc_id, text AS doc_text FROM documents')})"
CATALOG_CHUNKS = f"SELECT chunk_id, doc_id, chunk_no, n_tokens, chunk_text FROM ({_chunks_sql(KB_DOCUMENTS)})"
KB_TERM_VECTORS = _term_vectors_sql(CATALOG_CHUNKS, "chunk_id", "chunk_text")


def _credits_sql(catalog_query: str) -> str:
    """Build SQL that selects the distinct `(field, kind, entity)` rows for each title."""
    return f"""
    SELECT DISTINCT content_type, imdb_id, field, if(field IN ('title', 'genre'), field, 'person') AS kind,
           array_to_string({_terms_sql("value")}, ' ') AS entity
    FROM (
        SELECT content_type, imdb_id, field, unnest(if(field = 'title', [text], string_split(text, ','))) AS value
        FROM (
            SELECT content_type, imdb_id, unnest(['title', 'director', 'actors', 'genre']) AS field,
                   unnest([title, director, actors, genre]) AS text
            FROM ({catalog_query})
        )
    )
    WHERE {strip_sql("value")} <> 'N/A' AND entity <> ''
    """


def _mentions_sql(
    catalog_query: str, source_query: str, key_col: str, text_col: str
) -> str:
    """Build SQL that selects each token span (`place` to `last_place`) matching a catalog entity."""
    return f"""
    WITH entities AS (SELECT DISTINCT kind, entity, string_split(entity, ' ') AS phrase FROM ({_credits_sql(catalog_query)})),
    texts AS MATERIALIZED (SELECT {key_col}, {_terms_sql(text_col)} AS words FROM ({source_query})),
    spans AS MATERIALIZED (
        SELECT {key_col}, place, place + size - 1 AS last_place
        FROM (SELECT {key_col}, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        JOIN (SELECT DISTINCT phrase[1] AS word, len(phrase) AS size FROM entities) USING (word)
    )
    SELECT {key_col}, kind, entity, place, last_place
    FROM (
        SELECT {key_col}, place, last_place, words[place : last_place] AS phrase, last_place - place + 1 AS size
        FROM spans JOIN texts USING ({key_col})
    ) JOIN (SELECT *, len(phrase) AS size FROM entities) USING (phrase, size)
    """


def _links_sql(catalog_query: str) -> str:
    mentions_query = _mentions_sql(
        catalog_query,
        _chunks_sql(_documents_sql(catalog_query)),
        "chunk_id",
        "chunk_text",
    )
    return f"SELECT chunk_id, kind, entity, count(*)::INT AS mentions FROM ({mentions_query}) GROUP BY ALL"


def _linked_chunks_sql(catalog_query: str) -> str:
    return f"""
    SELECT chunk_id, doc_id, chunk_text, list_sort(list(kind || ':' || entity)) AS links
    FROM ({_chunks_sql(_documents_sql(catalog_query))}) LEFT JOIN ({_links_sql(catalog_query)}) USING (chunk_id) GROUP BY ALL
    """


KB_ENTITY_LINKS = _links_sql(CATALOG)

KNOWLEDGE_BASE_SYNC = f"""
SELECT chunk_id, doc_id,
       CASE WHEN o.chunk_text IS NULL THEN 'added' WHEN n.chunk_text IS NULL THEN 'removed'
            WHEN n.chunk_text <> o.chunk_text THEN 'changed' WHEN n.links IS DISTINCT FROM o.links THEN 'relinked'
       END AS sync_action,
       n.chunk_text
FROM ({_linked_chunks_sql(CATALOG)}) n
FULL JOIN ({_linked_chunks_sql(catalog_sql("NOT is_newest"))}) o USING (chunk_id, doc_id)
WHERE sync_action IS NOT NULL
"""

NAMED_ENTITIES = f"""
WITH mentions AS MATERIALIZED ({_mentions_sql(CATALOG, QUESTIONS, "request_id", "message")})
SELECT DISTINCT request_id, kind, entity FROM mentions m
WHERE NOT EXISTS (
    FROM mentions o WHERE o.request_id = m.request_id AND o.place <= m.place AND o.last_place >= m.last_place
                      AND o.last_place - o.place > m.last_place - m.place
)
"""

CHAT_PEOPLE_TITLES = f"""
WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS asked FROM ({NAMED_ENTITIES}) WHERE kind = 'person'
)
SELECT request_id, content_type, imdb_id, title,
       coalesce(list(entity ORDER BY entity) FILTER (field = 'director'), []) AS directed_by,
       coalesce(list(entity ORDER BY entity) FILTER (field = 'actors'), []) AS starring,
       asked > 1 AND count(DISTINCT entity) = asked AS joint
FROM people JOIN ({_credits_sql(CATALOG)}) USING (kind, entity) JOIN ({CATALOG}) USING (content_type, imdb_id)
GROUP BY request_id, content_type, imdb_id, title, asked
"""

CHAT_TITLE_SUGGESTIONS = f"""
WITH named AS MATERIALIZED ({NAMED_ENTITIES}),
credits AS MATERIALIZED (SELECT DISTINCT * EXCLUDE (field) FROM ({_credits_sql(CATALOG)})),
traits AS (FROM credits WHERE kind <> 'title'),
seeds AS (SELECT request_id, content_type, imdb_id FROM named JOIN credits USING (kind, entity) WHERE kind = 'title'),
wishes AS (
    SELECT *, true AS by_name FROM named
    UNION SELECT request_id, kind, entity, false FROM seeds JOIN traits USING (content_type, imdb_id)
), counted AS (
    SELECT request_id, content_type, imdb_id, count(*) FILTER (by_name)::INT AS named_traits,
           count(*) FILTER (NOT by_name)::INT AS shared_traits
    FROM wishes JOIN traits USING (kind, entity) GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY named_traits DESC, shared_traits DESC, imdb_rating DESC NULLS LAST, content_type, imdb_id
       )::INT AS rank,
       content_type, imdb_id, title, imdb_rating, named_traits, shared_traits
FROM counted ANTI JOIN seeds USING (request_id, content_type, imdb_id) JOIN ({CATALOG}) USING (content_type, imdb_id)
QUALIFY rank <= 10
"""

KB_RETRIEVE_CHUNKS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, chunk_id)::INT AS rank,
       chunk_id, score
FROM (
    SELECT request_id, chunk_id, sum(q.weight * c.weight) AS score
    FROM ({_term_vectors_sql(QUESTIONS, "request_id", "message")}) q JOIN ({KB_TERM_VECTORS}) c USING (bucket) GROUP BY ALL
)
QUALIFY rank <= 5
"""

KB_EXPAND_BY_ENTITY = f"""
WITH hits AS MATERIALIZED ({KB_RETRIEVE_CHUNKS}),
people AS MATERIALIZED (SELECT chunk_id, entity FROM ({KB_ENTITY_LINKS}) WHERE kind = 'person'),
candidates AS (
    SELECT request_id, chunk_id, count(*)::INT AS shared_people
    FROM (SELECT DISTINCT request_id, entity FROM hits JOIN people USING (chunk_id)) JOIN people USING (entity)
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY shared_people DESC, chunk_id)::INT AS rank,
       chunk_id, shared_people
FROM candidates ANTI JOIN (SELECT request_id, chunk_id FROM hits) USING (request_id, chunk_id) QUALIFY rank <= 5
"""

CHAT_CONTEXT = f"""
WITH sources AS (
    SELECT request_id, chunk_id, rank FROM ({KB_RETRIEVE_CHUNKS})
    UNION ALL SELECT request_id, chunk_id, 5 + rank FROM ({KB_EXPAND_BY_ENTITY})
), contexts AS (
    SELECT request_id, list(chunk_id ORDER BY rank) AS ids,
           string_agg(chunk_text, chr(10) || chr(10) ORDER BY rank) AS text
    FROM sources JOIN ({CATALOG_CHUNKS}) USING (chunk_id) GROUP BY request_id
)
SELECT request_id, CASE WHEN message IS NULL THEN 'invalid' WHEN ids IS NULL THEN 'no_context' ELSE 'ok' END AS status,
       if(message IS NULL, NULL, coalesce(ids, [])) AS source_ids,
       if(message IS NULL, NULL, coalesce(text, '')) AS context
FROM api_requests LEFT JOIN ({QUESTIONS}) USING (request_id) LEFT JOIN contexts USING (request_id)
WHERE route = 'chat'
"""

CHAT_REPLY_ASSEMBLY = f"""
WITH pieces AS (
    SELECT DISTINCT request_id, fragment_no, if(chunk_bytes IS NULL, chunk_text, try(decode(chunk_bytes))) AS piece
    FROM reply_fragments WHERE chunk_bytes IS NOT NULL OR chunk_text IS NOT NULL
)
SELECT request_id,
       CASE WHEN count(fragment_no) = 0 THEN 'empty' WHEN count(piece) < count(*) THEN 'bad_utf8' ELSE 'ok' END
           AS status,
       count(fragment_no)::INT AS piece_count,
       if(status = 'ok', string_agg(piece, '' ORDER BY fragment_no), NULL) AS reply
FROM ({QUESTIONS}) LEFT JOIN pieces USING (request_id) GROUP BY request_id
"""

VECTOR_SEARCH = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 9) DESC, neighbor_id)::INT AS rank,
       neighbor_id, score
FROM (
    SELECT a.vec_id, b.vec_id AS neighbor_id, list_cosine_similarity(a.v, b.v) AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
)
QUALIFY rank <= 5
"""

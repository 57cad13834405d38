"""Batch title search in three tiers: exact, prefix and substring matches.

Queries and titles are trimmed and lowercased before comparison, and wildcards are not supported. Each distinct query is
evaluated once and reused across requests. All matching uses equi-joins, avoiding a cross join of queries and titles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    get,
    left,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from reelspark.functions.binding import evaluate_once
from reelspark.functions.content import (
    SEARCH_EVENTS,
    TITLE_TYPES,
    lookup_content_type,
    lookup_name,
    resolve_search_content_type,
)
from reelspark.functions.text import normalized
from reelspark.operators.catalog import CATALOG_KEY
from reelspark.operators.requests import is_valid
from reelspark.operators.scale.joins import (
    lookup_join,
    lookup_join_with_flag,
    bloom_might_contain,
)
from reelspark.operators.scale.ranking import first_per_key, top_n_distinct
from reelspark.session import get_shuffle_partitions
from reelspark.sources.scratch import materialize

QUERY_KEY = ["query", "content_type"]
TIERS = ("exact", "prefix", "contains")
# Default result limits for the prefix and contains tiers.
PREFIX_LIMIT = 5
CONTAINS_LIMIT = 10


def get_search_queries(requests: DataFrame) -> DataFrame:
    """Return the valid search requests as `(request_id, content_type, query)`."""
    return requests.filter(is_valid("search")).select(
        "request_id",
        resolve_search_content_type(col("content_type")).alias("content_type"),
        normalized("title").alias("query"),
    )


def _anchor_length(length: Column) -> Column:
    """Return the largest power of two that does not exceed `length`."""
    return call_function("shiftleft", lit(1), F.length(F.bin(length)) - 1)


def _find_occurrences(
    queries: DataFrame, catalog: DataFrame, *, anywhere: bool
) -> DataFrame:
    """Return `(query, content_type, imdb_id, tier_no)` for each prefix match, or each substring match if `anywhere`.

    A query's anchor is its longest prefix whose length is a power of two. Titles are exploded into n-grams of only
    those lengths. An n-gram that matches an anchor is extended to the lengths of that anchor's queries and joined on
    the full query text. Both joins are many-to-one, so the work per title does not grow with the number of queries.
    A Bloom filter on the anchors drops most n-grams before they are shuffled.
    """
    distinct_queries = materialize(queries.select(*QUERY_KEY).distinct(), "queries")
    distinct_queries = distinct_queries.withColumn(
        "size", _anchor_length(F.length("query"))
    )
    anchors = distinct_queries.groupBy(
        left("query", "size").alias("anchor"), "content_type"
    )
    anchors = anchors.agg(collect_set(F.length("query")).alias("lengths"))

    might_match = bloom_might_contain(
        xxhash64("anchor"),
        distinct_queries.select(xxhash64(left("query", "size"))),
        distinct_queries.count(),
    )
    titles = catalog.select(*CATALOG_KEY, "title").repartition(
        get_shuffle_partitions(catalog.sparkSession), "imdb_id"
    )
    last_start = F.length("text") - col("size") + 1
    ngrams = (
        titles.select(*CATALOG_KEY, evaluate_once(normalized("title")).alias("text"))
        .withColumn("size", explode(distinct_queries.agg(collect_set("size")).scalar()))
        .filter(last_start >= 1)
        .withColumn(
            "start", explode(sequence(lit(1), last_start)) if anywhere else lit(1)
        )
        .withColumn("anchor", substring("text", "start", "size"))
        .filter(might_match)
        .select(
            *CATALOG_KEY,
            when(col("start") == 1, F.length("text")).alias("whole_length"),
            "anchor",
            substring("text", "start", 2 * col("size") - 1).alias("reach"),
        )
    )
    tier_no = expr(
        "CASE WHEN whole_length = length THEN 0 WHEN whole_length IS NOT NULL THEN 1 ELSE 2 END"
    )
    candidates = (
        lookup_join(ngrams, anchors, ["anchor", "content_type"])
        .withColumn("length", explode(coalesce("lengths", array())))
        .select(
            left("reach", "length").alias("query"),
            *CATALOG_KEY,
            "length",
            tier_no.alias("tier_no"),
        )
        .filter(F.length("query") == col("length"))
    )
    return lookup_join(
        candidates, distinct_queries.select(*QUERY_KEY), QUERY_KEY, "left_semi"
    ).drop("length")


def _list_matches(
    queries: DataFrame, catalog: DataFrame, limit: int, *, anywhere: bool
) -> DataFrame:
    occurrences = _find_occurrences(queries, catalog, anywhere=anywhere).drop("tier_no")
    matches = top_n_distinct(occurrences, QUERY_KEY, ["imdb_id"], limit)
    enriched = lookup_join(matches, catalog.select(*CATALOG_KEY, "title"), CATALOG_KEY)
    return lookup_join(queries, enriched, QUERY_KEY, "inner").select(
        "request_id", "rank", "imdb_id", "title"
    )


def search_exact(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each query that exactly matches a title, return the match with the smallest id and the number of `matches`."""
    titles = catalog.groupBy(normalized("title").alias("query"), "content_type").agg(
        F.min(struct("imdb_id", "title")).alias("first"), count("*").alias("matches")
    )
    return lookup_join(queries, titles, QUERY_KEY, "inner").select(
        "request_id", "first.*", "matches"
    )


def search_prefix(
    queries: DataFrame, catalog: DataFrame, limit: int = PREFIX_LIMIT
) -> DataFrame:
    """Return the first `limit` titles that start with each query, ranked by ascending id."""
    return _list_matches(queries, catalog, limit, anywhere=False)


def search_contains(
    queries: DataFrame, catalog: DataFrame, limit: int = CONTAINS_LIMIT
) -> DataFrame:
    """Return the first `limit` titles that contain each query, ranked by ascending id."""
    return _list_matches(queries, catalog, limit, anywhere=True)


def _find_best_titles(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each distinct query with a match, return its best tier and the title with the smallest id in that tier."""
    best_matches = first_per_key(
        _find_occurrences(queries, catalog, anywhere=True),
        QUERY_KEY,
        ["tier_no", "imdb_id"],
    )
    enriched = lookup_join(
        best_matches, catalog.select(*CATALOG_KEY, "title", "release_year"), CATALOG_KEY
    )
    return enriched.withColumn("tier", get(lit(list(TIERS)), "tier_no"))


def search_tiered(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the best title and its match tier for each query. Unmatched queries get the tier `none`."""
    results = lookup_join(queries, _find_best_titles(queries, catalog), QUERY_KEY)
    return results.select(
        "request_id", coalesce("tier", lit("none")).alias("tier"), "imdb_id", "title"
    )


def _get_external_results(external: DataFrame) -> DataFrame:
    """Deduplicate the external service's successful responses to one `(query, title_type, external)` row per title and type."""
    result_cols = ["imdb_id", "title", "release_year"]
    responses = external.filter(col("response") == "True").withColumn(
        "query", normalized("title")
    )
    deduplicated = first_per_key(
        responses,
        ["query", "title_type"],
        [asc_nulls_last(name) for name in result_cols],
    )
    return deduplicated.select(
        "query", "title_type", struct(*result_cols).alias("external")
    )


def search_with_fallback(
    requests: DataFrame, external: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Resolve each search request from the external catalog, falling back to the internal one, and report the `source`."""
    search_requests = requests.filter(col("route") == "search").select(
        "request_id",
        col("content_type").alias("title_type"),
        resolve_search_content_type(col("content_type")).alias("content_type"),
        when(is_valid("search"), normalized("title")).alias("query"),
    )
    catalog_matches = _find_best_titles(get_search_queries(requests), catalog)
    catalog_matches = catalog_matches.select(
        *QUERY_KEY, struct("imdb_id", "title", "release_year").alias("own")
    )
    results = lookup_join(
        lookup_join(
            search_requests, _get_external_results(external), ["query", "title_type"]
        ),
        catalog_matches,
        QUERY_KEY,
    )
    source = (
        when(col("query").isNull(), "invalid")
        .when(col("external").isNotNull(), "external")
        .when(col("own").isNotNull(), "catalog")
        .otherwise("not_found")
    )
    results = results.select(
        "request_id",
        source.alias("source"),
        coalesce("external", "own").alias("answer"),
    )
    return results.select("request_id", "source", "answer.*")


def find_search_misses(
    events: DataFrame, external: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the search terms that no internal catalog title contains, flagging those found in the external catalog."""
    searches = events.filter(col("event_type").isin(*SEARCH_EVENTS.values())).select(
        lookup_content_type(col("event_type"), SEARCH_EVENTS).alias("content_type"),
        "user_id",
        evaluate_once(normalized("search_text")).alias("query"),
    )
    query_counts = searches.filter("query != ''").groupBy(*QUERY_KEY)
    query_counts = query_counts.agg(
        count("*").alias("searches"), count_distinct("user_id").alias("uniq_users")
    )
    query_counts = materialize(query_counts, "search-demand")

    matched = (
        _find_occurrences(query_counts, catalog, anywhere=True)
        .select(*QUERY_KEY)
        .distinct()
    )
    unmatched = query_counts.join(matched, QUERY_KEY, "left_anti")
    unmatched = unmatched.withColumn(
        "title_type", lookup_name(col("content_type"), TITLE_TYPES)
    )
    return lookup_join_with_flag(
        unmatched,
        _get_external_results(external),
        ["query", "title_type"],
        "in_external",
    ).select(
        "content_type",
        col("query").alias("search_text"),
        "searches",
        "uniq_users",
        "in_external",
    )

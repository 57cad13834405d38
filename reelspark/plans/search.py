"""Title lookup and search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelspark.functions.content import SEARCH_EVENTS
from reelspark.operators import lookups, search
from reelspark.plans.inputs import Inputs

_DETAILS = [
    "request_id",
    "found",
    "imdb_id",
    "title",
    "release_year",
    "genre",
    "director",
]


def _load_queries_and_catalog(
    spark: SparkSession, archive_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, archive_dir)
    return search.get_search_queries(inputs.requests("search")), inputs.catalog()


def lookup_by_id(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Look up the catalog record for each request by ID, keeping unmatched requests."""
    inputs = Inputs(spark, archive_dir)
    lookup_df = lookups.lookup_by_id(inputs.requests("lookup_id"), inputs.catalog())
    return lookup_df.select(
        *_DETAILS, "actors", "plot", "poster", "imdb_rating", "total_seasons"
    )


def lookup_by_title(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Look up the catalog record for each request by title, ignoring case."""
    inputs = Inputs(spark, archive_dir)
    return lookups.lookup_by_title(
        inputs.requests("lookup_title"), inputs.catalog()
    ).select(*_DETAILS, "imdb_rating")


def resolve_title_id(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Resolve each requested title to an ID by exact match and count the matching candidates."""
    inputs = Inputs(spark, archive_dir)
    resolved_df = lookups.resolve_titles(
        inputs.requests("lookup_title"), inputs.catalog()
    )
    return resolved_df.select(
        "request_id", col("resolved_id").alias("imdb_id"), "candidates"
    )


def search_exact(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the title that exactly matches each query."""
    return search.search_exact(*_load_queries_and_catalog(spark, archive_dir))


def search_prefix(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return up to five titles that start with each query."""
    return search.search_prefix(*_load_queries_and_catalog(spark, archive_dir))


def search_contains(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return up to ten titles that contain each query."""
    return search.search_contains(*_load_queries_and_catalog(spark, archive_dir))


def search_tiered(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the best title per query, preferring exact, then prefix, then substring matches."""
    return search.search_tiered(*_load_queries_and_catalog(spark, archive_dir))


def title_search(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return a result for each search, trying the external catalog and falling back to the internal one."""
    inputs = Inputs(spark, archive_dir)
    return search.search_with_fallback(
        inputs.requests("search"), inputs.table("external_catalog"), inputs.catalog()
    )


def search_miss_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report user searches that have no match in the internal catalog."""
    inputs = Inputs(spark, archive_dir)
    searches_df = inputs.events(SEARCH_EVENTS.values())
    return search.find_search_misses(
        searches_df, inputs.table("external_catalog"), inputs.catalog()
    )

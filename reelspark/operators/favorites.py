"""Import, list and count users' favorite movies and series.

Users are identified by unnormalized email, so emails that differ in case or whitespace are different users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from reelspark.functions.content import MOVIES, SERIES, is_content_type
from reelspark.functions.text import (
    UNKNOWN,
    null_if_missing,
    is_filled,
    or_else,
    or_empty,
)
from reelspark.operators.catalog import CATALOG_KEY
from reelspark.operators.requests import is_valid
from reelspark.operators.scale.joins import lookup_join, lookup_join_with_flag
from reelspark.operators.scale.ordered import with_row_number
from reelspark.operators.scale.ranking import latest_per_key

OWNER_KEY = ["email", "content_type"]
FAVORITE_KEY = [*OWNER_KEY, "imdb_id"]


def has_complete_key() -> Column:
    """Check whether a favorites record has a valid content type and a non-empty email and id."""
    return (
        is_content_type(col("content_type")) & is_filled("email") & is_filled("imdb_id")
    )


def import_favorites(raw: DataFrame) -> DataFrame:
    """Drop records with incomplete keys and keep the last record per key. Ids are not checked against the catalog."""
    latest = latest_per_key(raw.filter(has_complete_key()), FAVORITE_KEY, "line_no")
    return latest.select(
        "content_type", "email", "imdb_id", or_empty("title").alias("title")
    )


def _display_title() -> Column:
    return or_else("title", lit(UNKNOWN)).alias("title")


def get_requesting_owners(requests: DataFrame) -> DataFrame:
    """Return the distinct `(email, content_type)` pairs with a valid favorites request."""
    return (
        requests.filter(is_valid("favorites"))
        .select(col("user_id").alias("email"), "content_type")
        .distinct()
    )


def _aggregate_favorite_lists(entries: DataFrame, group_keys: list[str]) -> DataFrame:
    entry = when(col("imdb_id").isNotNull(), struct("imdb_id", _display_title()))
    aggregated = entries.groupBy(*group_keys).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return aggregated.select(
        *group_keys,
        size("entries").cast("long").alias("favorite_count"),
        col("entries.imdb_id").alias("imdb_ids"),
        col("entries.title").alias("titles"),
    )


def _filter_by_owners(favorites: DataFrame, owners: DataFrame) -> DataFrame:
    return lookup_join(favorites, owners, OWNER_KEY, "left_semi")


def list_favorites(favorites: DataFrame, owners: DataFrame) -> DataFrame:
    """Return one row per owner with their favorite count and arrays of ids and titles, sorted by id.

    Each list is collected into a single row. Use `paginate_favorites` when lists are too large for that.
    """
    entries = _filter_by_owners(favorites, owners).unionByName(
        owners, allowMissingColumns=True
    )
    return _aggregate_favorite_lists(entries, ["content_type", "email"])


def paginate_favorites(
    favorites: DataFrame, owners: DataFrame, page_size: int = 50
) -> DataFrame:
    """Return the same lists as `list_favorites`, split into pages numbered from 1 to keep row size bounded."""
    numbered = with_row_number(
        _filter_by_owners(favorites, owners), OWNER_KEY, ["imdb_id"], "position"
    )
    paged = numbered.withColumn("page", ceil(col("position") / page_size))
    entries = paged.unionByName(
        owners.withColumn("page", lit(1)), allowMissingColumns=True
    )
    return _aggregate_favorite_lists(entries, ["content_type", "email", "page"])


def with_posters(favorites: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich favorites with catalog posters. Unmatched favorites are kept with a null poster."""
    enriched = lookup_join_with_flag(
        favorites, catalog.select(*CATALOG_KEY, "poster"), CATALOG_KEY, "in_catalog"
    )
    poster = null_if_missing(col("poster")).alias("poster")
    return enriched.select(
        "content_type", "email", "imdb_id", _display_title(), "in_catalog", poster
    )


def get_logged_in_users(requests: DataFrame) -> DataFrame:
    """Return the distinct `email` values with a successful login."""
    logins = requests.filter(
        (col("route") == "login") & col("auth_ok") & is_filled("user_id")
    )
    return logins.select(col("user_id").alias("email")).distinct()


def count_favorites(favorites: DataFrame, users: DataFrame) -> DataFrame:
    """Count each user's favorite movies and series, defaulting to 0."""
    counts = favorites.groupBy("email").agg(
        count_if(col("content_type") == MOVIES).alias("movie_count"),
        count_if(col("content_type") == SERIES).alias("series_count"),
    )
    return users.join(counts, "email", "left").fillna(0)


def reconcile_with_likes(favorites: DataFrame, likes: DataFrame) -> DataFrame:
    """Count the users per title who have both a like event and a favorite, only a like, or only a favorite.

    The two sources drift apart because removing a favorite emits no event, and because events can be lost.
    """
    valid_likes = likes.filter(
        is_filled("user_id") & is_filled("imdb_id")
    ).withColumnRenamed("user_id", "email")
    combined = valid_likes.select(*FAVORITE_KEY, lit(True).alias("is_like"))
    combined = combined.union(favorites.select(*FAVORITE_KEY, lit(False)))
    user_flags = combined.groupBy(*FAVORITE_KEY).agg(
        bool_or("is_like").alias("liked"), bool_or(~col("is_like")).alias("held")
    )
    return user_flags.groupBy("content_type", "imdb_id").agg(
        count_if(col("liked") & col("held")).alias("both_users"),
        count_if(~col("held")).alias("like_only_users"),
        count_if(~col("liked")).alias("favorite_only_users"),
    )

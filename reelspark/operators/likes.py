"""Process like requests and the like events they emit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reelspark.functions.content import LIKE_EVENTS, lookup_content_type, lookup_name
from reelspark.operators.catalog import CATALOG_KEY
from reelspark.operators.favorite_changes import mark_new
from reelspark.operators.favorites import FAVORITE_KEY
from reelspark.operators.requests import is_valid
from reelspark.operators.scale.joins import lookup_join, lookup_join_with_flag

LIKED = "liked"


def check_likes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate each like request and add its `outcome`: `invalid`, `not_found`, `no_title` or `liked`.

    The catalog `title` and the `event_type` are null unless the outcome is `liked`.
    """
    like_requests = requests.filter(col("route") == "like").select(
        "request_id",
        "received_at",
        "content_type",
        col("user_id").alias("email"),
        col("item_id").alias("imdb_id"),
        is_valid("like").alias("valid"),
    )
    outcome = (
        when(~col("valid"), "invalid")
        .when(col("title").isNull(), "not_found")
        .when(col("title") == "", "no_title")
        .otherwise(LIKED)
    )
    checked_likes = lookup_join(
        like_requests, catalog.select(*CATALOG_KEY, "title"), CATALOG_KEY
    ).withColumn("outcome", outcome)
    is_liked = col("outcome") == LIKED
    return checked_likes.drop("valid").withColumns(
        {
            "title": when(is_liked, col("title")),
            "event_type": when(is_liked, lookup_name(col("content_type"), LIKE_EVENTS)),
        }
    )


def likes_to_favorites(checked_likes: DataFrame) -> DataFrame:
    """Return the distinct favorites to store for successful like requests."""
    return (
        checked_likes.filter(col("outcome") == LIKED)
        .select(*FAVORITE_KEY, "title")
        .distinct()
    )


def get_like_outcomes(checked_likes: DataFrame, favorites: DataFrame) -> DataFrame:
    """Return the response to each like request. `is_new` marks the request that first stored a favorite."""
    is_new = when(col("outcome") == LIKED, col("is_new")).alias("is_new")
    return mark_new(checked_likes, favorites, "request_id").select(
        "request_id", "outcome", "title", "event_type", is_new
    )


def like_events(events: DataFrame) -> DataFrame:
    """Filter parsed events to likes and add their `content_type`. Event types must match exactly."""
    likes = events.filter(col("event_type").isin(*LIKE_EVENTS.values()))
    return likes.withColumn(
        "content_type", lookup_content_type(col("event_type"), LIKE_EVENTS)
    )


def with_catalog_details(likes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich like events with catalog details, keeping likes that have no catalog match."""
    details = catalog.select(
        *CATALOG_KEY, col("title").alias("catalog_title"), "genre", "imdb_rating"
    )
    return lookup_join_with_flag(
        likes.withColumnRenamed("title", "liked_title"),
        details,
        CATALOG_KEY,
        "in_catalog",
    )

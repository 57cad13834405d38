"""The recommender's two datasets: items with their genres, and implicit feedback interactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode_outer,
    lit,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from reelspark.functions.content import is_content_type
from reelspark.functions.numbers import whole_number
from reelspark.functions.text import comma_list, is_filled, or_empty
from reelspark.operators.requests import is_valid
from reelspark.sources.scratch import materialize

USER_KEY = ["user_id", "content_type"]
ITEM_KEY = ["item_id", "content_type"]
USER_ITEM_KEY = ["user_id", "item_id", "content_type"]

DEFAULT_EVENT_TYPE = "VIEW"


def validate_interactions(lines: DataFrame) -> DataFrame:
    """Add `failed_field`: the first field that fails schema validation, or null.

    The schema requires a known content type, user and item ids, and an integer timestamp.
    """
    failed_field = (
        when(~is_content_type(col("content_type")), "content_type")
        .when(~is_filled("user_id"), "user_id")
        .when(~is_filled("item_id"), "item_id")
        .when(whole_number(col("epoch_s")).isNull(), "epoch_s")
    )
    return lines.withColumn("failed_field", failed_field)


def filter_valid_interactions(lines: DataFrame) -> DataFrame:
    """Return valid interactions, including duplicates. Ids are left unchanged and not checked against the catalog."""
    valid_lines = validate_interactions(lines).filter("failed_field IS NULL")
    return valid_lines.select(
        "content_type",
        "user_id",
        "item_id",
        col("epoch_s").try_cast("long").alias("epoch_s"),
    )


def rejected_interactions(lines: DataFrame) -> DataFrame:
    return validate_interactions(lines).filter("failed_field IS NOT NULL")


def requests_to_interactions(requests: DataFrame) -> DataFrame:
    """Convert valid `create_event` requests to interactions. Ids can collide within a second, but all rows are kept."""
    epoch_s = unix_seconds("received_at")
    return requests.filter(is_valid("create_event")).select(
        "request_id",
        "content_type",
        "user_id",
        "item_id",
        coalesce("event_type", lit(DEFAULT_EVENT_TYPE)).alias("event_type"),
        epoch_s.alias("epoch_s"),
        concat_ws("_", "user_id", "item_id", epoch_s).alias("event_id"),
        concat_ws("_", lit("session"), "user_id", epoch_s).alias("session_id"),
    )


def build_item_features(exports: DataFrame) -> DataFrame:
    """Return one row per item, merging duplicate ids by taking the maximum title and the union of their genres."""
    item_genres = exports.select(
        *ITEM_KEY,
        or_empty("title").alias("title"),
        explode_outer(comma_list("genre")).alias("genre")
    )
    grouped = item_genres.filter(is_filled("item_id")).groupBy(
        "content_type", "item_id"
    )
    return grouped.agg(
        F.max("title").alias("title"), sort_array(collect_set("genre")).alias("genres")
    )


def diff_items(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two imports, returning every item with its `refresh_action` and its title and genres from `after`."""
    old_items = before.select(*ITEM_KEY, struct("title", "genres").alias("old"))
    action = (
        when(col("old").isNull(), "added")
        .when(col("genres").isNull(), "removed")
        .when(col("old") != struct("title", "genres"), "changed")
        .otherwise("unchanged")
    )
    joined = after.join(old_items, ITEM_KEY, "full")
    return joined.select(
        "content_type", "item_id", action.alias("refresh_action"), "title", "genres"
    )


def histories(interactions: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs. The models ignore interaction frequency and timing."""
    return interactions.select(*USER_ITEM_KEY).distinct()


def materialize_histories(interactions: DataFrame) -> DataFrame:
    """Materialize `histories` to scratch storage, since the training operators read them several times."""
    return materialize(histories(interactions), "histories")


def count_users_per_item(user_items: DataFrame) -> DataFrame:
    """Count the `users` per item in the interaction histories."""
    return user_items.groupBy(*ITEM_KEY).agg(count("*").alias("users"))

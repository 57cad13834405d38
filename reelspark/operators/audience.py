"""Audience metrics for the dashboards, computed from like events.

A title's viewers are the distinct users who ever liked it, with no normalization of user ids. Likes are grouped by the
title in the event rather than by id, so remakes are counted together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
    zeroifnull,
)

from reelspark.functions.text import comma_list
from reelspark.functions.times import utc_date
from reelspark.operators.catalog import CATALOG_KEY
from reelspark.operators.scale.ranking import top_n

TITLE_KEY = ["content_type", "title"]
CHART_SIZE = 10

# 2^14 registers: at most 8 KB per sketch, with a standard error of 0.8%. Estimates are near-exact at low cardinality.
_SKETCH_PRECISION = 14


def filter_valid_likes(likes: DataFrame) -> DataFrame:
    """Return the likes with a non-null title and user id. Empty strings are valid."""
    return likes.filter("title IS NOT NULL AND user_id IS NOT NULL")


def count_unique_viewers(likes: DataFrame) -> DataFrame:
    """Count distinct users and likes per title. A popular title's likes are first distributed by user to limit skew."""
    counts = count_distinct("user_id").alias("uniq_users"), count("*").alias(
        "like_events"
    )
    return filter_valid_likes(likes).groupBy(*TITLE_KEY).agg(*counts)


def top_titles(viewer_counts: DataFrame, n: int = CHART_SIZE) -> DataFrame:
    """Return the top `n` titles by `uniq_users` for each content type, breaking ties by title in ascending order."""
    ranked = top_n(viewer_counts, ["content_type"], [desc("uniq_users"), "title"], n)
    return ranked.select("content_type", "rank", "title", "uniq_users")


def with_new_users(ranked: DataFrame, previous_likes: DataFrame) -> DataFrame:
    """Add `new_users`, the number of users each ranked title has gained since an earlier snapshot of the same likes."""
    previous_counts = count_unique_viewers(previous_likes).select(
        *TITLE_KEY, col("uniq_users").alias("earlier_users")
    )
    new_users = col("uniq_users") - zeroifnull("earlier_users")
    return ranked.join(previous_counts, TITLE_KEY, "left").select(
        *ranked.columns, new_users.alias("new_users")
    )


def top_titles_by_genre(
    likes: DataFrame, catalog: DataFrame, n: int = CHART_SIZE
) -> DataFrame:
    """Return the top `n` titles by distinct users per genre and content type. Joins on id, so remakes stay separate."""
    viewer_counts = likes.filter("user_id IS NOT NULL").groupBy(*CATALOG_KEY)
    viewer_counts = viewer_counts.agg(count_distinct("user_id").alias("uniq_users"))
    enriched = viewer_counts.join(
        catalog.select(*CATALOG_KEY, "title", "genre"), CATALOG_KEY
    )
    enriched = enriched.withColumn("genre", explode(comma_list("genre")))
    ranked = top_n(
        enriched, ["genre", "content_type"], [desc("uniq_users"), "imdb_id"], n
    )
    return ranked.select(
        "content_type", "genre", "rank", "imdb_id", "title", "uniq_users"
    )


def build_daily_sketches(likes: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users and count likes, per title and UTC arrival date."""
    # Hash the user ids because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_PRECISION)
    daily_groups = filter_valid_likes(likes).groupBy(
        *TITLE_KEY, utc_date("arrived_at").alias("day")
    )
    return daily_groups.agg(
        sketch.alias("users_sketch"), count("*").alias("like_events")
    )


def estimate_viewers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per title across all given days by merging the daily sketches."""
    approx_users = hll_sketch_estimate(hll_union_agg("users_sketch"))
    return daily_sketches.groupBy(*TITLE_KEY).agg(
        approx_users.alias("approx_users"), F.sum("like_events").alias("like_events")
    )

"""Batch catalog lookups. Each request produces exactly one row, whether or not it matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from reelspark.operators.scale.joins import lookup_join, lookup_join_with_flag
from reelspark.operators.scale.ranking import first_per_key


def lookup_by_id(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `request_id`, `found` and the catalog row whose `imdb_id` exactly matches the request's `item_id`."""
    keyed_requests = requests.select(
        "request_id", "content_type", col("item_id").alias("asked")
    )
    keyed_catalog = catalog.withColumn("asked", col("imdb_id"))
    return lookup_join_with_flag(
        keyed_requests, keyed_catalog, ["asked", "content_type"], "found"
    ).drop("asked")


def lookup_by_title(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `request_id`, `found` and the catalog row with the smallest id among case-insensitive title matches."""
    join_keys = ["asked", "content_type"]
    keyed_requests = requests.select(
        "request_id", "content_type", lower("title").alias("asked")
    )
    keyed_catalog = first_per_key(
        catalog.filter("title != ''").withColumn("asked", lower("title")),
        join_keys,
        ["imdb_id"],
    )
    return lookup_join_with_flag(
        keyed_requests, keyed_catalog, join_keys, "found"
    ).drop("asked")


def resolve_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `candidates`, the number of exact title matches in the catalog, and `resolved_id`, their smallest id."""
    join_keys = ["title", "content_type"]
    ids_by_title = catalog.filter("title != ''").groupBy(*join_keys)
    ids_by_title = ids_by_title.agg(
        F.min("imdb_id").alias("resolved_id"), count("*").alias("candidates")
    )
    return lookup_join(df, ids_by_title, join_keys).fillna({"candidates": 0})

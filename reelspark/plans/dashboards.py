"""Queries for the dashboards and activity reports."""

from pyspark.sql import DataFrame, SparkSession

from reelspark.functions.content import CONTENT_TYPES, MOVIES, SERIES
from reelspark.jobs.activity import refresh_dashboard, summarize_days
from reelspark.jobs.catalog import upsert_titles
from reelspark.jobs.favorites import like_items
from reelspark.operators import activity, audience
from reelspark.plans.events import create_warehouse_with_lake
from reelspark.plans.inputs import Inputs
from reelspark.session import map_concurrently, run_concurrently
from reelspark.sources.archive import NUM_MICRO_BATCHES
from reelspark.streaming import activity as streaming
from reelspark.streaming.events import deliver_to_lake
from reelspark.warehouse import ACTIVITY_STREAM, Warehouse, read_by_type


def _import_likes(warehouse: Warehouse) -> DataFrame:
    """Refresh both dashboards from the lake and return their like datasets."""
    map_concurrently(
        warehouse.spark,
        lambda content_type: refresh_dashboard(warehouse, content_type),
        CONTENT_TYPES,
    )
    return read_by_type(warehouse.likes)


def top_movies_dashboard(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The ten movie titles liked by most users, by way of stream, lake, manifest and snapshot."""
    return refresh_dashboard(
        create_warehouse_with_lake(Inputs(spark, archive_dir)), MOVIES
    ).drop("content_type")


def top_series_dashboard(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The ten series titles liked by most users, by way of stream, lake, manifest and snapshot."""
    return refresh_dashboard(
        create_warehouse_with_lake(Inputs(spark, archive_dir)), SERIES
    ).drop("content_type")


def likes_manifest_import(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the two like datasets that the dashboards import from the lake through their manifests."""
    return _import_likes(create_warehouse_with_lake(Inputs(spark, archive_dir)))


def like_to_dashboard(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Process like requests through favorites, stream and lake, and return both rankings with new user counts."""
    inputs = Inputs(spark, archive_dir)
    warehouse = create_warehouse_with_lake(inputs)

    def apply_like_requests() -> None:
        warehouse.favorites.upsert(inputs.favorites())
        like_items(
            warehouse, inputs.requests("like"), inputs.catalog(), batch="archived-likes"
        )

    previous_likes, _ = run_concurrently(
        spark, lambda: _import_likes(warehouse), apply_like_requests
    )
    deliver_to_lake(
        warehouse, warehouse.streams.feed(ACTIVITY_STREAM), every_s=None
    ).awaitTermination()
    rankings = audience.top_titles(
        audience.count_unique_viewers(_import_likes(warehouse))
    )
    return audience.with_new_users(rankings, previous_likes)


def unique_viewers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the distinct users who have ever liked each title."""
    return audience.count_unique_viewers(Inputs(spark, archive_dir).likes())


def unique_viewers_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the number of distinct users who liked each title from stored daily sketches."""
    return summarize_days(
        Warehouse.temporary(spark),
        Inputs(spark, archive_dir).feed("activity_stream").read(),
    )


def top_titles_by_genre(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ten most liked titles in each genre."""
    inputs = Inputs(spark, archive_dir)
    return audience.top_titles_by_genre(inputs.likes(), inputs.catalog())


def top_titles_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Process the stream in micro-batches and return the stored movie and series rankings."""
    warehouse = Warehouse.temporary(spark)
    records = Inputs(spark, archive_dir).feed("activity_stream", NUM_MICRO_BATCHES)
    streaming.maintain_charts(warehouse, records).awaitTermination()
    return warehouse.charts.read()


def activity_hourly_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Process the stream in micro-batches and return the stored hourly event and user counts."""
    warehouse = Warehouse.temporary(spark)
    records = Inputs(spark, archive_dir).feed("activity_stream", NUM_MICRO_BATCHES)
    streaming.maintain_hourly_activity(warehouse, records).awaitTermination()
    return warehouse.hourly_activity.read()


def likes_catalog_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Enrich each streamed like with its title's catalog details."""
    inputs = Inputs(spark, archive_dir)
    warehouse = Warehouse.temporary(spark)
    upsert_titles(warehouse, inputs.raw_catalog())
    streaming.enrich_likes(warehouse, inputs.feed("activity_stream")).awaitTermination()
    return warehouse.enriched_likes.read()


def user_activity_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count sign-ups, logins, searches and likes per account."""
    return activity.summarize_account_activity(Inputs(spark, archive_dir).events())


def user_visits(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sessionize each account's events with a 30-minute inactivity gap and count searches and likes per session."""
    return activity.sessionize_events(Inputs(spark, archive_dir).events())


def search_to_like_conversion(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the searches per day that converted to a like within 30 minutes."""
    return activity.compute_search_conversion(
        Inputs(spark, archive_dir).events(activity.CONVERSION_EVENTS)
    )

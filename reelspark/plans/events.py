"""Queries that publish activity events, consume them and deliver them to the lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelspark.functions.content import MOVIES, SEARCH_EVENTS
from reelspark.jobs.activity import backfill_likes
from reelspark.operators import events, publishing
from reelspark.plans.inputs import Inputs
from reelspark.streaming import events as streaming
from reelspark.warehouse import Warehouse

BACKFILL_TIME = datetime(2025, 4, 1, tzinfo=UTC)


def create_warehouse_with_lake(inputs: Inputs) -> Warehouse:
    """Create a temporary warehouse and ingest the archived activity stream into its lake."""
    warehouse = Warehouse.temporary(inputs.spark)
    records = inputs.feed("activity_stream")
    streaming.deliver_to_lake(
        warehouse, records, every_s=None, name="archive"
    ).awaitTermination()
    return warehouse


def activity_events_build(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build activity events from the logged user actions."""
    inputs = Inputs(spark, archive_dir)
    return publishing.build_activity_events(
        inputs.table("api_requests"), inputs.catalog()
    ).drop("received_at")


def likes_backfill(
    spark: SparkSession, archive_dir: str, sent_at: datetime = BACKFILL_TIME
) -> DataFrame:
    """Backfill the stream from historical like files and return the published records."""
    files = Inputs(spark, archive_dir).csv_by_content_type("like_imports")
    published_records, _ = backfill_likes(Warehouse.temporary(spark), files, sent_at)
    return published_records


def events_publish(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Publish accepted envelopes to their streams and return a receipt for every envelope."""
    warehouse = Warehouse.temporary(spark)
    streaming.publish_envelopes(
        warehouse, Inputs(spark, archive_dir).feed("event_envelopes")
    ).awaitTermination()
    return warehouse.receipts.read()


def events_consume(
    spark: SparkSession,
    archive_dir: str,
    event_type: str | None = SEARCH_EVENTS[MOVIES],
) -> DataFrame:
    """Replay events of one type (movie searches by default) from the stream's earliest record."""
    return streaming.consume(
        Inputs(spark, archive_dir).feed("activity_stream"), event_type
    )


def events_retained(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the records still within the retention period as of the latest arrival."""
    records = Inputs(spark, archive_dir).table("activity_stream")
    return events.filter_retained_records(records, events.latest_arrival(records))


def event_lake_delivery(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deliver the full stream to the lake and return the stored events."""
    return create_warehouse_with_lake(Inputs(spark, archive_dir)).lake.events()


def event_dead_letters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the lake's dead-letter records with their rejection reasons and original payloads."""
    return create_warehouse_with_lake(Inputs(spark, archive_dir)).lake.errors()

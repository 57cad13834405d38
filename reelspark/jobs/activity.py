"""Batch jobs that publish to the activity stream and refresh its downstream dashboards."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelspark.functions.content import LIKE_EVENTS
from reelspark.jobs.file_loads import LoadReport, log_report, read_files
from reelspark.operators import audience, publishing
from reelspark.operators.events import parse_events
from reelspark.operators.likes import like_events
from reelspark.sources.batches import make_batch_name
from reelspark.sources.lake import read_manifest_events
from reelspark.sources.location import Location
from reelspark.warehouse import ACTIVITY_STREAM, Warehouse, read_by_type


def publish_visits(
    warehouse: Warehouse, requests: DataFrame, batch: str | None = None
) -> None:
    """Publish sign-up, login and search events from the requests. Likes are published by `like_items`."""
    records = publishing.serialize_events(
        publishing.build_account_and_search_events(requests), ACTIVITY_STREAM
    )
    warehouse.streams.append(records, make_batch_name("visits", batch))


def backfill_likes(
    warehouse: Warehouse, files: Mapping[str, Location], sent_at: datetime
) -> tuple[DataFrame, LoadReport]:
    """Publish historical likes from files to the activity stream, and return the records and per-file counts.

    `sent_at` is also the idempotency key, so rerunning an interrupted backfill with the same value adds no duplicates.
    """
    likes_df, report = read_files(
        files,
        ["event_type", "user_id", "imdb_id", "title"],
        publishing.has_partition_key(),
    )
    backfill_df = publishing.build_like_backfill_records(likes_df, sent_at)
    arrived_at = col("sent_time").cast("timestamp_ltz")
    records = publishing.to_stream_records(
        backfill_df, lit(ACTIVITY_STREAM), "line_no", arrived_at, col("payload")
    )
    warehouse.streams.append(records, f"backfill-{round(sent_at.timestamp() * 1000)}")
    log_report("Likes", report)
    return backfill_df, report


def refresh_dashboard(warehouse: Warehouse, content_type: str) -> DataFrame:
    """Overwrite a dashboard's snapshot from the lake directories in its manifest, and return its top-ten chart."""
    warehouse.likes(content_type).replace(
        read_manifest_events(warehouse.manifest(content_type))
    )
    return audience.top_titles(
        audience.count_unique_viewers(read_by_type(warehouse.likes, [content_type]))
    )


def summarize_days(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert viewer sketches for the days in `records`, and return viewer estimates across all stored days.

    Each day's sketches are overwritten, so pass complete days. A nightly run needs only the previous day.
    """
    likes_df = like_events(parse_events(records, LIKE_EVENTS.values()))
    warehouse.daily_viewers.upsert(audience.build_daily_sketches(likes_df))
    return audience.estimate_viewers(warehouse.daily_viewers.read())

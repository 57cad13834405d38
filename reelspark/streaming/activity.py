"""Streaming jobs that maintain the tables derived from the activity stream.

Counts are exact from the start of the stream and late events are never dropped, so there is no watermark. State grows
with the number of distinct users per title or hour. It is partitioned by user and stored on disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from reelspark.functions.content import LIKE_EVENTS
from reelspark.operators import activity, audience, likes
from reelspark.operators.audience import TITLE_KEY
from reelspark.operators.events import parse_events
from reelspark.sources.feeds import Feed
from reelspark.streaming.runner import start, start_aggregation
from reelspark.warehouse import Warehouse


def _read_like_stream(feed: Feed) -> DataFrame:
    return likes.like_events(parse_events(feed.stream(), LIKE_EVENTS.values()))


def maintain_charts(
    warehouse: Warehouse, feed: Feed, trigger_interval_s: float | None = None
) -> StreamingQuery:
    """Incrementally update both top-ten charts.

    Distinct user counts never decrease, so only the titles already charted or updated by the batch need to be ranked.
    """

    def write_batch(updated_counts: DataFrame, batch_id: str) -> None:
        candidates = warehouse.charts.read().unionByName(
            audience.top_titles(updated_counts)
        )
        latest_counts = candidates.groupBy(*TITLE_KEY).agg(
            F.max("uniq_users").alias("uniq_users")
        )
        warehouse.charts.replace(audience.top_titles(latest_counts), batch_id)

    unique_likes = (
        audience.filter_valid_likes(_read_like_stream(feed))
        .select(*TITLE_KEY, "user_id")
        .dropDuplicates()
    )
    user_counts = unique_likes.groupBy(*TITLE_KEY).agg(count("*").alias("uniq_users"))
    return start_aggregation(
        user_counts, warehouse.checkpoint("charts"), write_batch, trigger_interval_s
    )


def maintain_hourly_activity(
    warehouse: Warehouse, feed: Feed, trigger_interval_s: float | None = None
) -> StreamingQuery:
    """Incrementally update the hourly counts. A late event updates the hour of its event time."""
    hourly_counts = activity.hourly_activity(parse_events(feed.stream()))
    return start_aggregation(
        hourly_counts,
        warehouse.checkpoint("hourly-activity"),
        warehouse.hourly_activity.upsert,
        trigger_interval_s,
    )


def enrich_likes(
    warehouse: Warehouse, feed: Feed, trigger_interval_s: float | None = None
) -> StreamingQuery:
    """Append likes enriched with title details. Each batch rereads the catalog to pick up new titles."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        warehouse.enriched_likes.append(
            likes.with_catalog_details(batch_df, warehouse.catalog()), batch_id
        )

    return start(
        _read_like_stream(feed),
        warehouse.checkpoint("enriched-likes"),
        write_batch,
        trigger_interval_s,
    )

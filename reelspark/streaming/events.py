"""Jobs that publish to the activity stream, consume it and deliver it to the data lake."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelspark.operators import events, publishing
from reelspark.schemas import CONSUMED_EVENTS
from reelspark.sources.feeds import Feed
from reelspark.sources.scratch import new_scratch_folder
from reelspark.sources.tables import Table
from reelspark.streaming.runner import with_materialized_batch, start
from reelspark.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default buffering interval and size limit for deliveries to the lake.
BUFFER_SECONDS = 60
BUFFER_MB = 64


def publish_envelopes(
    warehouse: Warehouse, feed: Feed, every_s: float | None = None
) -> StreamingQuery:
    """Append each accepted envelope's record to its target stream, and store a receipt for every envelope."""

    def write_batch(receipts: DataFrame, batch_id: str) -> None:
        accepted = receipts.filter("accepted")
        records = publishing.to_stream_records(
            accepted,
            stream_name=col("stream_name"),
            sequence_no="envelope_id",
            arrived_at=col("received_at"),
            payload=col("payload"),
        )
        warehouse.streams.append(records, batch_id)
        warehouse.receipts.append(receipts, batch_id)

    receipts = publishing.flatten_envelopes(feed.stream())
    return start(
        receipts,
        warehouse.checkpoint("publish"),
        with_materialized_batch(write_batch),
        every_s,
    )


def consume(
    feed: Feed, event_type: str | None = None, retention_hours: int | None = None
) -> DataFrame:
    """Replay a stream from its earliest to its latest record and return its events, optionally filtered by type.

    If `retention_hours` is set, records that arrived at least that long before the latest one are skipped as expired.
    """
    records = feed.stream()
    if retention_hours is not None:
        records = records.filter(
            events.is_retained(events.latest_arrival(feed.read()), retention_hours)
        )
    scratch_dir = new_scratch_folder(feed.location.spark, "consumer")
    sink = Table(scratch_dir / "events", CONSUMED_EVENTS)
    start(
        events.consume_events(records, event_type),
        scratch_dir / "checkpoint",
        sink.append,
    ).awaitTermination()
    consumed_events = sink.read()
    log.info("Consumed %d records from %s", consumed_events.count(), feed.location.path)
    return consumed_events


def deliver_to_lake(
    warehouse: Warehouse,
    feed: Feed,
    every_s: float | None = BUFFER_SECONDS,
    buffer_mb: float = BUFFER_MB,
    name: str = "lake",
) -> StreamingQuery:
    """Write a stream's valid events to the lake and its invalid records to `errors/`.

    A micro-batch runs every `every_s` seconds or, if that is None, until all available data is processed. Each reads at
    most `buffer_mb` of input files, so raise it for high-volume streams. Streams sharing a lake need distinct `name`s.
    """
    limited_feed = feed.limited_to_bytes(round(buffer_mb * 2**20))
    return start(
        events.validate_records(limited_feed.stream()),
        warehouse.checkpoint(name),
        warehouse.lake.deliver,
        every_s,
    )

"""Streaming job that cleans raw title records and upserts them into the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelspark.operators import catalog
from reelspark.operators.scale.joins import push_down_key_filter
from reelspark.sources.feeds import Feed
from reelspark.streaming.runner import start
from reelspark.warehouse import Warehouse


def maintain_catalog(
    warehouse: Warehouse,
    content_type: str,
    feed: Feed,
    trigger_interval_s: float | None = None,
) -> StreamingQuery:
    """Upsert one content type's titles. The table is the only state, and late records never overwrite newer ones."""
    table = warehouse.titles(content_type)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.upsert(
            catalog.merge_title_versions(
                push_down_key_filter(table.read(), batch_df, "imdb_id"), batch_df
            ),
            batch_id,
        )

    cleaned_titles = catalog.clean_titles(feed.stream(), content_type)
    return start(
        cleaned_titles,
        warehouse.checkpoint(f"catalog-{content_type}"),
        write_batch,
        trigger_interval_s,
    )

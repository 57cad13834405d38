"""Streaming job that maintains the favorites table from a change stream with late or duplicate records.

A late change can alter what later deletes should have removed, so the job journals the outcome of every change. When a
late change arrives, the same owner's changes with a higher `seq` are rolled back and reapplied after it. A batch
therefore replays only its own changes and the rolled-back ones, and reads the journal only from its lowest `seq` on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reelspark.operators.favorite_changes import (
    net_changes,
    find_out_of_order_requests,
    prepare_changes,
    replay_changes,
    revert_changes,
    apply_net_changes,
)
from reelspark.operators.scale.joins import push_down_key_filter
from reelspark.session import run_concurrently
from reelspark.sources.feeds import Feed
from reelspark.sources.scratch import materialize, scratch_scope
from reelspark.streaming.runner import start
from reelspark.warehouse import Warehouse


def maintain_favorites(
    warehouse: Warehouse, feed: Feed, trigger_interval_s: float | None = None
) -> StreamingQuery:
    """Apply changes as if each were delivered exactly once and in `seq` order. IDs are resolved on first arrival."""

    @scratch_scope(warehouse.spark)
    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Read both tables as of before this batch, in case an interrupted run already committed it to one of them.
        journal = warehouse.favorites_journal.read_before(batch_id)
        favorites = warehouse.favorites.read_before(batch_id)
        journal = journal.filter(
            col("seq") >= lit(batch_df.agg(F.min("seq")).first()[0])
        )
        favorites = push_down_key_filter(favorites, batch_df, "email")
        new_changes = prepare_changes(
            batch_df.join(journal, "seq", "left_anti"), warehouse.catalog()
        )
        new_changes = materialize(
            new_changes.filter("op IS NOT NULL"), "favorite-requests"
        )
        rollback, to_replay = revert_changes(
            materialize(
                find_out_of_order_requests(journal, new_changes), "overtaking-requests"
            )
        )
        outcomes = materialize(
            replay_changes(
                apply_net_changes(favorites, rollback),
                to_replay.unionByName(new_changes),
            ),
            "outcomes",
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.favorites_journal.upsert(outcomes, batch_id),
            lambda: warehouse.favorites.merge(
                net_changes(outcomes, earlier=rollback), batch_id
            ),
        )

    return start(
        feed.stream(),
        warehouse.checkpoint("favorites"),
        write_batch,
        trigger_interval_s,
    )

"""Helpers for starting streaming queries with exactly-once micro-batch writes."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelspark.sources.location import Location

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    df: DataFrame,
    checkpoint: Location,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval_s: float | None = None,
    *,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `df` to `write_batch`.

    The query triggers every `trigger_interval_s` seconds or, if that is unset, processes all available data and stops.
    `write_batch` also receives a batch ID that is stable when a batch is replayed after a restart and differs between
    checkpoints, so sinks use it to skip batches they have already committed.
    """
    query_id: Future[str] = Future()

    def write_with_batch_id(batch_df: DataFrame, epoch_id: int) -> None:
        write_batch(batch_df, f"{query_id.result()}-{epoch_id:010d}")

    trigger = (
        {"processingTime": f"{round(trigger_interval_s * 1000)} milliseconds"}
        if trigger_interval_s
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    query = writer.trigger(**trigger).foreachBatch(write_with_batch_id).start()
    query_id.set_result(query.id.replace("-", "")[:16])
    return query


def with_materialized_batch(
    write_batch: Callable[[DataFrame, str], None],
) -> Callable[[DataFrame, str], None]:
    """Cache and fully compute each batch, so that `write_batch` can read it any number of times or skip it.

    A stateful query must compute every partition of every batch, even one that the sink has already committed.
    """

    def write_cached(batch_df: DataFrame, batch_id: str) -> None:
        batch_df.persist().write.format("noop").mode("append").save()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return write_cached


def start_aggregation(
    df: DataFrame,
    checkpoint: Location,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval_s: float | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation in update mode, passing the rows changed by each batch to `write_batch`.

    State is stored in RocksDB unless the session overrides it, because Spark's default store keeps it all in memory.
    """
    conf = df.sparkSession.conf
    unset_keys = [key for key in _ROCKSDB_STATE_CONFIG if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        return start(
            df,
            checkpoint,
            with_materialized_batch(write_batch),
            trigger_interval_s,
            output_mode="update",
        )
    finally:
        for key in unset_keys:
            conf.unset(key)

"""Streaming sources backed by incoming Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelspark.schemas import STREAM_RECORDS
from reelspark.session import task_slots
from reelspark.sources.batches import (
    append_batch,
    safe_folder_name_col,
    safe_folder_name,
)
from reelspark.sources.location import Location


@dataclass(frozen=True)
class Feed:
    """A source that reads a single Parquet file or all files under a folder.

    Set at most one of `files_per_batch` and `bytes_per_batch` to limit micro-batch size. If batches have too few files
    to utilize the cluster, set `spread_by` to a unique column to repartition on across all cores.
    """

    location: Location
    schema: StructType
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    spread_by: str | None = None

    def limited_to_bytes(self, max_bytes: int) -> Feed:
        return replace(self, files_per_batch=None, bytes_per_batch=max_bytes)

    def read(self) -> DataFrame:
        """Read all currently available files as a batch DataFrame."""
        reader = self.location.spark.read.schema(self.schema)
        return self._spread(
            reader.parquet(self.location.path, recursiveFileLookup=True)
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that starts from the oldest file."""
        rate_limits = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxBytesPerTrigger": self.bytes_per_batch,
        }
        reader = self.location.spark.readStream.schema(self.schema)
        reader = reader.options(
            **{name: limit for name, limit in rate_limits.items() if limit}
        )
        path = self.location.path
        if not self.location.is_folder():
            # The streaming file source requires a folder or a glob, so use a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return self._spread(reader.parquet(path, recursiveFileLookup=True))

    def _spread(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(task_slots(df.sparkSession), self.spread_by)
            if self.spread_by
            else df
        )


class EventStreams:
    """Storage for named event streams, each a folder of `(sequence_no, arrived_at, partition_key, payload)` records."""

    def __init__(self, root: Location):
        self.root = root

    def feed(self, stream_name: str) -> Feed:
        return Feed(
            (self.root / safe_folder_name(stream_name)).make_folder(), STREAM_RECORDS
        )

    def append(self, records_df: DataFrame, batch_name: str) -> None:
        """Append each record to the stream named in its `stream_name` column. Idempotent per batch."""
        routed_df = records_df.select(
            *STREAM_RECORDS.names,
            safe_folder_name_col(col("stream_name")).alias("folder"),
        )
        append_batch(routed_df, self.root, batch_name, "parquet")

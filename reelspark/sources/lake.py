"""Event lake storage: JSON Lines events under `events/<event type>/` and rejected records under `errors/`."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    lower,
    replace,
    struct,
    timestamp_micros,
    to_json,
    trim,
    unix_micros,
    when,
)

from reelspark.functions.strict_json import STRICT_OPTIONS, select_members
from reelspark.schemas import EVENT_FIELD_MAPPING, LONG, STRING, build_schema, texts
from reelspark.sources.batches import (
    append_batch,
    safe_folder_name_col,
    safe_folder_name,
)
from reelspark.sources.location import Location
from reelspark.sources.tables import create_empty_df

_ERROR_RECORD_SCHEMA = build_schema(
    sequence_no=LONG,
    arrived_at_micros=LONG,
    **texts("partition_key", "reason", "payload_hex"),
)


def _read_lines(spark: SparkSession, locations: Sequence[Location]) -> DataFrame:
    """Recursively read non-blank lines from the files at `locations`, skipping locations that do not exist yet."""
    paths = list(
        dict.fromkeys(location.path for location in locations if location.exists())
    )
    if not paths:
        return create_empty_df(spark, build_schema(value=STRING))
    return spark.read.text(paths, recursiveFileLookup=True).filter(trim("value") != "")


def _parse_event_lines(lines_df: DataFrame) -> DataFrame:
    return select_members(
        lines_df, col("value"), list(EVENT_FIELD_MAPPING)
    ).withColumnsRenamed(EVENT_FIELD_MAPPING)


class EventLake:
    def __init__(self, root: Location):
        self.root = root

    def folder_of(self, event_type: str) -> Location:
        return self.root / "events" / safe_folder_name(event_type)

    def deliver(self, records_df: DataFrame, batch_name: str) -> None:
        """Write `operators.events.validate_records` output to `events/` and `errors/` in one idempotent pass."""
        is_valid = col("reason").isNull()
        # Valid JSON has line breaks only between tokens, so they can safely be replaced with spaces.
        event_line = replace(
            replace("record_json", lit("\n"), lit(" ")), lit("\r"), lit(" ")
        )
        error_line = to_json(
            struct(
                "sequence_no",
                unix_micros("arrived_at").alias("arrived_at_micros"),
                "partition_key",
                "reason",
                lower(F.hex("payload")).alias("payload_hex"),
            )
        )
        event_folder = concat(lit("events/"), safe_folder_name_col(col("event_type")))
        lines_df = records_df.select(
            when(is_valid, event_folder).otherwise("errors").alias("folder"),
            when(is_valid, event_line).otherwise(error_line).alias("value"),
        )
        append_batch(lines_df, self.root, batch_name, "text", compression="none")

    def events(self, event_types: Sequence[str] | None = None) -> DataFrame:
        """Read the common event fields as strings. If `event_types` is given, only those folders are scanned."""
        folders = (
            [self.root / "events"]
            if event_types is None
            else [self.folder_of(name) for name in event_types]
        )
        return _parse_event_lines(_read_lines(self.root.spark, folders))

    def errors(self) -> DataFrame:
        """Read the rejected records with their failure reasons. `unhex(payload_hex)` restores the original bytes."""
        lines_df = _read_lines(self.root.spark, [self.root / "errors"])
        return lines_df.select(
            inline(array(from_json("value", _ERROR_RECORD_SCHEMA, STRICT_OPTIONS)))
        ).select(
            "sequence_no",
            timestamp_micros("arrived_at_micros").alias("arrived_at"),
            "partition_key",
            "reason",
            "payload_hex",
        )


def write_manifest(manifest: Location, folders: Sequence[Location]) -> None:
    """Write a manifest listing the lake folders that make up a dashboard's dataset."""
    content = {
        "fileLocations": [{"URIPrefixes": [f"{folder.path}/" for folder in folders]}],
        "globalUploadSettings": {"format": "JSON"},
    }
    manifest.create_file(json.dumps(content, indent=2))


def read_manifest_events(manifest: Location) -> DataFrame:
    """Recursively read events from only the folders listed in the manifest."""
    content = json.loads(manifest.head())
    prefixes = {
        prefix.rstrip("/") + "/"
        for entry in content["fileLocations"]
        for prefix in entry["URIPrefixes"]
    }
    root_prefixes = [
        prefix
        for prefix in sorted(prefixes)
        if not prefix.startswith(tuple(prefixes - {prefix}))
    ]
    return _parse_event_lines(
        _read_lines(
            manifest.spark,
            [Location(manifest.spark, prefix) for prefix in root_prefixes],
        )
    )

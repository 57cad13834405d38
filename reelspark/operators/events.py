"""Parse and validate activity stream records. All operators support both batch and streaming DataFrames."""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
    when,
)

from reelspark.functions.binding import evaluate_once
from reelspark.functions.strict_json import (
    is_json,
    json_string_or_null,
    with_parsed_object,
)
from reelspark.functions.text import is_filled, decode_utf8
from reelspark.functions.times import HOUR, parse_instant
from reelspark.schemas import EVENT_FIELD_MAPPING

# The stream's record retention period.
RETENTION_HOURS = 24


def _parse_payload(records: DataFrame) -> DataFrame:
    """Add the decoded payload (`record_json`), an `is_object` flag and the common event fields as strings."""
    decoded = records.withColumn("record_json", decode_utf8(col("payload")))
    parsed = with_parsed_object(
        decoded, col("record_json"), list(EVENT_FIELD_MAPPING), "members"
    )
    fields = {
        column: col("members")[json_key]
        for json_key, column in EVENT_FIELD_MAPPING.items()
    }
    fields["event_type"] = evaluate_once(
        json_string_or_null(fields["event_type"], col("record_json"), "event_type")
    )
    return parsed.withColumns({**fields, "is_object": col("members").isNotNull()}).drop(
        "members"
    )


def _event_type_prefilter(event_types: Collection[str]) -> Column:
    """Build a cheap filter that avoids parsing most other records: match the type name or any possible JSON escape."""
    return reduce(
        operator.or_,
        (
            col("payload").cast("string").contains(substring)
            for substring in (*event_types, "\\")
        ),
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse each record and add a rejection `reason`, which is null for valid events."""
    reason = (
        when(is_filled("event_type"), None)
        .when(col("is_object"), "no_event_type")
        .when(col("record_json").isNull(), "invalid_utf8")
        .when(is_json(col("record_json")), "not_object")
        .otherwise("invalid_json")
    )
    return _parse_payload(records).select("*", evaluate_once(reason).alias("reason"))


def parse_events(
    records: DataFrame, event_types: Collection[str] | None = None
) -> DataFrame:
    """Return the valid events (strict JSON objects with an event type), optionally filtered to `event_types`."""
    if event_types is None:
        return _parse_payload(records).filter(is_filled("event_type"))
    return _parse_payload(records.filter(_event_type_prefilter(event_types))).filter(
        col("event_type").isin(*event_types)
    )


def consume_events(records: DataFrame, event_type: str | None = None) -> DataFrame:
    """Return the JSON object records and their full text for a consumer, optionally filtered by exact `event_type`."""
    parsed = (
        _parse_payload(records).filter("is_object")
        if event_type is None
        else parse_events(records, [event_type])
    )
    return parsed.select(
        "sequence_no",
        "arrived_at",
        "partition_key",
        "user_id",
        "search_text",
        "record_json",
    )


def happened_at() -> Column:
    """Return the producer's event time for a parsed event, falling back to arrival time if missing or invalid."""
    return coalesce(parse_instant("event_time"), col("arrived_at"))


def latest_arrival(records: DataFrame) -> Column:
    """Return the latest arrival time as a literal to allow predicate pushdown."""
    return timestamp_micros(
        lit(records.agg(unix_micros(F.max("arrived_at"))).first()[0]).cast("long")
    )


def _add_hours(timestamp: Column, hours: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + hours * HOUR)


def is_retained(as_of: Column, retention_hours: int) -> Column:
    """Check whether a record is in the retention window at `as_of`. One exactly `retention_hours` old has expired."""
    return (col("arrived_at") > _add_hours(as_of, -retention_hours)) & (
        col("arrived_at") <= as_of
    )


def filter_retained_records(
    records: DataFrame, as_of: Column, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Return the records retained at `as_of`, with their expiration times."""
    return records.filter(is_retained(as_of, retention_hours)).select(
        "sequence_no",
        "arrived_at",
        "partition_key",
        _add_hours(col("arrived_at"), retention_hours).alias("expires_at"),
        octet_length("payload").alias("payload_bytes"),
    )

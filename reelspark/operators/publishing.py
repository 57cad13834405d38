"""Build activity stream records from user actions, event envelopes and files of historical likes."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    concat,
    lit,
    rtrim,
    size,
    struct,
    substr,
    to_json,
    when,
)

from reelspark.functions.binding import evaluate_once
from reelspark.functions.content import (
    ANONYMOUS,
    LOGIN_EVENT,
    SEARCH_EVENTS,
    SIGNUP_EVENT,
    TITLE_TYPES,
    lookup_name,
    resolve_search_content_type,
)
from reelspark.functions.strict_json import (
    member_names,
    json_string_or_null,
    with_parsed_object,
    deduplicate_members,
)
from reelspark.functions.text import is_filled, or_else, or_empty, strip
from reelspark.functions.times import iso_text
from reelspark.operators.likes import LIKED, check_likes
from reelspark.operators.requests import ACCOUNT_ROUTES

# Value of the `source` field in events emitted by user actions.
ACTION_SOURCE = "frontend"

_DETAIL_FIELDS = ("action", "search_text", "search_type", "imdb_id", "title")


def _build_action_events(
    actions: DataFrame, event_type: Column, user_id: Column, **details: Column
) -> DataFrame:
    null_string = lit(None).cast("string")
    return actions.select(
        "request_id",
        "received_at",
        event_type.alias("event_type"),
        user_id.alias("partition_key"),
        user_id.alias("user_id"),
        iso_text("received_at").alias("event_time"),
        *(details.get(name, null_string).alias(name) for name in _DETAIL_FIELDS),
        lit(ACTION_SOURCE).alias("source"),
    )


def build_like_events(checked_likes: DataFrame) -> DataFrame:
    """Build one event per successful request from `check_likes`, even if the favorite already existed."""
    successful_likes = checked_likes.filter(col("outcome") == LIKED)
    details = {"action": lit("like"), "imdb_id": col("imdb_id"), "title": col("title")}
    return _build_action_events(
        successful_likes, col("event_type"), col("email"), **details
    )


def build_account_and_search_events(requests: DataFrame) -> DataFrame:
    """Build one event for each successful sign-up or login, and for every search."""
    route = col("route")
    account_events = _build_action_events(
        requests.filter(
            route.isin(*ACCOUNT_ROUTES) & col("auth_ok") & is_filled("user_id")
        ),
        when(route == "signup", SIGNUP_EVENT).otherwise(LOGIN_EVENT),
        col("user_id"),
        action=route,
    )
    search_content_type = resolve_search_content_type(col("content_type"))
    search_events = _build_action_events(
        requests.filter(route == "search"),
        lookup_name(search_content_type, SEARCH_EVENTS),
        or_else("user_id", lit(ANONYMOUS)),
        search_text=col("title"),
        search_type=lookup_name(search_content_type, TITLE_TYPES),
    )
    return account_events.union(search_events)


def build_activity_events(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build activity events of all six types."""
    return build_account_and_search_events(requests).union(
        build_like_events(check_likes(requests, catalog))
    )


def serialize_events(events: DataFrame, stream_name: str) -> DataFrame:
    """Serialize activity events as JSON stream records, omitting fields that do not apply to the event type."""
    json_field_names = {
        "event_time": "time",
        "search_text": "query",
        "search_type": "type",
        "imdb_id": "imdbID",
    }
    renamed_cols = (
        col(column).alias(field_name) for column, field_name in json_field_names.items()
    )
    event = struct("event_type", "user_id", *renamed_cols, "title", "action", "source")
    payload = to_json(event, {"ignoreNullFields": "true"})
    return to_stream_records(
        events, lit(stream_name), "request_id", col("received_at"), payload
    )


def to_stream_records(
    df: DataFrame,
    stream_name: Column,
    sequence_no: str,
    arrived_at: Column,
    payload: Column,
) -> DataFrame:
    """Convert rows with a `partition_key` to the stream record schema. `sequence_no` is assigned by the producer."""
    return df.select(
        stream_name.alias("stream_name"),
        col(sequence_no).alias("sequence_no"),
        arrived_at.alias("arrived_at"),
        "partition_key",
        payload.cast("binary").alias("payload"),
    )


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """Validate each envelope and flatten it into one JSON record: its `event_type` plus all fields of its data.

    An `event_type` inside the data takes precedence, even if null. The raw JSON text is preserved, so numbers and
    nesting reach consumers unchanged. Rejected envelopes keep only their id and timestamp.
    """
    has_required_fields = is_filled("stream_name") & is_filled("partition_key")
    has_required_fields &= is_filled("region_name") & is_filled("event_type")
    is_accepted = col("data").isNotNull()
    parsed = with_parsed_object(
        envelopes, when(has_required_fields, col("data_json")), ["event_type"], "data"
    )
    parsed = parsed.select(
        "*",
        evaluate_once(when(is_accepted, member_names(col("data_json")))).alias("names"),
    )

    has_inner_type = array_contains("names", "event_type")
    inner_type = json_string_or_null(
        col("data.event_type"), col("data_json"), "event_type"
    )
    data = coalesce(
        deduplicate_members(col("data_json"), col("names")), strip(col("data_json"))
    )
    type_json = to_json(struct("event_type"))
    merged_json = concat(rtrim(type_json, lit("}")), lit(","), substr(data, lit(2)))
    output_cols = {
        "stream_name": col("stream_name"),
        "partition_key": col("partition_key"),
        "record_type": when(has_inner_type, inner_type).otherwise(col("event_type")),
        "member_count": size(array_union("names", array(lit("event_type")))),
        "payload": when(has_inner_type, data)
        .when(size("names") > 0, merged_json)
        .otherwise(type_json),
    }
    return parsed.select(
        "envelope_id",
        "received_at",
        is_accepted.alias("accepted"),
        *(when(is_accepted, value).alias(name) for name, value in output_cols.items()),
    )


def has_partition_key() -> Column:
    """Return whether a line in a likes file has a value to use as the partition key."""
    return is_filled("user_id") | is_filled("imdb_id")


def build_like_backfill_records(lines: DataFrame, sent_at: datetime) -> DataFrame:
    """Build one JSON record, timestamped `sent_at`, per line with a partition key (`user_id`, or else `imdb_id`)."""
    timestamp = (
        sent_at.astimezone(UTC)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )
    records = lines.filter(has_partition_key()).select(
        "line_no",
        or_else("user_id", col("imdb_id")).alias("partition_key"),
        *(
            or_empty(name).alias(name)
            for name in ("event_type", "user_id", "imdb_id", "title")
        ),
        lit(timestamp).alias("sent_time"),
    )
    event = struct(
        "event_type",
        "user_id",
        col("imdb_id").alias("imdbID"),
        "title",
        lit(timestamp).alias("time"),
    )
    return records.withColumn("payload", to_json(event))

"""User activity reports built from parsed activity events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    unix_micros,
    when,
)

from reelspark.functions.binding import evaluate_once
from reelspark.functions.content import (
    ANONYMOUS,
    LIKE_EVENTS,
    LOGIN_EVENT,
    SEARCH_EVENTS,
    SIGNUP_EVENT,
    lookup_content_type,
)
from reelspark.functions.text import normalized
from reelspark.functions.times import MINUTE, hour_start, period_index, utc_date
from reelspark.operators.events import happened_at
from reelspark.operators.scale.joins import lookup_join
from reelspark.sources.scratch import materialize

IDLE_MINUTES = 30
CONVERSION_MINUTES = 30
CONVERSION_EVENTS = (*SEARCH_EVENTS.values(), *LIKE_EVENTS.values())

_COUNTED_EVENTS = {
    "signups": [SIGNUP_EVENT],
    "logins": [LOGIN_EVENT],
    "searches": list(SEARCH_EVENTS.values()),
    "likes": list(LIKE_EVENTS.values()),
}


def _with_account_key(events: DataFrame) -> DataFrame:
    keyed = events.select(
        "event_type",
        happened_at().alias("at"),
        evaluate_once(normalized("user_id")).alias("account"),
    )
    return keyed.filter("account != ''")


def summarize_account_activity(events: DataFrame) -> DataFrame:
    """Return event counts by category and the first and last event times per account, keyed by normalized email."""
    event_type = col("event_type")
    categorized_types = [name for names in _COUNTED_EVENTS.values() for name in names]
    return (
        _with_account_key(events)
        .groupBy("account")
        .agg(
            *(
                count_if(event_type.isin(names)).alias(category)
                for category, names in _COUNTED_EVENTS.items()
            ),
            count_if(~event_type.isin(categorized_types)).alias("other_events"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )


def sessionize_events(events: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Group each signed-in account's events into sessions, splitting on gaps longer than `idle_minutes`.

    Events are pre-aggregated before the shuffle into time buckets of that length, which cannot contain a session
    boundary. Even the most active account therefore has only one row per bucket to sort.
    """
    idle_micros = idle_minutes * MINUTE
    categories = ["searches", "likes"]
    buckets = (
        _with_account_key(events)
        .filter(col("account") != ANONYMOUS)
        .groupBy("account", period_index("at", idle_micros))
    )
    buckets = buckets.agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        count("*").alias("event_count"),
        *(
            count_if(col("event_type").isin(_COUNTED_EVENTS[category])).alias(category)
            for category in categories
        ),
    )
    account_window = Window.partitionBy("account").orderBy("started_at")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(account_window)
    )
    sessionized = buckets.withColumn("opens", gap_micros > idle_micros).withColumn(
        "visit", count_if("opens").over(account_window)
    )
    time_bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    totals = (F.sum(name).alias(name) for name in ("event_count", *categories))
    return (
        sessionized.groupBy("account", "visit").agg(*time_bounds, *totals).drop("visit")
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count events and distinct users per event type and UTC hour of event time, for batch or streaming input.

    Streaming does not support exact distinct counts, so users are deduplicated per event type and hour and counted as
    separate rows.
    """
    group_keys = ["event_type", "hour_start"]
    hourly_events = events.select(
        "event_type", hour_start(happened_at()).alias("hour_start"), "user_id"
    )
    # Both branches reuse this shuffle, so each record is parsed once. Filtering either would prevent exchange reuse.
    hourly_events = hourly_events.repartition(*group_keys, "user_id")
    distinct_users = hourly_events.dropDuplicates([*group_keys, "user_id"]).select(
        *group_keys, when(col("user_id").isNotNull(), True)
    )
    combined = hourly_events.select(*group_keys, lit(False).alias("is_visit")).union(
        distinct_users
    )
    return combined.groupBy(*group_keys).agg(
        count_if(~col("is_visit")).alias("event_count"),
        count_if("is_visit").alias("uniq_users"),
    )


def compute_search_conversion(
    events: DataFrame, window_minutes: int = CONVERSION_MINUTES
) -> DataFrame:
    """Count searches followed by the same signed-in user's like within `window_minutes`, per content type and UTC day.

    Events are grouped into time buckets of that length. A search converts if it precedes the last like in its own
    bucket, or if the next bucket's first like falls within the window. Each search therefore joins at most one
    aggregated row, regardless of how many likes the user has.
    """
    window_micros = window_minutes * MINUTE
    search_content_type, like_content_type = (
        lookup_content_type(col("event_type"), names)
        for names in (SEARCH_EVENTS, LIKE_EVENTS)
    )
    funnel_events = events.filter(col("event_type").isin(*CONVERSION_EVENTS)).select(
        when(~col("user_id").isin("", ANONYMOUS), col("user_id")).alias("user_id"),
        coalesce(search_content_type, like_content_type).alias("content_type"),
        like_content_type.isNotNull().alias("is_like"),
        "arrived_at",
    )
    funnel_events = materialize(funnel_events, "search-steps").withColumn(
        "slot", period_index("arrived_at", window_micros)
    )

    join_keys = ["user_id", "content_type", "slot"]
    arrival_micros = unix_micros("arrived_at")
    likes = funnel_events.filter("is_like AND user_id IS NOT NULL").withColumn(
        "ahead", explode(lit([0, 1]))
    )
    like_buckets = (
        likes.withColumn("slot", col("slot") - col("ahead"))
        .groupBy(*join_keys)
        .agg(
            F.max(when(col("ahead") == 0, arrival_micros)).alias("last_like"),
            F.min(when(col("ahead") == 1, arrival_micros)).alias("next_like"),
        )
    )
    searches = lookup_join(funnel_events.filter("NOT is_like"), like_buckets, join_keys)
    return searches.groupBy(
        "content_type", utc_date("arrived_at").alias("search_date")
    ).agg(
        count("*").alias("searches"),
        count("user_id").alias("signed_in_searches"),
        count_if(
            (col("last_like") > arrival_micros)
            | (col("next_like") <= arrival_micros + window_micros)
        ).alias("converted"),
    )

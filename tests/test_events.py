"""Tests for the activity stream, its data lake and downstream tables. Users and malformed payloads are synthetic."""

import json
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelspark.jobs.activity import backfill_likes, refresh_dashboard, summarize_days
from reelspark.jobs.file_loads import LineCounts
from reelspark.operators import activity, events, publishing
from reelspark.plans import dashboards, dashboards_sql
from reelspark.plans import events as plans
from reelspark.schemas import EVENT_ENVELOPES, STREAM_RECORDS
from reelspark.sources.feeds import Feed
from reelspark.sources.lake import read_manifest_events, write_manifest
from reelspark.streaming.activity import (
    enrich_likes,
    maintain_charts,
    maintain_hourly_activity,
)
from reelspark.streaming.events import consume, deliver_to_lake, publish_envelopes
from reelspark.warehouse import ACTIVITY_STREAM
from tests.brute_force import parse_strict_json
from tests.support import (
    assert_rows_equal,
    at,
    run_stream_with_crashes,
    create_df,
    run_sql,
    to_tuples,
    write_parquet,
)

VALID_PAYLOADS = [
    b'{"event_type":"movies_likes","user_id":7,"title":"A"}',
    b' {\r\n"title":"B\\n", "event_type":"movies_\\u006cikes",\n"user_id":"u"} ',
    b'{"event_type":"x","event_type":"movies_likes_v2","title":"C","user_id":"u"}',
    b'{"event_type":"Movies_Likes","title":"D","user_id":"u"}',
    b'{"event_type":"../promo/click"}',
    b'{"event_type":"_' + b"long" * 100 + b'"}',
    b'{"event_type":"deep","data":' + b"[" * 1200 + b"]" * 1200 + b"}",
    b'{"event_type":"long","data":' + b"9" * 1100 + b"}",
    b'{"event_type":"wide","' + b"n" * 60_000 + b'":1}',
]
INVALID_PAYLOADS = {
    b'{"event_type":"\xc3"}': "invalid_utf8",
    b"": "invalid_json",
    b"{'event_type':'a'}": "invalid_json",
    b'{"event_type":"a"}{"event_type":"a"}': "invalid_json",
    b"null": "not_object",
    b'[{"event_type":"a"}]': "not_object",
    b'{"event_type":7}': "no_event_type",
    b'{"event_type":""}': "no_event_type",
    b'{"event_type":{"a":1,"a":2}}': "no_event_type",
    b'{"previous":{"event_type":"a"}}': "no_event_type",
}
RECORDS = [
    (i, at(microseconds=i), "key", payload)
    for i, payload in enumerate([*VALID_PAYLOADS, *INVALID_PAYLOADS])
]


def make_event(
    sequence_no: int, event_type: str, user: str | None, arrived_at=None, **fields
) -> tuple:
    payload = json.dumps({"event_type": event_type, "user_id": user, **fields}).encode()
    return sequence_no, arrived_at or at(), "key", payload


@pytest.fixture
def feed(folder) -> Feed:
    return Feed(folder / "records", STREAM_RECORDS)


def test_every_record_is_written_or_rejected_exactly_once_despite_crashes(
    warehouse, feed
):
    batches = [RECORDS[::2], RECORDS[1::2]]
    run_stream_with_crashes(
        lambda: deliver_to_lake(warehouse, feed, None),
        feed,
        warehouse.checkpoint("lake"),
        batches,
    )

    for payload in map(json.loads, VALID_PAYLOADS):
        folder = Path(warehouse.lake.folder_of(payload["event_type"]).path)
        text = "".join(file.read_text() for file in folder.rglob("part-*"))
        written_events = [json.loads(line) for line in text.splitlines()]
        assert text.endswith("\n") and written_events.count(payload) == 1
        assert {event["event_type"] for event in written_events} == {
            payload["event_type"]
        }
    assert warehouse.lake.events().count() == len(VALID_PAYLOADS)
    rejected = [
        (*record, INVALID_PAYLOADS[payload], payload.hex())
        for *record, payload in RECORDS
        if payload in INVALID_PAYLOADS
    ]
    assert_rows_equal(warehouse.lake.errors(), rejected)
    assert_rows_equal(
        refresh_dashboard(warehouse, "movies"),
        [("movies", 1, "A", 1), ("movies", 2, "B\n", 1)],
    )
    assert_rows_equal(refresh_dashboard(warehouse, "series"), [])


def test_processing_time_batches_are_limited_by_buffer_size(warehouse, feed):
    for i in range(3):
        write_parquet(
            f"{feed.location.path}/{i}.parquet",
            STREAM_RECORDS,
            [make_event(i, "user_login", "u")],
        )
    one_and_a_half_files_mb = feed.location.size() / 2 / 2**20
    query = deliver_to_lake(
        warehouse, feed, every_s=0.1, buffer_mb=one_and_a_half_files_mb
    )
    query.processAllAvailable()
    query.stop()
    assert len(warehouse.lake.folder_of("user_login").children()) == 3


def test_manifest_reads_only_listed_directories_recursively_without_duplicates(
    folder, tmp_path
):
    for path, title in [
        ("likes/a.json", "A"),
        ("likes/2025/03/b", "B"),
        ("likes_v2/c.json", "C"),
    ]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(f'{{"title":"{title}"}}\n\n{{}}\n')
    write_manifest(
        folder / "manifest.json",
        [folder / "likes", folder / "likes/2025", folder / "absent"],
    )
    assert_rows_equal(
        read_manifest_events(folder / "manifest.json").select("title"),
        [("A",), ("B",), (None,), (None,)],
    )


def test_each_consumer_run_starts_at_the_oldest_record(feed):
    write_parquet(f"{feed.location.path}/all.parquet", STREAM_RECORDS, RECORDS)
    assert consume(feed).count() == len(VALID_PAYLOADS) + list(
        INVALID_PAYLOADS.values()
    ).count("no_event_type")
    likes_df = consume(feed, "movies_likes").select("user_id", "record_json")
    assert_rows_equal(
        likes_df, [("7", VALID_PAYLOADS[0].decode()), ("u", VALID_PAYLOADS[1].decode())]
    )


def test_consumer_can_skip_expired_records(feed):
    records = [
        make_event(hour, "user_login", "u", at(hours=hour)) for hour in (0, 1, 24)
    ]
    write_parquet(f"{feed.location.path}/all.parquet", STREAM_RECORDS, records)
    assert_rows_equal(
        consume(feed, retention_hours=24).select("sequence_no"), [(1,), (24,)]
    )


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    records = [
        make_event(1, "movies_search", " A@x.test", at(minutes=-1)),
        make_event(2, "user_login", "a@x.test", at(minutes=29)),
        make_event(
            3, "series_likes", "a@x.test", at(days=2), time="2025-03-01T00:59:00"
        ),
        make_event(4, "Movies_Likes", "a@x.test", at(minutes=89, microseconds=1)),
        *(
            make_event(5 + i, "movies_search", user)
            for i, user in enumerate([None, " ", "Anonymous"])
        ),
    ]
    new_session_ts = at(minutes=89, microseconds=1)
    assert_rows_equal(
        activity.sessionize_events(
            events.parse_events(create_df(spark, STREAM_RECORDS, records))
        ),
        [
            ("a@x.test", at(minutes=-1), at(minutes=59), 3, 1, 1),
            ("a@x.test", new_session_ts, new_session_ts, 1, 0, 0),
        ],
    )


def test_extreme_json_payloads_are_published_without_data_loss(spark):
    fields = [
        f'"deep":{"[" * 1200}{"]" * 1200}',
        f'"long":{"9" * 1100}',
        f'"{"n" * 60_000}":1',
        '"huge":1e400',
    ]
    data = [
        f'{{{field},"a":1{duplicate}}}'
        for field in fields
        for duplicate in ("", ',"a":2')
    ]
    envelopes_df = create_df(
        spark,
        EVENT_ENVELOPES,
        [(i, at(), "s", "k", "north", "t", text) for i, text in enumerate(data)],
    )
    receipts = sorted(
        to_tuples(
            publishing.flatten_envelopes(envelopes_df).select(
                "envelope_id", "member_count", "payload"
            )
        )
    )
    assert [count for _, count, _ in receipts] == [3] * len(data)
    for text, (_, _, payload) in zip(data, receipts):
        assert json.loads(payload, parse_float=Decimal) == {
            "event_type": "t",
            **json.loads(text, parse_float=Decimal),
        }


def _expected_receipt(envelope: dict) -> tuple:
    try:
        data = parse_strict_json(envelope["data_json"] or "")
    except ValueError:
        data = None
    if not isinstance(data, dict) or not all(
        envelope[name] for name in EVENT_ENVELOPES.names[2:]
    ):
        return envelope["envelope_id"], False, None, None, None, None, None
    payload = {"event_type": envelope["event_type"], **data}
    record_type = (
        payload["event_type"] if isinstance(payload["event_type"], str) else None
    )
    destination = envelope["stream_name"], envelope["partition_key"]
    return (
        envelope["envelope_id"],
        True,
        *destination,
        record_type,
        len(payload),
        payload,
    )


def _with_parsed_payloads(rows) -> list[tuple]:
    def require_unique_keys(pairs: list[tuple]) -> dict:
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    return [
        (*row, text and json.loads(text, object_pairs_hook=require_unique_keys))
        for *row, text in sorted(to_tuples(rows))
    ]


def test_envelopes_are_flattened_and_published_exactly_once_despite_crashes(
    warehouse, folder
):
    data = [
        "{}",
        " { } ",
        '{"n":1.50,"deep":{"a":[null]}}',
        '{"event_type":null}',
        '{"event_type":"own","a":1,"a":2}',
    ]
    data += [
        '{"":"}"}',
        '{"a":[1],"b":{"c":null},"a":null}',
        '{"event_type":7}',
        "[]",
        '{"a":',
        "{} x",
        "",
        None,
    ]
    rows = [
        (i, at(), "main", " ", "north", 'say "}"', text) for i, text in enumerate(data)
    ]
    rows += [
        (20, at(), "trial/2", "k", "north", "t", "{}"),
        (21, at(), "main", "k", "", "t", "{}"),
    ]
    envelopes = Feed(folder / "envelopes", EVENT_ENVELOPES)
    checkpoint = warehouse.checkpoint("publish")
    run_stream_with_crashes(
        lambda: publish_envelopes(warehouse, envelopes),
        envelopes,
        checkpoint,
        [rows[::2], rows[1::2]],
    )

    expected = [
        _expected_receipt(dict(zip(EVENT_ENVELOPES.names, row))) for row in rows
    ]
    assert _with_parsed_payloads(warehouse.receipts.read()) == expected
    for stream in ("main", "trial/2"):
        stored_df = (
            warehouse.streams.feed(stream)
            .read()
            .select("sequence_no", "partition_key", "payload")
        )
        assert _with_parsed_payloads(stored_df) == [
            (row[0], row[3], row[6]) for row in expected if row[2] == stream
        ]


def test_sample_envelopes_produce_expected_receipts(spark, data_dir):
    envelopes = pq.read_table(data_dir / "sf0.01/event_envelopes.parquet").to_pylist()
    receipts_df = plans.events_publish(spark, str(data_dir / "sf0.01"))
    assert _with_parsed_payloads(receipts_df) == sorted(
        map(_expected_receipt, envelopes)
    )


def test_backfill_overwrites_sample_like_timestamps(spark, data_dir):
    timestamp = "2025-04-01T00:00:00.000Z"
    expected = []
    for row in pq.read_table(data_dir / "sf0.01/like_imports.parquet").to_pylist():
        values = [
            row[name] or "" for name in ("event_type", "user_id", "imdb_id", "title")
        ] + [timestamp]
        if key := row["user_id"] or row["imdb_id"]:
            payload = dict(
                zip(["event_type", "user_id", "imdbID", "title", "time"], values)
            )
            expected.append((row["line_no"], key, *values, payload))
    assert _with_parsed_payloads(
        plans.likes_backfill(spark, str(data_dir / "sf0.01"))
    ) == sorted(expected)


def test_backfill_is_idempotent(warehouse, folder, tmp_path):
    (tmp_path / "movies.csv").write_text(
        "event_type,user_id,imdbID,time,title\nt,u,tt1,old,A\nt,,tt2,old,\nt,,,old,C\n"
    )
    for _ in range(2):
        _, report = backfill_likes(
            warehouse,
            {"movies": folder / "movies.csv", "series": folder / "absent.csv"},
            at(),
        )
    assert (
        report.overall == LineCounts(succeeded=2, failed=1)
        and "missing" in report.files["series"].error
    )
    published_df = (
        warehouse.streams.feed(ACTIVITY_STREAM)
        .read()
        .select("partition_key", "arrived_at")
    )
    assert_rows_equal(published_df, [("u", at()), ("tt2", at())])


def test_record_expires_at_exactly_24_hours(spark):
    arrivals = [at(), at(microseconds=1), at(hours=24)]
    records_df = create_df(
        spark,
        STREAM_RECORDS,
        [(i, arrival, "key", "é".encode()) for i, arrival in enumerate(arrivals)],
    )
    retained_df = events.filter_retained_records(
        records_df, events.latest_arrival(records_df)
    )
    expected = [(1, at(hours=24, microseconds=1), 2), (2, at(hours=48), 2)]
    assert_rows_equal(
        retained_df.select("sequence_no", "expires_at", "payload_bytes"), expected
    )


def test_streaming_charts_are_correct_despite_duplicates_and_crashes(warehouse, feed):
    rng = random.Random(10)
    likes = [
        (
            rng.choice(["", None, *"abcdefghijklmnop"]),
            rng.choice(["", None, *map(str, range(20))]),
        )
        for _ in range(400)
    ]
    records = [
        make_event(i, "movies_likes", user, title=title)
        for i, (title, user) in enumerate(likes)
    ]
    batches = [records[:60], records[60:390], records[390:]]
    run_stream_with_crashes(
        lambda: maintain_charts(warehouse, feed),
        feed,
        warehouse.checkpoint("charts"),
        batches,
    )
    viewer_counts = Counter(
        title for title, user in set(likes) if None not in (title, user)
    )
    top_titles = sorted(viewer_counts.items(), key=lambda entry: (-entry[1], entry[0]))[
        :10
    ]
    assert_rows_equal(
        warehouse.charts.read(),
        [("movies", rank, *entry) for rank, entry in enumerate(top_titles, start=1)],
    )


def test_late_events_are_aggregated_by_event_time_despite_crashes(warehouse, feed):
    def make_login(sequence_no: int, user: str | None, event_time: str) -> tuple:
        return make_event(
            sequence_no, "user_login", user, at(days=9, minutes=5), time=event_time
        )

    batches = [
        [
            make_login(1, "a", "2025-03-01T00:10:00"),
            make_login(2, None, "2025-02-30T00:00:00"),
        ],
        [
            make_login(3, "a", "2025-03-01T00:59:59.999Z"),
            make_login(4, "A", "2025-03-01T00:00:00"),
        ],
    ]
    checkpoint = warehouse.checkpoint("hourly-activity")
    run_stream_with_crashes(
        lambda: maintain_hourly_activity(warehouse, feed), feed, checkpoint, batches
    )
    assert_rows_equal(
        warehouse.hourly_activity.read(),
        [("user_login", at(), 3, 2), ("user_login", at(days=9), 1, 0)],
    )


def test_likes_are_enriched_exactly_once_despite_crashes(spark, warehouse, feed):
    warehouse.titles("movies").upsert(
        create_df(spark, "imdb_id string, title string", [("tt1", "Known")])
    )
    batches = [
        [
            make_event(1, "movies_likes", "u", imdbID="tt1"),
            make_event(2, "user_login", "u"),
        ],
        [
            make_event(3, "series_likes", "u", imdbID="tt1"),
            make_event(4, "movies_likes", "u"),
        ],
    ]
    run_stream_with_crashes(
        lambda: enrich_likes(warehouse, feed),
        feed,
        warehouse.checkpoint("enriched-likes"),
        batches,
    )
    enriched_df = warehouse.enriched_likes.read().select(
        "sequence_no", "in_catalog", "catalog_title"
    )
    assert_rows_equal(
        enriched_df, [(1, True, "Known"), (3, False, None), (4, False, None)]
    )


def test_search_conversion_matches_brute_force(spark):
    rng = random.Random(11)
    users = ["a", "b", "", "anonymous", None]
    searches, likes = (
        [(rng.choice(users), 10 * rng.randrange(288)) for _ in range(count)]
        for count in (900, 250)
    )
    records = [
        make_event(0, "movies_search", user, at(minutes=minute))
        for user, minute in searches
    ]
    records += [
        make_event(0, "movies_likes", user, at(minutes=minute))
        for user, minute in likes
    ]
    records += [
        make_event(0, "series_likes", user, at(minutes=minute + 1))
        for user, minute in searches
    ]
    expected = []
    for day in range(2):
        daily_searches = [
            (user, minute) for user, minute in searches if minute // 1440 == day
        ]
        signed_in = [
            (user, minute) for user, minute in daily_searches if user in ("a", "b")
        ]
        converted = sum(
            any(u == user and 0 < m - minute <= 30 for u, m in likes)
            for user, minute in signed_in
        )
        expected.append(
            (
                "movies",
                date(2025, 3, 1 + day),
                len(daily_searches),
                len(signed_in),
                converted,
            )
        )
    assert_rows_equal(
        activity.compute_search_conversion(
            events.parse_events(create_df(spark, STREAM_RECORDS, records))
        ),
        expected,
    )


def test_daily_sketches_count_a_returning_user_once(spark, warehouse):
    for day in range(2):
        records = [
            make_event(
                0, "movies_likes", f"u{i + 10_000 * day}", at(days=day), title="Hit"
            )
            for i in range(20_000)
        ]
        records.append(make_event(0, "movies_likes", "", at(days=day), title="Niche"))
        estimates_df = summarize_days(
            warehouse, create_df(spark, STREAM_RECORDS, records)
        )
    assert sorted(to_tuples(estimates_df)) == [
        ("movies", "Hit", pytest.approx(30_000, rel=0.03), 40_000),
        ("movies", "Niche", 1, 2),
    ]


def test_sample_estimates_are_close_to_the_exact_counts(spark, data_dir):
    exact = sorted(
        to_tuples(run_sql(dashboards_sql.UNIQUE_VIEWERS, data_dir / "sf0.01"))
    )
    estimates = sorted(
        to_tuples(dashboards.unique_viewers_approx(spark, str(data_dir / "sf0.01")))
    )
    assert estimates == [
        (content_type, title, pytest.approx(users, rel=0.05), likes)
        for content_type, title, users, likes in exact
    ]

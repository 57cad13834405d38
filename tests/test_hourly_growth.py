"""Tests for the scan cost of the hourly activity aggregation. All events are synthetic."""

import json

from reelspark.schemas import STREAM_RECORDS
from reelspark.sources.feeds import Feed
from reelspark.streaming.activity import maintain_hourly_activity
from tests.support import assert_rows_equal, at, write_parquet


def test_stream_is_scanned_once_for_event_and_user_counts(warehouse, folder, capsys):
    feed = Feed((folder / "records").make_folder(), STREAM_RECORDS)
    events = (
        json.dumps({"event_type": "user_login", "user_id": user}).encode()
        for user in ("a", "a", "b", None)
    )
    write_parquet(
        f"{feed.location.path}/all.parquet",
        feed.schema,
        [(n, at(), "k", e) for n, e in enumerate(events)],
    )
    query = maintain_hourly_activity(warehouse, feed)
    query.awaitTermination()
    query.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_rows_equal(warehouse.hourly_activity.read(), [("user_login", at(), 4, 2)])

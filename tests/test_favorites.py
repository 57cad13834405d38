"""Tests that compare favorites processing with a sequential replay of requests. All emails and titles are synthetic."""

import json
import random
from unittest.mock import Mock

import pytest

from reelspark.jobs import favorites as jobs
from reelspark.jobs.catalog import upsert_titles
from reelspark.jobs.file_loads import LineCounts
from reelspark.operators import favorite_changes, favorites, shelves
from reelspark.operators.scale.ordered import SMALL_GROUP_SETTING
from reelspark.schemas import API_REQUESTS, FAVORITE_CHANGES, FAVORITES, RAW_MOVIES
from reelspark.sources.feeds import Feed
from reelspark.streaming.favorites import maintain_favorites
from reelspark.warehouse import ACTIVITY_STREAM
from tests.brute_force import replay_favorites
from tests.support import (
    assert_rows_equal,
    at,
    run_stream_with_crashes,
    create_df,
    settings,
    to_tuples,
    write_parquet,
)

CATALOG = [
    ("movies", "t1", "A B"),
    ("movies", "t0", "A B"),
    ("movies", "t2", "C+"),
    ("movies", "t3", ""),
]
INITIAL = [
    ("movies", "hot", "t4", "A B"),
    ("movies", "hot", "t1", "A B"),
    ("movies", "u1", "t2", ""),
    ("series", "idle", "t1", "X"),
]


def _random_changes(count: int) -> list[dict]:
    """Generate changes over few IDs and titles to force renames, shared titles and conflicts. One user sends a third."""
    rng = random.Random(9)
    changes = [
        {
            "seq": 2**60 + 3 * index,
            "requested_at": at(),
            "op": rng.choice(["add"] * 11 + ["delete"] * 8 + ["Add", None]),
            "content_type": rng.choice(
                ["movies"] * 12 + ["series"] * 3 + ["movie", None]
            ),
            "email": rng.choice(
                ["hot"] * 15 + [f"u{i}" for i in range(28)] + ["", None]
            ),
            "title": rng.choice(
                ["A%20B", "A B", "C+", "C%2B", "100%", "%FF"] * 3 + ["", None]
            ),
            "imdb_id": rng.choice(["t1", "t2", "t4", "é", "🌙", "\uffee", "", None]),
        }
        for index in range(count)
    ]
    changes += rng.sample(changes, count // 10)
    return rng.sample(changes, len(changes))


CHANGES = _random_changes(900)


@pytest.fixture
def stocked(spark, warehouse):
    rows = [
        {"line_no": i, "imdb_id": imdb_id, "title": title}
        for i, (_, imdb_id, title) in enumerate(CATALOG)
    ]
    upsert_titles(warehouse, {"movies": create_df(spark, RAW_MOVIES, rows)})
    warehouse.favorites.upsert(create_df(spark, FAVORITES, INITIAL))
    return warehouse


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request, spark):
    split_conf = {
        SMALL_GROUP_SETTING: 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, split_conf if request.param == "split groups" else {}):
        yield


@pytest.mark.usefixtures("either_plan")
def test_interleaved_changes_match_sequential_replay(spark, stocked):
    expected_state, expected_outcomes = replay_favorites(INITIAL, CHANGES, CATALOG)
    assert {row[1] for row in expected_outcomes} == {
        "invalid",
        "not_found",
        "added",
        "replaced",
        "removed",
    }
    initial_df = stocked.favorites.read()
    outcomes_df = jobs.apply_changes(
        stocked, create_df(spark, FAVORITE_CHANGES, CHANGES), stocked.catalog()
    )
    counts_df = favorite_changes.with_running_counts(initial_df, outcomes_df)
    assert_rows_equal(
        counts_df.select("seq", "outcome", "imdb_id", "favorites_after"),
        expected_outcomes,
    )
    assert_rows_equal(stocked.favorites.read(), expected_state)


def test_skewed_title_with_multiple_ids_is_not_replayed_in_a_single_task(
    spark, stocked, monkeypatch
):
    rng = random.Random(26)
    hot_key_fields = {
        "requested_at": at(),
        "content_type": "movies",
        "email": "hot",
        "title": "A B",
    }
    changes = [
        {
            **hot_key_fields,
            "seq": seq,
            "op": rng.choice(["add", "delete"]),
            "imdb_id": rng.choice(["t1", "t4"]),
        }
        for seq in range(450)
    ]
    changes += [change for change in CHANGES if change["email"] != "hot"]
    monkeypatch.setattr(
        shelves,
        "_takes_with_choice",
        replay_spy := Mock(wraps=shelves._takes_with_choice),
    )
    with settings(spark, {SMALL_GROUP_SETTING: 1}):
        outcomes_df = jobs.apply_changes(
            stocked, create_df(spark, FAVORITE_CHANGES, changes), stocked.catalog()
        )
    expected_state, expected_outcomes = replay_favorites(INITIAL, changes, CATALOG)
    assert_rows_equal(
        outcomes_df.select("seq", "outcome", "imdb_id"),
        [row[:3] for row in expected_outcomes],
    )
    assert_rows_equal(stocked.favorites.read(), expected_state)
    assert replay_spy.call_args.args[0].filter("email = 'hot'").isEmpty()


@pytest.mark.parametrize("op", ["add", "delete"])
def test_bulk_adds_and_deletes_match_sequential_replay_and_are_idempotent(
    spark, stocked, op
):
    expected_state, expected_outcomes = replay_favorites(
        INITIAL, [change for change in CHANGES if change["op"] == op], CATALOG
    )
    changes_df = create_df(spark, FAVORITE_CHANGES, CHANGES)
    for _ in range(2):
        if op == "add":
            outcomes_df = jobs.apply_adds(
                stocked, changes_df, stocked.catalog(), "monday"
            )
        else:
            outcomes_df = jobs.apply_deletes(stocked, changes_df, "monday")
        assert_rows_equal(
            outcomes_df.select("seq", "outcome", "imdb_id"),
            [row[:3] for row in expected_outcomes],
        )
        assert_rows_equal(stocked.favorites.read(), expected_state)


def test_stream_with_out_of_order_and_duplicate_changes_matches_sequential_replay(
    stocked, folder
):
    feed = Feed(folder / "changes", FAVORITE_CHANGES)
    batches = [CHANGES[:500], CHANGES[500:960], CHANGES[960:]]
    run_stream_with_crashes(
        lambda: maintain_favorites(stocked, feed),
        feed,
        stocked.checkpoint("favorites"),
        batches,
    )
    assert_rows_equal(
        stocked.favorites.read(), replay_favorites(INITIAL, CHANGES, CATALOG)[0]
    )


@pytest.mark.parametrize("failing", ["favorites", "favorites_journal"])
def test_stream_recovers_from_failure_between_table_commits(
    stocked, folder, monkeypatch, failing
):
    feed = Feed(folder / "changes.parquet", FAVORITE_CHANGES)
    write_parquet(feed.location.path, FAVORITE_CHANGES, CHANGES)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is down"
    ):
        patch.setattr(
            getattr(stocked, failing).versions,
            "new",
            Mock(side_effect=OSError("storage is down")),
        )
        maintain_favorites(stocked, feed).awaitTermination()
    maintain_favorites(stocked, feed).awaitTermination()
    expected_state, expected_outcomes = replay_favorites(INITIAL, CHANGES, CATALOG)
    assert_rows_equal(stocked.favorites.read(), expected_state)
    expected_journal = [
        (seq, imdb_id)
        for seq, outcome, imdb_id, _ in expected_outcomes
        if outcome != "invalid"
    ]
    assert_rows_equal(
        stocked.favorites_journal.read().select("seq", "imdb_id"), expected_journal
    )


def test_load_isolates_invalid_files_and_rows(stocked, folder, tmp_path):
    (tmp_path / "movies.csv").write_text(
        'email,imdbID,Title\nhot,t1,Old\nhot,t1,"New, too"\n,t2,No owner\nHOT,t9,\n'
    )
    (tmp_path / "series.csv").write_text("email,Title\nhot,No id\n")
    report = jobs.load_favorites(
        stocked, {"movies": folder / "movies.csv", "series": folder / "series.csv"}
    )
    assert report.files["movies"] == report.overall == LineCounts(succeeded=3, failed=1)
    assert "lacks the column imdb_id" in report.files["series"].error
    unchanged = [row for row in INITIAL if row[1:3] != ("hot", "t1")]
    assert_rows_equal(
        stocked.favorites.read(),
        [*unchanged, ("movies", "hot", "t1", "New, too"), ("movies", "HOT", "t9", "")],
    )


def test_only_valid_likes_are_stored_and_published_exactly_once(spark, stocked):
    likes = [
        ("hot", "t1"),
        ("new", "t2"),
        ("new", "t2"),
        ("new", "t3"),
        ("new", "t9"),
        ("", "t1"),
    ]
    common = {"route": "like", "received_at": at(seconds=1.5), "content_type": "movies"}
    rows = [
        {"request_id": i, "user_id": user, "item_id": item, **common}
        for i, (user, item) in enumerate(likes)
    ]
    for _ in range(2):
        outcomes_df = jobs.like_items(
            stocked, create_df(spark, API_REQUESTS, rows), stocked.catalog(), "monday"
        )
        assert to_tuples(
            outcomes_df.orderBy("request_id").select("outcome", "is_new")
        ) == [
            ("liked", False),
            ("liked", True),
            ("liked", False),
            ("no_title", None),
            ("not_found", None),
            ("invalid", None),
        ]
    assert_rows_equal(
        stocked.favorites.read(), [*INITIAL, ("movies", "new", "t2", "C+")]
    )
    records = sorted(to_tuples(stocked.streams.feed(ACTIVITY_STREAM).read()))
    assert [key for _, _, key, _ in records] == ["hot", "new", "new"]
    assert json.loads(records[0][3]) == {
        "event_type": "movies_likes",
        "user_id": "hot",
        "time": "2025-03-01T00:00:01.500000",
        "imdbID": "t1",
        "title": "A B",
        "action": "like",
        "source": "frontend",
    }


@pytest.mark.usefixtures("either_plan")
def test_pagination_covers_all_favorites(spark):
    ids = [f"t{i:03d}" for i in range(95)]
    favorites_df = create_df(
        spark, FAVORITES, [("movies", "hot", imdb_id, "") for imdb_id in reversed(ids)]
    )
    users_df = create_df(
        spark,
        "email string, content_type string",
        [("hot", "movies"), ("hot", "series")],
    )
    pages_df = favorites.paginate_favorites(
        favorites_df, users_df, page_size=40
    ).select("content_type", "page", "imdb_ids")
    assert_rows_equal(
        pages_df,
        [
            ("movies", 1, ids[:40]),
            ("movies", 2, ids[40:80]),
            ("movies", 3, ids[80:]),
            ("series", 1, []),
        ],
    )
    expected_lists = [
        ("movies", "hot", 95, ids, ["Unknown"] * 95),
        ("series", "hot", 0, [], []),
    ]
    assert_rows_equal(favorites.list_favorites(favorites_df, users_df), expected_lists)

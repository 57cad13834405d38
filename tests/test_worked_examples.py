"""Tests on a small synthetic archive, with hand-computed results covering ties, nulls and unmatched lookups."""

import json
from decimal import Decimal
from unittest.mock import Mock

import pytest

from reelspark.jobs.activity import refresh_dashboard
from reelspark.jobs.favorites import like_items
from reelspark.plans.inputs import Inputs
from reelspark.schemas import API_REQUESTS
from reelspark.streaming.events import deliver_to_lake
from reelspark.warehouse import ACTIVITY_STREAM
from tests.support import assert_rows_equal, at, write_archive

ANN, BO = "ann@x.test", "bo@x.test"
EPOCH = int(at().timestamp())


def _make_raw_lines(*rows: dict) -> list[dict]:
    return [
        {"line_no": line_no, "delivery": 1, **row} for line_no, row in enumerate(rows)
    ]


def _make_request(
    request_id: int, route: str, content_type: str | None = "movies", **fields
) -> dict:
    return {
        "request_id": request_id,
        "received_at": at(),
        "route": route,
        "content_type": content_type,
        **fields,
    }


def _make_stream_record(
    seq_no: int, event_type: str, user_id: str | None, **fields
) -> tuple:
    return (
        seq_no,
        at(hours=seq_no),
        "key",
        json.dumps({"event_type": event_type, "user_id": user_id, **fields}).encode(),
    )


TABLES = {
    "raw_movies": _make_raw_lines(
        {"imdb_id": "m2", "title": "Zero", "genre": "Noir"},
        {
            "imdb_id": "m2",
            "title": "Tide",
            "genre": "Drama",
            "poster": "N/A",
            "imdb_rating": "NaN",
        },
        {
            "imdb_id": "m1",
            "title": "Tide",
            "genre": " Drama,N/A,Drama",
            "poster": "p1",
            "imdb_rating": "7.25",
        },
        {"imdb_id": "m0", "title": "TIDE"},
        {"imdb_id": "N/A", "plot": "Nameless."},
        {"title": "No id"},
        {},
    ),
    "raw_series": _make_raw_lines(
        {
            "imdb_id": "s1",
            "item_id": "i1",
            "title": "Dune Sea",
            "total_seasons": "3.0",
            "imdb_rating": "8.1",
        },
        {"imdb_id": "s2", "item_id": "NA"},
        {"imdb_id": "n/a", "item_id": "i3"},
    ),
    "external_catalog": [
        {"title": " FOG", "title_type": "movie", "response": "True"},
        {"title": "tid", "title_type": "series", "response": "true"},
    ],
    "api_requests": [
        _make_request(1, "lookup_id", item_id="m2"),
        _make_request(2, "lookup_id", item_id=" m2"),
        _make_request(3, "lookup_id", "series", item_id="i1"),
        _make_request(4, "lookup_id", None),
        _make_request(5, "lookup_title", title="Tide"),
        _make_request(6, "lookup_title", title="tide "),
        _make_request(7, "lookup_title", title=""),
        _make_request(8, "search", "movie", title=" tIDe"),
        _make_request(9, "search", "movies", title="Tide"),
        _make_request(10, "login", user_id=ANN, auth_ok=True),
        _make_request(
            11, "login", user_id=" Ann@x.test", auth_ok=True, received_at=at(days=-1)
        ),
        _make_request(12, "signup", user_id="ann"),
        _make_request(13, "signup"),
        _make_request(14, "similar", item_id="m1", num_results=1),
        _make_request(15, "similar", item_id="m1", num_results=101),
        _make_request(16, "similar", "series", item_id="i1"),
        _make_request(17, "like", user_id="new", item_id="m1"),
        _make_request(18, "like", user_id="new", item_id="N/A"),
        _make_request(
            19, "create_event", user_id="u4", item_id="m1", received_at=at(seconds=0.9)
        ),
        _make_request(20, "create_event", user_id="u4", item_id="m0", event_type=""),
        _make_request(21, "create_event", "movie", user_id="u4", item_id="m0"),
        _make_request(22, "logout"),
    ],
    "favorite_imports": [
        (1, "movies", ANN, "m1", "Old"),
        (2, "movies", ANN, "m1", None),
        (3, "series", ANN, "m1", "Tide"),
        (4, "movies", BO, "m2", "Own"),
        (5, "movies", "", "m2", "Tide"),
    ],
    "like_imports": [
        {"line_no": 1, "content_type": "movies", "imdb_id": "m1"},
        {"line_no": 2, "content_type": "movies"},
    ],
    "interactions": [
        *(
            (user, item, time, "movies")
            for user, item, time in [
                ("u1", "m1", "1"),
                ("u1", "x", "2"),
                ("u3", "x", "1"),
            ]
        ),
        *(("u2", item, "5", "movies") for item in ("m1", "x", "x")),
    ],
    "activity_stream": [
        _make_stream_record(
            1,
            "movies_likes",
            ANN,
            imdbID="m1",
            title="Tide",
            time="2025-02-30T00:00:00",
        ),
        _make_stream_record(
            2,
            "movies_likes",
            ANN,
            imdbID="m1",
            title="Tide",
            time="2025-03-09T00:00:00Z",
        ),
        _make_stream_record(3, "movies_likes", "ANN@x.test", imdbID="m2", title="Tide"),
        _make_stream_record(4, "movies_likes", None, imdbID="x", title="Lost"),
        _make_stream_record(5, "movies_search", "anonymous", query="Fog"),
        _make_stream_record(6, "movies_search", None, query="fog "),
        _make_stream_record(7, "movies_search", None, query="tid"),
        _make_stream_record(8, "series_search", None, query="tid"),
        _make_stream_record(9, "User_Login", ANN),
    ],
    "status_log": [
        ("app", "app", "Cloud::Stack", "CREATE_IN_PROGRESS", at()),
        ("app", "app", "Cloud::Stack", "CREATE_COMPLETE", at(seconds=99)),
        ("app", "db", "Table", "CREATE_IN_PROGRESS", at()),
        ("app", "db", "Table", "CREATE_COMPLETE", at(seconds=2.005)),
        ("app", "db", "Table", "CREATE_FAILED", at(seconds=2.005)),
        ("app", None, None, "CREATE_IN_PROGRESS", at(seconds=1)),
        ("app", None, None, "CREATE_COMPLETE", at()),
        ("app", "unfinished", "Queue", "CREATE_IN_PROGRESS", at()),
    ],
}

# Maps each query name to the columns to compare and the expected rows.
EXPECTED = {
    "lookup_by_id": (
        "request_id found title",
        [(1, True, "Tide"), (2, False, None), (3, False, None), (4, False, None)],
    ),
    "lookup_by_title": (
        "request_id found imdb_id",
        [(5, True, "m0"), (6, False, None), (7, False, None)],
    ),
    "resolve_title_id": (
        "request_id imdb_id candidates",
        [(5, "m1", 2), (6, None, 0), (7, None, 0)],
    ),
    "search_exact": ("request_id imdb_id title matches", [(8, "m0", "TIDE", 3)]),
    "search_miss_report": (
        "content_type search_text searches uniq_users in_external",
        [("movies", "fog", 2, 1, True), ("series", "tid", 1, 0, False)],
    ),
    "request_validation": (
        "request_id errors routed_to",
        [
            (request_id, [], "movies")
            for request_id in (1, 2, 5, 6, 8, 14, 17, 18, 19, 20)
        ]
        + [
            (3, [], "series"),
            (9, [], "series"),
            (16, [], "series"),
            (10, [], None),
            (11, [], None),
        ]
        + [
            (4, ["content_type", "item_id"], None),
            (7, ["title"], None),
            (12, ["user_id"], None),
        ]
        + [
            (13, ["user_id"], None),
            (15, ["num_results"], None),
            (21, ["content_type"], None),
            (22, ["route"], None),
        ],
    ),
    "user_normalization": (
        "email username requests spellings first_seen",
        [(ANN, "ann", 2, 2, at(days=-1))],
    ),
    "account_rejections": ("request_id reason", [(12, "malformed"), (13, "missing")]),
    "load_summary": (
        "loader content_type succeeded failed",
        [
            ("favorites", "movies", 3, 1),
            ("favorites", "series", 1, 0),
            ("favorites", "all", 4, 1),
        ]
        + [("likes", "movies", 1, 1), ("likes", "all", 1, 1), ("all", "all", 5, 2)],
    ),
    "resource_creation_times": (
        "resource_id resource_type duration_s succeeded rank",
        [
            ("db", "Table", Decimal("2.01"), False, 1),
            ("Unknown", "Unknown", Decimal(-1), True, 2),
        ],
    ),
    "title_cards": (
        "imdb_id title rating poster",
        [
            ("m0", "TIDE", "N/A", None),
            ("m1", "Tide", "7.3", "p1"),
            ("m2", "Tide", "N/A", None),
        ]
        + [("N/A", "Unknown", "N/A", None), ("s1", "Dune Sea", "8.1", None)],
    ),
    "catalog_cleaning_audit": (
        "stage_no stage row_count dropped",
        [
            (1, "read", 7, 0),
            (2, "not_empty", 6, 1),
            (3, "valid_imdb_id", 5, 1),
            (4, "stored", 4, 1),
            (1, "read", 3, 0),
        ]
        + [
            (2, "not_empty", 3, 0),
            (3, "valid_item_id", 2, 1),
            (4, "valid_imdb_id", 1, 1),
            (5, "stored", 1, 0),
        ],
    ),
    "catalog_orphan_references": (
        "content_type imdb_id favorite_rows interaction_rows like_rows",
        [("series", "m1", 1, 0, 0), ("movies", "x", 0, 4, 1)],
    ),
    "movies_served_scan": (
        "imdb_id imdb_rating",
        [("m0", ""), ("m1", "7.25"), ("m2", ""), ("N/A", "")],
    ),
    "series_served_scan": (
        "imdb_id plot imdb_rating total_seasons",
        [("s1", "", "8.1", "3")],
    ),
    "favorites_with_posters": (
        "email title in_catalog poster",
        [
            (ANN, "Unknown", True, "p1"),
            (ANN, "Tide", False, None),
            (BO, "Own", True, None),
        ],
    ),
    "favorite_counts": (
        "email movie_count series_count",
        [(ANN, 1, 1), (" Ann@x.test", 0, 0)],
    ),
    "likes_favorites_reconciliation": (
        "content_type imdb_id both_users like_only_users favorite_only_users",
        [
            ("movies", "m1", 1, 0, 0),
            ("movies", "m2", 0, 1, 1),
            ("series", "m1", 0, 0, 1),
        ],
    ),
    "top_titles_by_genre": (
        "genre rank imdb_id uniq_users",
        [("Drama", 1, "m1", 1), ("Drama", 2, "m2", 1)],
    ),
    "user_activity_summary": (
        "account logins searches likes other_events first_at last_at",
        [
            (ANN, 0, 0, 3, 1, at(hours=1), at(days=8)),
            ("anonymous", 0, 1, 0, 0, at(hours=5), at(hours=5)),
        ],
    ),
    "like_to_dashboard": (
        "content_type rank title uniq_users new_users",
        [("movies", 1, "Tide", 3, 1)],
    ),
    "interactions_record": (
        "request_id event_type event_id session_id",
        [
            (19, "VIEW", f"u4_m1_{EPOCH}", f"session_u4_{EPOCH}"),
            (20, "", f"u4_m0_{EPOCH}", f"session_u4_{EPOCH}"),
        ],
    ),
    "item_features_import": (
        "item_id title genres",
        [
            ("m0", "TIDE", []),
            ("m1", "Tide", ["Drama"]),
            ("m2", "Zero", ["Drama", "Noir"]),
        ]
        + [("N/A", "", []), ("i1", "Dune Sea", [])],
    ),
    "recommendation_responses": (
        "request_id success result_count item_ids top_score",
        [
            (14, True, 1, ["x"], 0.8 * 2 / 6**0.5),
            (15, False, None, None, None),
            (16, True, 0, [], None),
        ],
    ),
    "recommender_retrain": (
        "item_id rank similar_item_id score previous_rank",
        [("m1", 1, "x", 0.8 * 2 / 3, 1), ("m1", 2, "m0", 0.8 / 3**0.5, None)]
        + [("x", 1, "m1", 0.8 * 2 / 3, 1), ("m0", 1, "m1", 0.8 / 3**0.5, None)],
    ),
    "recommender_holdout_evaluation": (
        "method test_users hits mrr",
        [("similarity", 2, 2, 1.0), ("popular", 2, 2, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_ahead):
    return run_ahead(
        spark,
        write_archive(tmp_path_factory.mktemp("example"), **TABLES),
        "test_query_gives_the_rows",
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_gives_the_rows(results, name):
    columns, expected_rows = EXPECTED[name]
    assert_rows_equal(results[name].result().select(columns.split()), expected_rows)


def test_like_reaches_dashboard_exactly_once_despite_failures_and_retries(
    spark, warehouse, tmp_path, monkeypatch
):
    inputs = Inputs(spark, write_archive(tmp_path / "archive", **TABLES))
    lake_class = type(warehouse.lake)
    original_deliver = type(warehouse.lake).deliver

    def run_like_job() -> None:
        like_items(warehouse, inputs.requests("like"), inputs.catalog(), batch="monday")

    def run_lake_delivery() -> None:
        deliver_to_lake(
            warehouse, warehouse.streams.feed(ACTIVITY_STREAM), every_s=None
        ).awaitTermination()

    def deliver_then_fail(*args) -> None:
        original_deliver(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            type(warehouse.streams), "append", Mock(side_effect=OSError("stopped"))
        )
        run_like_job()
    assert warehouse.favorites.read().count() == 1
    run_like_job()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(lake_class, "deliver", deliver_then_fail)
        run_lake_delivery()
    run_like_job()
    run_lake_delivery()

    assert_rows_equal(warehouse.favorites.read(), [("movies", "new", "m1", "Tide")])
    assert_rows_equal(
        warehouse.lake.events().select("user_id", "imdb_id"), [("new", "m1")]
    )
    assert_rows_equal(
        refresh_dashboard(warehouse, "movies"), [("movies", 1, "Tide", 1)]
    )

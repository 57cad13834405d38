"""Run every query against two generated archives: one with edge-case rows and one with empty tables.

All rows are synthetic. Values are sampled from small pools to produce duplicate and colliding keys, and each pool is
skewed toward one hot value.
"""

import json
import random

import pytest

from reelspark import schemas
from reelspark.operators.scale.ordered import SMALL_GROUP_SETTING
from reelspark.operators.scale.tiles import TILE_SIDE_SETTING
from reelspark.plans.index import all_queries
from tests.support import assert_matches_sql, at, get_reference_sql, write_archive

QUERIES = all_queries()
IDS = [
    "tt1",
    *(f"tt{i}" for i in range(2, 25)),
    " tt1",
    "a#1",
    "é/x",
    "🌙",
    "\uffee",
    "N/A",
    "na",
    "NA",
    "",
    None,
]
USERS = [
    "a@x.test",
    *(f"u{i}@x.test" for i in range(12)),
    " A@X.test\xa0",
    "@.",
    "anonymous",
    " ",
    "",
    None,
]
TITLES = [
    "The Sea",
    "the sea",
    " THE SEA\t",
    "Sea",
    "Séa",
    "100% _",
    "A+B",
    'Say "Hi", \\',
    "Ann Lee",
    "?",
    "N/A",
    "",
    None,
]
PEOPLE = [
    "Ann Lee",
    "ann-lee, Bo Ray",
    "Bo Ray,, N/A",
    "Cy",
    "Dé Wu, Cy",
    "N/A",
    "",
    None,
]
NUMBERS = [
    "8.1",
    "8.15",
    " 7 ",
    "1e1",
    "-0.04",
    ".5",
    "3.00005",
    "NaN",
    "Infinity",
    "7,5",
    "1e39",
    "N/A",
    "",
    None,
]
TIMES = [
    "2025-03-09T02:30:00",
    "2025-03-01T00:59:59.999999Z",
    "2025-02-30T00:00:00",
    "03/09/2025",
    "",
    None,
]
ROUTES = [
    "search",
    "lookup_id",
    "lookup_title",
    "like",
    "favorites",
    "similar",
    "recommend",
    "create_event",
    "signup",
]
EVENT_TYPES = [
    "movies_likes",
    "series_likes",
    "movies_search",
    "series_search",
    "user_login",
    "user_signup",
]
VALUE_POOLS = {
    **dict.fromkeys(["imdb_id", "item_id"], IDS),
    **dict.fromkeys(["email", "user_id"], USERS),
    **dict.fromkeys(["director", "actors"], PEOPLE),
    **dict.fromkeys(schemas.NUMERIC_FIELDS, NUMBERS),
    **dict.fromkeys(
        ["received_at", "requested_at", "arrived_at"],
        [at(minutes=15 * step) for step in range(120)],
    ),
    "title": TITLES,
    "genre": [
        "Drama",
        "Drama, Comedy",
        " drama,\xa0Comedy,Comedy",
        "Sci-Fi,N/A",
        "N/A",
        "",
        None,
    ],
    "plot": [
        "Bo Ray sails to Port Ember.",
        'A "sea",\r\nthe sea\\',
        "word " * 790 + "Dé Wu",
        " ",
        "N/A",
        "",
        None,
    ],
    "content_type": ["movies", "movies", "series", "series", "movie", "Movies", ""],
    "title_type": ["movie", "series", "Movies", None],
    "response": ["True", "False", "true", None],
    "delivery": [1, 2, 7],
    "op": ["add", "delete", "delete", "ADD", None],
    "epoch_s": ["5", "0", "-3", " +7 ", "9", "1.5", "9223372036854775808", "", None],
    "route": [*ROUTES, "login", "chat", "unknown"],
    "num_results": [None, 0, 1, 3, 100, 101],
    "auth_ok": [True, False, None],
    "event_type": [*EVENT_TYPES, "Movies_Likes", "promo/click", "", None],
    "body": [
        *(
            json.dumps({"message": m})
            for m in ["sea", "Bo Ray?", "word cy", "???", "\xa0", 7, ["a"]]
        ),
        '{"mess',
        None,
    ],
    "stack_name": ["web", "db"],
    "resource_id": ["web", "db", "Unknown", "é", "Queue", None],
    "resource_type": ["Cloud::Queue", "Cloud::Stack", None],
    "resource_status": [
        "CREATE_IN_PROGRESS",
        "CREATE_COMPLETE",
        "CREATE_FAILED",
        "UPDATE_COMPLETE",
        None,
    ],
    "logged_at": [at(milliseconds=5 * step) for step in (3, 0, 1, 2, 400)],
    "text": ["one\xa0two\x1fthree", "w " * 1481, " \n", "", None],
}


@pytest.fixture(scope="module")
def odd_archive(tmp_path_factory) -> str:
    rng = random.Random(23)

    def sample_skewed(pool: list):
        return pool[0] if rng.random() < 1 / 4 else rng.choice(pool)

    def make_rows(schema, count: int, **generators) -> list[dict]:
        def make_value(name: str, index: int):
            return (
                generators[name](index)
                if name in generators
                else sample_skewed(VALUE_POOLS.get(name, ["x", " ", "N/A", "", None]))
            )

        rows = [
            {name: make_value(name, index) for name in schema.names}
            for index in range(count)
        ]
        return rng.sample(rows, count)

    def make_unique_id(index: int) -> int:
        return 3 * index - 100

    def make_payload(_: int) -> bytes:
        pools = {
            "event_type": VALUE_POOLS["event_type"],
            "user_id": USERS,
            "time": TIMES,
            "imdbID": IDS,
            "title": TITLES,
        }
        fields = {
            name: sample_skewed([*pool, 7])
            for name, pool in {**pools, "query": PEOPLE}.items()
            if rng.random() < 0.95
        }
        valid_json = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        ).encode()
        return rng.choice(
            [valid_json] * 20
            + [
                valid_json[:-1],
                valid_json * 2,
                b"[" + valid_json + b"]",
                valid_json + b"\xff",
                b"",
            ]
        )

    changes = make_rows(
        schemas.FAVORITE_CHANGES,
        300,
        seq=make_unique_id,
        title=lambda _: sample_skewed([*TITLES, "The%20Sea", "S%C3%A9a", "%C3"]),
    )
    fragments = make_rows(
        schemas.REPLY_FRAGMENTS,
        2000,
        request_id=lambda index: make_unique_id(index // 2),
        fragment_no=lambda index: index % 7,
        chunk_bytes=lambda _: sample_skewed([None, None, b"", "é".encode(), b"\xc3"]),
    )
    vectors = [[rng.choice([-1.0, 0.0, 1.0]) for _ in range(64)] for _ in range(30)]
    vectors += [[0.0] * 64, [1.0], [None] * 64, None]
    return write_archive(
        tmp_path_factory.mktemp("odd archive"),
        raw_movies=make_rows(schemas.RAW_MOVIES, 90, line_no=make_unique_id),
        raw_series=make_rows(schemas.RAW_SERIES, 50, line_no=make_unique_id),
        external_catalog=make_rows(schemas.EXTERNAL_CATALOG, 25),
        favorite_imports=make_rows(
            schemas.FAVORITE_IMPORTS, 200, line_no=make_unique_id
        ),
        favorite_changes=changes + changes[:40],
        like_imports=make_rows(schemas.LIKE_IMPORTS, 300, line_no=make_unique_id),
        interactions=make_rows(schemas.INTERACTION_LINES, 120),
        api_requests=make_rows(
            schemas.API_REQUESTS,
            1200,
            request_id=make_unique_id,
            content_type=lambda _: sample_skewed([*VALUE_POOLS["content_type"], None]),
        ),
        reply_fragments=fragments + fragments[:500],
        event_envelopes=make_rows(
            schemas.EVENT_ENVELOPES,
            60,
            envelope_id=make_unique_id,
            data_json=lambda _: sample_skewed(VALUE_POOLS["body"]),
        ),
        activity_stream=make_rows(
            schemas.STREAM_RECORDS,
            700,
            sequence_no=make_unique_id,
            partition_key=str,
            payload=make_payload,
        ),
        status_log=make_rows(schemas.STATUS_LOG, 90),
        documents=make_rows(schemas.DOCUMENTS, 12, doc_id=make_unique_id),
        embeddings=make_rows(
            schemas.EMBEDDINGS,
            70,
            vec_id=make_unique_id,
            embedding=lambda _: sample_skewed(vectors),
        ),
    )


@pytest.fixture(scope="module")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def odd_results(spark, odd_archive, run_ahead):
    """Run the queries with group and tile splitting forced and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(SMALL_GROUP_SETTING, 1)
    session.conf.set(TILE_SIDE_SETTING, 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return run_ahead(
        session, odd_archive, "test_query_copes_with_odd_rows_and_split_groups"
    )


@pytest.fixture(scope="module")
def empty_results(spark, empty_archive, run_ahead):
    return run_ahead(spark, empty_archive, "test_query_copes_with_empty_tables")


@pytest.mark.parametrize("name", QUERIES)
def test_query_copes_with_odd_rows_and_split_groups(odd_results, odd_archive, name):
    result = odd_results[name].result()
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result, reference_sql, odd_archive)
    else:
        assert result.num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_copes_with_empty_tables(empty_results, empty_archive, name):
    result = empty_results[name].result()
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result, reference_sql, empty_archive)
    else:
        assert result.num_rows == 0

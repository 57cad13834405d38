"""Tests for title search against a brute-force scan of the catalog. All titles are synthetic."""

import random

import pytest

from reelspark.operators import search
from reelspark.schemas import API_REQUESTS, EXTERNAL_CATALOG
from tests.support import assert_rows_equal, create_df

CATALOG_SCHEMA = (
    "content_type string, imdb_id string, title string, release_year string"
)


def _make_search_requests(spark, queries: list[tuple]):
    rows = [
        {
            "request_id": i,
            "route": "search",
            "content_type": content_type,
            "title": text,
        }
        for i, (content_type, text) in enumerate(queries)
    ]
    return create_df(spark, API_REQUESTS, rows)


@pytest.fixture(scope="module")
def case(spark):
    """Generate titles from a small alphabet so queries of every length have frequent, overlapping, repeated matches."""
    rng = random.Random(8)
    texts = [
        "".join(
            rng.choices("aaAb %_é🌙", k=rng.choice([0, 1, 2, 3, 5, 9, 17, 40, 300]))
        )
        for _ in range(200)
    ]
    titles = [
        (rng.choice(["movies", "series"]), f"tt{i}", text, "")
        for i, text in enumerate(texts + ["Aab"] * 100)
    ]
    slices = [
        (text, rng.choice([0, 0, 1, 4]), rng.choice([1, 2, 3, 4, 7, 8, 16, 33, 300]))
        for text in texts * 2
    ]
    queries = [
        (rng.choice(["movie", "series", "show"]), f"\t{text[i : i + n].upper()} ")
        for text, i, n in slices
    ]

    matches = {}
    for request_id, (content_type, query) in enumerate(queries):
        if query_key := query.strip().lower():
            keys = [
                (row, row[2].strip().lower())
                for row in titles
                if (row[0] == "movies") == (content_type == "movie")
            ]
            tiered_matches = [
                (row[1], row[2], 2 - key.startswith(query_key) - (key == query_key))
                for row, key in keys
                if query_key in key
            ]
            matches[request_id] = sorted(tiered_matches)
    return (
        search.get_search_queries(_make_search_requests(spark, queries)),
        create_df(spark, CATALOG_SCHEMA, titles),
        matches,
    )


@pytest.mark.parametrize(
    ("operator", "worst_tier", "limit"),
    [(search.search_prefix, 1, 5), (search.search_contains, 2, 10)],
)
def test_search_returns_lowest_matching_ids(case, operator, worst_tier, limit):
    queries, catalog, matches = case
    expected = [
        (request_id, rank, imdb_id, title)
        for request_id, candidates in matches.items()
        for rank, (imdb_id, title, _) in enumerate(
            [m for m in candidates if m[2] <= worst_tier][:limit], start=1
        )
    ]
    assert_rows_equal(operator(queries, catalog), expected)


def test_tiered_search_returns_match_from_best_tier(case):
    queries, catalog, matches = case
    best_matches = {
        request_id: min(candidates, key=lambda match: match[2], default=(None, None, 3))
        for request_id, candidates in matches.items()
    }
    expected = [
        (request_id, (*search.TIERS, "none")[tier], imdb_id, title)
        for request_id, (imdb_id, title, tier) in best_matches.items()
    ]
    assert {row[1] for row in expected} == {"exact", "prefix", "contains", "none"}
    assert_rows_equal(search.search_tiered(queries, catalog), expected)


def test_external_catalog_takes_precedence_over_internal_catalog(spark):
    def make_response(title: str, response: str, imdb_id: str | None) -> dict:
        return {
            "title": title,
            "title_type": "movie",
            "response": response,
            "imdb_id": imdb_id,
        }

    responses = [
        make_response("Both", "True", None),
        make_response("BOTH ", "True", "x2"),
        make_response("Own", "true", "x3"),
        make_response("Bare", "True", None),
    ]
    catalog = create_df(
        spark,
        CATALOG_SCHEMA,
        [("movies", "tt1", "Both", "1999"), ("movies", "tt2", "Our Own", "2001")],
    )
    queries = [
        ("movie", "both"),
        ("movie", "own"),
        ("movies", "both"),
        ("movie", " "),
        (None, "both"),
        ("movie", "bare"),
    ]
    assert_rows_equal(
        search.search_with_fallback(
            _make_search_requests(spark, queries),
            create_df(spark, EXTERNAL_CATALOG, responses),
            catalog,
        ),
        [
            (0, "external", "x2", "BOTH ", None),
            (1, "catalog", "tt2", "Our Own", "2001"),
            (2, "not_found", None, None, None),
            (3, "invalid", None, None, None),
            (4, "invalid", None, None, None),
            (5, "external", None, "Bare", None),
        ],
    )

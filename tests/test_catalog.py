"""Tests for catalog loads, refreshes and streaming upserts. All titles are synthetic."""

import pytest

from reelspark.jobs.catalog import load_delivery, refresh_catalog, upsert_titles
from reelspark.schemas import RAW_MOVIES, RAW_SERIES
from reelspark.sources.csv_files import read_csv
from reelspark.sources.feeds import Feed
from reelspark.streaming.catalog import maintain_catalog
from tests.support import assert_rows_equal, run_stream_with_crashes, create_df

MOVIES_CSV = '''Title,imdbID,Year,imdbRating,Plot
First cut,tt1,1999,N/A,
,,,,
No id,,2000,5,
" Final, ""cut""",tt1,,8.5,"two
lines \\"
Placeholder,N/A,2001,NaN,
'''

SERIES_CSV = """Title,ITEM_ID,TotalSeasons,Error
Kept,tt5,3.0,Timeout
Dropped,n/a,1,
Lower,na,,
Padded, N/A,,
"""


def test_movie_load_keeps_last_row_per_id_and_exports_all_valid_rows(
    warehouse, folder, tmp_path
):
    (tmp_path / "movies.csv").write_text(MOVIES_CSV)
    for _ in range(2):
        report = load_delivery(warehouse, "movies", folder / "movies.csv")
        assert report.row_counts == {"read": 5, "not_empty": 4, "valid_imdb_id": 3}
        assert [row.imdb_id for row in report.sample] == ["tt1", "tt1", "N/A"]
        assert_rows_equal(
            warehouse.catalog().select(
                "item_id", "title", "release_year", "imdb_rating", "plot", "awards"
            ),
            [
                ("tt1", ' Final, "cut"', "", 8.5, "two\nlines \\", ""),
                ("N/A", "Placeholder", "2001", None, "", ""),
            ],
        )
        export_df = read_csv(warehouse.item_export("movies"))
        assert export_df.columns == ["item_id", "title", "genre", "release_year"]
        assert export_df.count() == read_csv(warehouse.corpus).count() == 3


def test_series_load_drops_only_exact_placeholders_and_preserves_existing_rows(
    spark, warehouse, folder, tmp_path
):
    upsert_titles(
        warehouse,
        {
            "series": create_df(
                spark, RAW_SERIES, [{"line_no": 1, "imdb_id": "tt9", "item_id": "x"}]
            )
        },
    )
    (tmp_path / "series.csv").write_text(SERIES_CSV)
    report = load_delivery(warehouse, "series", folder / "series.csv")
    assert report.row_counts == {
        "read": 4,
        "not_empty": 4,
        "valid_item_id": 3,
        "valid_imdb_id": 3,
    }
    assert_rows_equal(
        warehouse.catalog().select("imdb_id", "title", "total_seasons", "rated"),
        [
            ("tt5", "Kept", 3.0, None),
            ("na", "Lower", None, None),
            (" N/A", "Padded", None, None),
            ("tt9", "", None, None),
        ],
    )


def test_load_fails_without_any_id_column(warehouse, folder, tmp_path):
    (tmp_path / "movies.csv").write_text("Title\nNameless\n")
    with pytest.raises(ValueError, match="neither"):
        load_delivery(warehouse, "movies", folder / "movies.csv")


def test_refresh_replaces_entire_rows_and_is_idempotent(spark, warehouse):
    def make_batch(*movies: dict) -> dict:
        rows = [{"line_no": line_no, **movie} for line_no, movie in enumerate(movies)]
        return {
            "movies": create_df(spark, RAW_MOVIES, rows),
            "series": create_df(spark, RAW_SERIES, []),
        }

    upsert_titles(
        warehouse,
        make_batch({"imdb_id": "a"}, {"imdb_id": "b", "plot": "Old"}, {"imdb_id": "c"}),
    )
    updates = make_batch(
        {"imdb_id": "b"},
        {"imdb_id": "c", "plot": "", "metascore": "N/A"},
        {"imdb_id": "d"},
    )
    assert_rows_equal(
        refresh_catalog(warehouse, updates).select("imdb_id", "merge_action", "plot"),
        [
            ("a", "kept", ""),
            ("b", "updated", ""),
            ("c", "unchanged", ""),
            ("d", "inserted", ""),
        ],
    )
    assert_rows_equal(
        refresh_catalog(warehouse, updates).groupBy("merge_action").count(),
        [("kept", 1), ("unchanged", 3)],
    )


def test_stream_counts_late_row_without_overwriting_newer_version(warehouse, folder):
    def make_row(line_no: int, imdb_id: str | None) -> dict:
        return {"line_no": line_no, "imdb_id": imdb_id, "title": f"Line {line_no}"}

    feed = Feed(folder / "lines", RAW_MOVIES)
    batches = [
        [make_row(5, "a"), make_row(1, "b"), make_row(2, "b")],
        [make_row(3, "a"), make_row(9, "b"), make_row(10, None)],
    ]
    checkpoint = warehouse.checkpoint("catalog-movies")
    run_stream_with_crashes(
        lambda: maintain_catalog(warehouse, "movies", feed), feed, checkpoint, batches
    )
    stored_df = (
        warehouse.titles("movies")
        .read()
        .select("imdb_id", "line_no", "title", "versions")
    )
    assert_rows_equal(stored_df, [("a", 5, "Line 5", 2), ("b", 9, "Line 9", 3)])

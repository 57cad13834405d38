"""End-to-end tests that run the CLI commands in service setup order. All inputs are synthetic."""

import json

import pytest

from reelspark import schemas
from reelspark.cli import COMMANDS, main
from reelspark.sources.tables import VersionStore
from tests.support import assert_rows_equal, at, write_parquet

FILES = {
    "movies.csv": "imdbID,Title,Genre,Director\nm1,Glass Harbor,Drama,Ann Lee\nm2,Dry Season,Drama,Bo Ray\n",
    "series.csv": "imdbID,Title,Genre\ns1,Night Shift,Comedy\n",
    "favorites.csv": "email,imdbID,Title\na@x.test,m2,Dry Season\n",
    "likes.csv": "event_type,user_id,imdbID,time,title\nmovies_likes,b@x.test,m1,,Glass Harbor\n",
    "interactions.csv": "USER_ID,ITEM_ID,TIMESTAMP\na@x.test,m1,1\nb@x.test,m1,2\nb@x.test,m2,3\n",
}


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Provide a CLI runner that expands `@name` to a path under `tmp_path` and returns any saved output."""
    for name, content in FILES.items():
        (tmp_path / name).write_text(content)
    fields = {
        "received_at": at(),
        "user_id": "a@x.test",
        "item_id": "m1",
        "title": "harb",
    }
    fields["body"] = json.dumps({"message": "Who directed Dry Season?"})
    requests = [
        {
            "request_id": i,
            "route": route,
            "content_type": "movie" if route == "search" else "movies",
            **fields,
        }
        for i, route in enumerate(["search", "like", "similar", "recommend", "chat"])
    ]
    write_parquet(tmp_path / "requests.parquet", schemas.API_REQUESTS, requests)

    def run_command(command: str, exit_code: int = 0):
        name, *args = (
            str(tmp_path / token[1:]) if token.startswith("@") else token
            for token in command.split()
        )
        save_args = (
            ["--save", str(tmp_path / f"{name}-result")]
            if "--save" in COMMANDS[name][1]
            else []
        )
        assert (
            main([name, "--warehouse", warehouse.root.path, *args, *save_args])
            == exit_code
        )
        return spark.read.parquet(save_args[1]) if save_args else None

    for content_type in ("movies", "series"):
        run_command(
            f"load-catalog --content-type {content_type} --input @{content_type}.csv"
        )
    return run_command


def test_likes_propagate_to_dashboard(run, warehouse):
    assert_rows_equal(
        run("search --input @requests.parquet"), [(0, "contains", "m1", "Glass Harbor")]
    )
    run("load-favorites --movies @favorites.csv --series @absent.csv", exit_code=1)
    run("backfill-likes --movies @likes.csv --series @likes.csv")
    run("like --input @requests.parquet --batch monday")
    run("deliver --drain")
    assert_rows_equal(
        run("refresh-dashboard --content-type movies"),
        [("movies", 1, "Glass Harbor", 2)],
    )
    assert_rows_equal(warehouse.favorites.read().select("imdb_id"), [("m1",), ("m2",)])


def test_searches_propagate_to_consumers_and_hourly_counts(run, warehouse, tmp_path):
    response = {
        "title": "Harb",
        "title_type": "movie",
        "response": "True",
        "imdb_id": "x1",
    }
    write_parquet(tmp_path / "external.parquet", schemas.EXTERNAL_CATALOG, [response])
    results_df = run("search --input @requests.parquet --external @external.parquet")
    assert_rows_equal(results_df, [(0, "external", "x1", "Harb", None)])
    run("publish-visits --input @requests.parquet")
    assert_rows_equal(
        run("consume").select("user_id", "search_text"), [("a@x.test", "harb")]
    )
    run("follow-hours --drain")
    assert_rows_equal(warehouse.hourly_activity.read(), [("movies_search", at(), 1, 1)])


def test_different_jobs_may_use_the_same_batch_name(run, warehouse, tmp_path):
    change = (1, at(), "add", "movies", "a@x.test", "Dry%20Season", None)
    write_parquet(tmp_path / "changes.parquet", schemas.FAVORITE_CHANGES, [change])
    run("like --input @requests.parquet --batch monday")
    run("change-favorites --input @changes.parquet --batch monday")
    assert_rows_equal(warehouse.favorites.read().select("imdb_id"), [("m1",), ("m2",)])


def test_trained_models_serve_requests(run):
    run("train --content-type movies --interactions @interactions.csv")
    run("train --content-type series")
    assert_rows_equal(
        run("similar --input @requests.parquet").select("similar_item_id", "fallback"),
        [("m2", False)],
    )
    assert_rows_equal(
        run("recommend --input @requests.parquet").select("rank", "title"),
        [(1, "Dry Season")],
    )


def test_training_after_incremental_load_includes_all_titles(run, warehouse):
    run("load-catalog --content-type movies --input @series.csv --single-line")
    run("train --content-type movies")
    expected = [("m1", ["Drama"]), ("m2", ["Drama"]), ("s1", ["Comedy"])]
    assert_rows_equal(
        warehouse.items("movies").read().select("item_id", "genres"), expected
    )


def test_chat_answers_from_ingested_catalog(run):
    run("ingest")
    assert_rows_equal(run("sync"), [])
    assert "Directed by Bo Ray." in run("chat --input @requests.parquet").first().answer


def test_only_replaced_versions_are_reported_as_superseded(run, warehouse, capsys):
    initial_export_paths = [
        VersionStore(export).latest().folder.path
        for export in (warehouse.item_export("movies"), warehouse.corpus / "movies")
    ]
    run("load-catalog --content-type movies --input @movies.csv")
    run("superseded")
    assert capsys.readouterr().out.split() == initial_export_paths


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The ten movie titles liked by most users" in capsys.readouterr().out

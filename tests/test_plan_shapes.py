"""Check that physical plans prune columns, push down filters and run entirely in the JVM."""

import re

import pytest

from reelspark.plans import catalog, dashboards, events, search
from tests.support import get_executed_plan, settings


@pytest.fixture
def plan_of(spark, data_dir):
    def get_final_plan(query) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            return get_executed_plan(query(spark, str(data_dir / "sf0.001"))).rsplit(
                "== Initial Plan ==", 1
            )[0]

    return get_final_plan


def test_lookup_pushes_down_route_filter_and_prunes_columns(plan_of):
    plan = plan_of(search.resolve_title_id)
    assert "EqualTo(route,lookup_title)" in plan
    scanned_columns = {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == {
        "request_id",
        "route",
        "content_type",
        "title",
        "line_no",
        "imdb_id",
        "item_id",
    }


def test_retention_filter_is_pushed_down(plan_of):
    plan = plan_of(events.events_retained)
    assert "GreaterThan(arrived_at," in plan and "Exchange" not in plan


def test_payload_is_parsed_once_for_multiple_fields(plan_of):
    assert plan_of(dashboards.unique_viewers).count("StructField(corrupt,") == 1


@pytest.mark.parametrize(
    "query",
    [search.title_search, search.search_contains, catalog.catalog_orphan_references],
)
def test_matching_uses_equi_joins_and_no_python_udfs(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan_of(query))

"""Jobs that load supplier deliveries into the catalog tables and export the catalog for the recommender and chat."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import lit

from reelspark.functions.content import CONTENT_TYPES
from reelspark.operators import catalog
from reelspark.session import map_concurrently, run_concurrently
from reelspark.sources.csv_files import export_csv, read_csv
from reelspark.sources.location import Location
from reelspark.sources.scratch import materialize
from reelspark.sources.tables import KeyedTable
from reelspark.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogLoadResult:
    """Row counts after the read and after each filter, plus a sample of the first cleaned rows."""

    row_counts: dict[str, int]
    sample: list[Row]


def _export_to_corpus(titles: DataFrame, content_type: str, corpus: Location) -> None:
    export_csv(
        titles.withColumn("content_type", lit(content_type)), corpus / content_type
    )


def load_catalog(
    content_type: str,
    source: Location,
    item_export: Location,
    table: KeyedTable,
    corpus: Location,
    *,
    single_file: bool = False,
    multiline: bool = True,
) -> CatalogLoadResult:
    """Clean one CSV delivery, upsert its titles into `table` and write the item and corpus exports.

    The exports contain every cleaned row of the delivery, while the table keeps only the last row per id. The CSV is
    parsed once, and row counts are collected in the same pass.
    """
    raw_df = catalog.add_missing_columns(
        read_csv(source, numbered=True, multiline=multiline), content_type
    )
    observation = Observation()
    metrics = (
        count.alias(stage)
        for stage, count in catalog.stage_count_exprs(raw_df, content_type).items()
    )
    cleaned = materialize(
        catalog.clean_titles(raw_df.observe(observation, *metrics), content_type),
        "cleaned-titles",
    )

    items = cleaned.select(*catalog.ITEM_EXPORT_FIELDS[content_type])
    sample, *_ = run_concurrently(
        source.spark,
        catalog.preview(cleaned, ["line_no"]).collect,
        lambda: table.upsert(catalog.get_latest_titles(cleaned)),
        lambda: export_csv(items, item_export, single_file=single_file),
        lambda: _export_to_corpus(cleaned, content_type, corpus),
    )
    log.info(
        "Loaded %s from %s; rows by stage: %s",
        content_type,
        source.path,
        observation.get,
    )
    for row in sample:
        log.info(
            "  %s | %s | %s | %s", row.imdb_id, row.title, row.release_year, row.genre
        )
    return CatalogLoadResult(observation.get, sample)


def load_delivery(
    warehouse: Warehouse, content_type: str, source: Location
) -> CatalogLoadResult:
    """Run `load_catalog` using the warehouse's table and export locations."""
    item_export = warehouse.item_export(content_type)
    table = warehouse.titles(content_type)
    return load_catalog(content_type, source, item_export, table, warehouse.corpus)


def upsert_titles(warehouse: Warehouse, raw_by_type: Mapping[str, DataFrame]) -> None:
    """Clean, deduplicate and upsert titles from raw DataFrames keyed by content type."""

    def upsert(kind: str) -> None:
        warehouse.titles(kind).upsert(
            catalog.get_latest_titles(catalog.clean_titles(raw_by_type[kind], kind))
        )

    map_concurrently(warehouse.spark, upsert, raw_by_type)


def refresh_catalog(
    warehouse: Warehouse, delivery: Mapping[str, DataFrame]
) -> DataFrame:
    """Merge a delivery of both content types and return the updated catalog with each title's `merge_action`."""
    actions = catalog.classify_merge_actions(
        warehouse.catalog(), catalog.build_catalog(delivery)
    )
    upsert_titles(warehouse, delivery)
    return warehouse.catalog().join(actions, catalog.CATALOG_KEY)


def export_items(warehouse: Warehouse, content_type: str) -> None:
    """Export a content type's full catalog for the recommender, overwriting the last delivery's item export."""
    items = (
        warehouse.titles(content_type)
        .read()
        .select(*catalog.ITEM_EXPORT_FIELDS[content_type])
    )
    export_csv(items, warehouse.item_export(content_type))


def export_corpus(warehouse: Warehouse) -> None:
    """Export the full catalog as the knowledge base corpus. Run this after loading a partial delivery."""

    def export(kind: str) -> None:
        _export_to_corpus(
            warehouse.titles(kind).read().drop("versions"), kind, warehouse.corpus
        )

    map_concurrently(warehouse.spark, export, CONTENT_TYPES)

"""Queries that build the catalog and report on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelspark.functions.content import CONTENT_TYPES, MOVIES, SERIES
from reelspark.functions.text import is_filled
from reelspark.jobs import catalog as jobs
from reelspark.operators import catalog
from reelspark.plans.inputs import Inputs
from reelspark.schemas import TITLE_FIELDS
from reelspark.session import map_concurrently
from reelspark.sources.archive import NUM_MICRO_BATCHES
from reelspark.sources.csv_files import read_csv
from reelspark.streaming.catalog import maintain_catalog
from reelspark.warehouse import Warehouse, read_by_type


def _load_warehouse(
    spark: SparkSession, archive_dir: str, *content_types: str
) -> Warehouse:
    inputs = Inputs(spark, archive_dir)
    warehouse = Warehouse.temporary(spark)
    map_concurrently(
        spark,
        lambda content_type: jobs.load_delivery(
            warehouse, content_type, inputs.csv(f"raw_{content_type}")
        ),
        content_types,
    )
    return warehouse


def _read_served_catalog(
    spark: SparkSession, archive_dir: str, content_type: str
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    jobs.upsert_titles(
        warehouse,
        {content_type: Inputs(spark, archive_dir).table(f"raw_{content_type}")},
    )
    return catalog.to_serving_format(
        warehouse.titles(content_type).read(), content_type
    )


def movies_catalog_etl(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the raw movie rows from CSV and return the movie table."""
    return (
        _load_warehouse(spark, archive_dir, MOVIES)
        .titles(MOVIES)
        .read()
        .select(*TITLE_FIELDS[MOVIES])
    )


def series_catalog_etl(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the raw series rows from CSV and return the series table."""
    return (
        _load_warehouse(spark, archive_dir, SERIES)
        .titles(SERIES)
        .read()
        .select(*TITLE_FIELDS[SERIES])
    )


def item_features_export(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return both item exports that the catalog loads publish for the recommender. Only movies have a year."""
    warehouse = _load_warehouse(spark, archive_dir, *CONTENT_TYPES)
    return catalog.union_content(
        {
            content_type: read_csv(warehouse.item_export(content_type)).fillna("")
            for content_type in CONTENT_TYPES
        }
    )


def catalog_union(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the combined movie and series catalog that downstream jobs read."""
    return Inputs(spark, archive_dir).catalog()


def catalog_preview(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the first five cleaned rows of each catalog, for spot-checking a delivery."""
    raw_tables = Inputs(spark, archive_dir).raw_catalog()
    previews = {
        content_type: catalog.preview(
            catalog.clean_titles(raw_df, content_type), ["line_no"]
        )
        for content_type, raw_df in raw_tables.items()
    }
    return catalog.union_content(previews).select(
        "content_type", "line_no", "imdb_id", "title", "release_year", "genre"
    )


def catalog_cleaning_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the rows retained and dropped by each cleaning stage."""
    raw_tables = Inputs(spark, archive_dir).raw_catalog()
    return catalog.union_content(
        {
            content_type: catalog.audit_cleaning_stages(raw_df, content_type)
            for content_type, raw_df in raw_tables.items()
        }
    )


def catalog_refresh_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert the latest delivery into a catalog built from all earlier ones and return each title's merge action."""
    raw_tables = Inputs(spark, archive_dir).raw_catalog()
    warehouse = Warehouse.temporary(spark)
    deliveries = map_concurrently(
        spark,
        lambda content_type: catalog.split_newest_delivery(raw_tables[content_type]),
        raw_tables,
    )
    jobs.upsert_titles(
        warehouse,
        {content_type: earlier for content_type, (earlier, _) in deliveries.items()},
    )
    merged = jobs.refresh_catalog(
        warehouse,
        {content_type: latest for content_type, (_, latest) in deliveries.items()},
    )
    return merged.select(
        "content_type",
        "imdb_id",
        "merge_action",
        "title",
        "genre",
        "plot",
        "poster",
        "imdb_rating",
    )


def catalog_upsert_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream both raw tables into the catalog and return it with each title's source row count."""
    inputs = Inputs(spark, archive_dir)
    warehouse = Warehouse.temporary(spark)

    def run_upsert_stream(content_type: str) -> None:
        maintain_catalog(
            warehouse,
            content_type,
            inputs.feed(f"raw_{content_type}", NUM_MICRO_BATCHES),
        ).awaitTermination()

    map_concurrently(spark, run_upsert_stream, CONTENT_TYPES)
    stored = read_by_type(warehouse.titles)
    return stored.select(
        "content_type",
        "imdb_id",
        "line_no",
        "item_id",
        "title",
        "genre",
        "imdb_rating",
        "versions",
    )


def movies_served_scan(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the full movie table in serving format: non-null strings, without the recommender's `item_id`."""
    return _read_served_catalog(spark, archive_dir, MOVIES).drop("item_id")


def series_served_scan(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the full series table in serving format: non-null strings."""
    return _read_served_catalog(spark, archive_dir, SERIES)


def title_cards(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the display card for each title."""
    return catalog.title_cards(Inputs(spark, archive_dir).catalog())


def catalog_orphan_references(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ids that are referenced by favorites, interactions or likes but missing from the catalog."""
    inputs = Inputs(spark, archive_dir)
    references = {
        "favorite_rows": inputs.favorites(),
        "interaction_rows": inputs.interactions().withColumn("imdb_id", col("item_id")),
        "like_rows": inputs.likes().filter(is_filled("imdb_id")),
    }
    return catalog.find_orphan_ids(references, inputs.catalog())

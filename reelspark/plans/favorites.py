"""Queries that load, update and list favorites."""

from pyspark.sql import DataFrame, SparkSession

from reelspark.jobs import favorites as jobs
from reelspark.jobs.catalog import upsert_titles
from reelspark.operators import favorite_changes, favorites
from reelspark.plans.inputs import Inputs
from reelspark.session import run_concurrently
from reelspark.sources.archive import NUM_MICRO_BATCHES
from reelspark.sources.scratch import materialize
from reelspark.streaming.favorites import maintain_favorites
from reelspark.warehouse import Warehouse


def _create_warehouse_with_favorites(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    warehouse.favorites.upsert(inputs.favorites())
    return warehouse


def _create_warehouse_with_favorites_and_catalog(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    run_concurrently(
        inputs.spark,
        lambda: warehouse.favorites.upsert(inputs.favorites()),
        lambda: upsert_titles(warehouse, inputs.raw_catalog()),
    )
    return warehouse


def _replay_favorite_changes(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the initial favorites and the outcome of each change applied to them."""
    requests = favorite_changes.prepare_changes(
        inputs.table("favorite_changes"), inputs.catalog()
    )
    initial_favorites, requests = run_concurrently(
        inputs.spark,
        lambda: materialize(inputs.favorites(), "favorites"),
        lambda: materialize(requests, "favorite-requests"),
    )
    return initial_favorites, favorite_changes.replay_changes(
        initial_favorites, requests
    )


def favorites_initial_load(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load one CSV file per content type and return the favorites table."""
    warehouse = Warehouse.temporary(spark)
    jobs.load_favorites(
        warehouse, Inputs(spark, archive_dir).csv_by_content_type("favorite_imports")
    )
    return warehouse.favorites.read()


def favorites_add(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Apply only the add requests to the favorites table and return their outcomes."""
    inputs = Inputs(spark, archive_dir)
    outcomes = jobs.apply_adds(
        _create_warehouse_with_favorites(inputs),
        inputs.table("favorite_changes"),
        inputs.catalog(),
    )
    return outcomes.select("seq", "outcome", "title", "imdb_id")


def favorites_remove(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Apply only the delete requests to the favorites table and return their outcomes."""
    inputs = Inputs(spark, archive_dir)
    outcomes = jobs.apply_deletes(
        _create_warehouse_with_favorites(inputs), inputs.table("favorite_changes")
    )
    return outcomes.select("seq", "outcome", "title", "imdb_id")


def favorites_apply_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Apply the full change log of interleaved adds and deletes and return the favorites table."""
    inputs = Inputs(spark, archive_dir)
    warehouse = _create_warehouse_with_favorites_and_catalog(inputs)
    jobs.apply_changes(warehouse, inputs.table("favorite_changes"), warehouse.catalog())
    return warehouse.favorites.read()


def favorites_changes_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream the change log, including late and duplicate records, and return the favorites table."""
    inputs = Inputs(spark, archive_dir)
    warehouse, changes = run_concurrently(
        spark,
        lambda: _create_warehouse_with_favorites_and_catalog(inputs),
        lambda: inputs.feed("favorite_changes", NUM_MICRO_BATCHES),
    )
    maintain_favorites(warehouse, changes).awaitTermination()
    return warehouse.favorites.read()


def favorite_change_outcomes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the point-in-time outcome of each add and delete, with the owner's resulting favorite count."""
    initial_favorites, outcomes = _replay_favorite_changes(Inputs(spark, archive_dir))
    outcomes_with_counts = favorite_changes.with_running_counts(
        initial_favorites, materialize(outcomes, "outcomes")
    )
    return outcomes_with_counts.select("seq", "outcome", "imdb_id", "favorites_after")


def like_items(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Store a favorite and publish an event for each accepted like, and return every request's outcome."""
    inputs = Inputs(spark, archive_dir)
    return jobs.like_items(
        _create_warehouse_with_favorites(inputs),
        inputs.requests("like"),
        inputs.catalog(),
    )


def favorites_list(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the full favorites list for each user who requested it."""
    inputs = Inputs(spark, archive_dir)
    return favorites.list_favorites(
        inputs.favorites(),
        favorites.get_requesting_owners(inputs.requests("favorites")),
    )


def favorites_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the requested favorites lists in pages of 50, to support accounts of any size."""
    inputs = Inputs(spark, archive_dir)
    return favorites.paginate_favorites(
        inputs.favorites(),
        favorites.get_requesting_owners(inputs.requests("favorites")),
    )


def favorites_with_posters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each favorite with its poster."""
    inputs = Inputs(spark, archive_dir)
    return favorites.with_posters(inputs.favorites(), inputs.catalog())


def favorite_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count favorite movies and series for each logged-in user's home page."""
    inputs = Inputs(spark, archive_dir)
    return favorites.count_favorites(
        inputs.favorites(), favorites.get_logged_in_users(inputs.requests("login"))
    )


def likes_favorites_reconciliation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile the dashboards' like events against the current favorites to measure drift."""
    inputs = Inputs(spark, archive_dir)
    initial_favorites, outcomes = _replay_favorite_changes(inputs)
    changes = materialize(favorite_changes.net_changes(outcomes), "net-changes")
    return favorites.reconcile_with_likes(
        favorite_changes.apply_net_changes(initial_favorites, changes), inputs.likes()
    )

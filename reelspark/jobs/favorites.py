"""Jobs that update the favorites table. Each commits once, so an interrupted run leaves the table unchanged."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from reelspark.jobs.file_loads import LoadReport, log_report, read_files
from reelspark.operators import favorite_changes, favorites, likes, publishing
from reelspark.operators.favorite_changes import ADD, DELETE, prepare_changes
from reelspark.session import run_concurrently
from reelspark.sources.batches import make_batch_name
from reelspark.sources.location import Location
from reelspark.sources.scratch import materialize
from reelspark.warehouse import ACTIVITY_STREAM, Warehouse

log = logging.getLogger(__name__)

_OUTCOMES = ("added", "replaced", "removed", "not_found", "invalid")


def load_favorites(warehouse: Warehouse, files: Mapping[str, Location]) -> LoadReport:
    """Upsert favorites from one CSV file per content type."""
    lines, report = read_files(
        files, ["email", "imdb_id", "title"], favorites.has_complete_key()
    )
    warehouse.favorites.upsert(favorites.import_favorites(lines))
    log_report("Favorites", report)
    return report


def _commit(warehouse: Warehouse, outcomes: DataFrame, batch: str) -> DataFrame:
    observation = Observation()
    metrics = (count_if(col("outcome") == name).alias(name) for name in _OUTCOMES)
    outcomes = materialize(outcomes.observe(observation, *metrics), "outcomes")
    warehouse.favorites.merge(favorite_changes.net_changes(outcomes), batch)
    log.info("Favorite changes by outcome: %s", observation.get)
    return outcomes


def apply_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    catalog: DataFrame,
    batch: str | None = None,
) -> DataFrame:
    """Apply a change log of interleaved adds and deletes, and return each request's outcome.

    Deleting by title is not idempotent. Pass a `batch` name to make rerunning the same log a no-op.
    """
    batch = make_batch_name("changes", batch)
    requests = materialize(prepare_changes(changes, catalog), "favorite-requests")
    return _commit(
        warehouse,
        favorite_changes.replay_changes(
            warehouse.favorites.read_before(batch), requests
        ),
        batch,
    )


def apply_adds(
    warehouse: Warehouse,
    changes: DataFrame,
    catalog: DataFrame,
    batch: str | None = None,
) -> DataFrame:
    """Apply only the adds in `changes` and return their outcomes."""
    batch = make_batch_name("adds", batch)
    adds = prepare_changes(changes.filter(col("op") == ADD), catalog)
    return _commit(
        warehouse,
        favorite_changes.add_favorites(warehouse.favorites.read_before(batch), adds),
        batch,
    )


def apply_deletes(
    warehouse: Warehouse, changes: DataFrame, batch: str | None = None
) -> DataFrame:
    """Apply only the deletes in `changes` and return their outcomes."""
    batch = make_batch_name("deletes", batch)
    deletes = prepare_changes(changes.filter(col("op") == DELETE))
    return _commit(
        warehouse,
        favorite_changes.remove_favorites(
            warehouse.favorites.read_before(batch), deletes
        ),
        batch,
    )


def like_items(
    warehouse: Warehouse,
    requests: DataFrame,
    catalog: DataFrame,
    batch: str | None = None,
) -> DataFrame:
    """Upsert a favorite and publish an event for each like that matches the catalog, and return all outcomes.

    Rerunning with the same `batch` name completes the earlier run without duplicating writes or events.
    """
    batch = make_batch_name("likes", batch)
    checked_likes = materialize(likes.check_likes(requests, catalog), "likes")
    outcomes = likes.get_like_outcomes(
        checked_likes, warehouse.favorites.read_before(batch)
    )
    records = publishing.serialize_events(
        publishing.build_like_events(checked_likes), ACTIVITY_STREAM
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.favorites.upsert(
            likes.likes_to_favorites(checked_likes), batch
        ),
        lambda: warehouse.streams.append(records, batch),
    )
    return outcomes

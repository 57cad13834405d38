"""Apply favorite adds and deletes in bulk, with the same result as processing the requests sequentially.

An add upserts a favorite by id. A delete specifies only a title and removes the current favorite with that title and
the smallest id. Last-write-wins is therefore not enough: the target of a delete depends on all preceding requests.

These operators take prepared requests and return them with an `outcome` (`invalid`, `not_found`, `added`, `replaced`
or `removed`) and the `imdb_id` that was stored or removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from reelspark.functions.content import is_content_type
from reelspark.functions.text import is_filled, or_else, percent_decoded
from reelspark.operators.favorites import FAVORITE_KEY, OWNER_KEY
from reelspark.operators.lookups import resolve_titles
from reelspark.operators.scale.joins import lookup_join, lookup_join_with_flag
from reelspark.operators.scale.ordered import OrderedGroups, has_skewed_group
from reelspark.operators.scale.ranking import first_per_key, latest_per_key
from reelspark.operators.shelves import SHELF, find_displaced_favorites

ADD = "add"
DELETE = "delete"


def prepare_changes(changes: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Deduplicate to one request per `seq` and URL-decode its title. Invalid requests get a null `op` and `title`.

    An id supplied with an add is not validated. A missing id is looked up in `catalog` by exact title.
    """
    is_valid = col("op").isin(ADD, DELETE) & is_content_type(col("content_type"))
    is_valid &= is_filled("email") & is_filled("title")
    deduplicated = changes.select("seq", "op", *FAVORITE_KEY, "title").distinct()
    requests = deduplicated.withColumns(
        {
            "op": when(is_valid, col("op")),
            "title": when(is_valid, percent_decoded("title")),
        }
    )
    resolved = (
        requests.withColumn("resolved_id", lit(None))
        if catalog is None
        else resolve_titles(requests, catalog)
    )
    added_id = when(col("op") == ADD, or_else("imdb_id", col("resolved_id")))
    return resolved.select("seq", "op", *OWNER_KEY, "title", added_id.alias("imdb_id"))


def _with_outcome(requests: DataFrame, key_exists: Column) -> DataFrame:
    outcome = (
        when(col("op").isNull(), "invalid")
        .when(col("imdb_id").isNull(), "not_found")
        .when(col("op") == DELETE, "removed")
        .when(key_exists, "replaced")
        .otherwise("added")
    )
    return requests.withColumn("outcome", outcome)


def mark_new(adds: DataFrame, favorites: DataFrame, order_col: str) -> DataFrame:
    """Add an `is_new` flag marking the first row, by `order_col`, for each key not already in `favorites`."""
    first_adds = (
        adds.groupBy(*FAVORITE_KEY)
        .agg(F.min(order_col).alias(order_col))
        .join(favorites, FAVORITE_KEY, "left_anti")
    )
    return lookup_join_with_flag(
        adds, first_adds.select(order_col), [order_col], "is_new"
    )


def add_favorites(favorites: DataFrame, adds: DataFrame) -> DataFrame:
    """Compute the outcomes of an add-only batch of requests."""
    return _with_outcome(mark_new(adds, favorites, "seq"), ~col("is_new")).drop(
        "is_new"
    )


def remove_favorites(favorites: DataFrame, deletes: DataFrame) -> DataFrame:
    """Compute the outcomes of a delete-only batch. The n-th delete for a title removes its n-th smallest id."""
    valid_deletes = deletes.filter(col("op") == DELETE).select("seq", *SHELF)
    candidates = lookup_join(
        favorites, valid_deletes.select(*SHELF).distinct(), SHELF, "left_semi"
    )
    is_skewed = has_skewed_group(
        valid_deletes.select(*SHELF).union(favorites.select(*SHELF)), SHELF
    )
    ranked_deletes = OrderedGroups(SHELF, ["seq"], is_skewed).position(
        valid_deletes, "turn"
    )
    removed = ranked_deletes.join(
        OrderedGroups(SHELF, ["imdb_id"], is_skewed).position(candidates, "turn"),
        [*SHELF, "turn"],
    )
    return _with_outcome(
        deletes.drop("imdb_id").join(removed.select("seq", "imdb_id"), "seq", "left"),
        lit(True),
    )


def replay_changes(favorites: DataFrame, requests: DataFrame) -> DataFrame:
    """Replay interleaved adds and deletes in `seq` order, returning outcomes and each affected key's `previous_title`.

    `requests` is scanned several times and should be materialized first.
    """
    columns = ["seq", *FAVORITE_KEY, "title"]
    adds = requests.filter((col("op") == ADD) & col("imdb_id").isNotNull()).select(
        columns
    )
    displaced = find_displaced_favorites(
        favorites, adds, requests.filter(col("op") == DELETE).select(columns)
    )
    resolved = requests.join(
        displaced.toDF("seq", "displaced_id", "previous_title"), "seq", "left"
    )
    resolved = resolved.withColumn("imdb_id", coalesce("imdb_id", "displaced_id")).drop(
        "displaced_id"
    )
    return _with_outcome(resolved, col("previous_title").isNotNull())


def net_changes(outcomes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Return the net change for each affected key: a title to upsert, or a `deleted` tombstone.

    `earlier` net changes, in the same schema, are carried forward for keys that no request affected.
    """
    changes = outcomes.filter("imdb_id IS NOT NULL").withColumn(
        "deleted", col("op") == DELETE
    )
    if earlier is not None:
        changes = changes.unionByName(earlier, allowMissingColumns=True)
    return latest_per_key(changes, FAVORITE_KEY, "seq").select(
        *FAVORITE_KEY, "title", "deleted"
    )


def apply_net_changes(favorites: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `net_changes` to `favorites`."""
    return favorites.join(changes, FAVORITE_KEY, "left_anti").unionByName(
        changes.filter("NOT deleted").drop("deleted")
    )


def find_out_of_order_requests(applied: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `applied` requests with a higher `seq` than a late-arriving `incoming` request for the same owner."""
    min_seq_by_owner = incoming.groupBy(*OWNER_KEY).agg(F.min("seq").alias("earliest"))
    return (
        lookup_join(applied, min_seq_by_owner, OWNER_KEY, "inner")
        .filter("seq > earliest")
        .drop("earliest")
    )


def revert_changes(applied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the net changes that roll back the latest `replay_changes` outcomes, and the requests to reprocess."""
    first_changes = first_per_key(
        applied.filter("imdb_id IS NOT NULL"), FAVORITE_KEY, ["seq"]
    )
    rollback = first_changes.selectExpr(
        *FAVORITE_KEY, "previous_title AS title", "previous_title IS NULL AS deleted"
    )
    added_id = when(col("op") == ADD, col("imdb_id")).alias("imdb_id")
    return rollback, applied.select("seq", "op", *OWNER_KEY, "title", added_id)


def with_running_counts(favorites: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `favorites_after`, the owner's running count of favorites of that content type after each valid request."""
    is_invalid = col("outcome") == "invalid"
    valid_outcomes = outcomes.filter(~is_invalid)
    delta = (
        when(col("outcome") == "added", 1)
        .when(col("outcome") == "removed", -1)
        .otherwise(0)
    )
    running_deltas = OrderedGroups(
        OWNER_KEY, ["seq"], has_skewed_group(valid_outcomes, OWNER_KEY)
    ).running_total(valid_outcomes, delta, "gain")
    with_counts = lookup_join(
        running_deltas, favorites.groupBy(*OWNER_KEY).count(), OWNER_KEY
    )
    with_counts = with_counts.withColumn(
        "favorites_after", zeroifnull("count") + col("gain")
    ).drop("count", "gain")
    return with_counts.unionByName(
        outcomes.filter(is_invalid), allowMissingColumns=True
    )

"""Resolve which favorite each add or delete affects, without replaying a user's requests sequentially.

Favorites are grouped by owner and title (the `SHELF` key). An add removes its id from its previous group, if it is
still there, and inserts it into the group of the new title. A delete removes a group's smallest id. An id's previous
group can be derived from the adds alone, so groups are independent and a heavily skewed account can be distributed
across the cluster.
"""

import heapq
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    stack,
    zeroifnull,
)

from reelspark.operators.favorites import FAVORITE_KEY, OWNER_KEY
from reelspark.operators.scale.joins import lookup_join, lookup_join_with_flag
from reelspark.operators.scale.ordered import (
    OrderedGroups,
    get_skew_threshold,
    has_skewed_group,
)
from reelspark.sources.scratch import materialize

SHELF = [*OWNER_KEY, "title"]

# Operation types, in execution order within a request: remove by id, insert, remove the smallest id.
_TAKE_ID, _PUT_ID, _TAKE_SMALLEST = range(3)
# Skewed groups with at most this many distinct ids are processed in one distributed pass per id.
_MOST_PASSES = 32


def find_displaced_favorites(
    favorites: DataFrame, adds: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return `(seq, imdb_id, title)` of the favorite that each request overwrote or removed, if there was one."""
    request_keys = adds.union(deletes).select(
        *OWNER_KEY, explode(array_compact(array("imdb_id", "title")))
    )
    has_skew = has_skewed_group(request_keys, request_keys.columns)
    operations = materialize(
        _build_operations(favorites, adds, deletes, has_skew), "shelf-moves"
    )
    groups = operations.groupBy(*SHELF).agg(
        F.min("imdb_id").alias("only_id"),
        (
            bool_or(col("move") == _TAKE_SMALLEST)
            & (F.min("imdb_id") != F.max("imdb_id"))
        ).alias("has_choice"),
    )
    flagged_ops = lookup_join(
        operations, groups.where("only_id IS NOT NULL"), SHELF, "inner"
    )
    removals = [
        _resolve_unambiguous_deletes(flagged_ops.where("NOT has_choice"), has_skew)
    ]
    ambiguous_ops = flagged_ops.where("has_choice")
    if has_skew:
        group_sizes = ambiguous_ops.groupBy(*SHELF).agg(
            count("*").alias("moves"), count_distinct("imdb_id").alias("ids")
        )
        exceeds_threshold = col("moves") > get_skew_threshold(
            operations.sparkSession, operations.count()
        )
        skewed_groups = materialize(
            group_sizes.where(exceeds_threshold & (col("ids") <= _MOST_PASSES)),
            "crowded-shelves",
        )
        removals += _resolve_deletes_by_id(
            lookup_join(operations, skewed_groups, SHELF, "left_semi"),
            skewed_groups.agg(F.max("ids")).first()[0] or 0,
        )
        ambiguous_ops = lookup_join(ambiguous_ops, skewed_groups, SHELF, "left_anti")
    return reduce(DataFrame.union, [*removals, _takes_with_choice(ambiguous_ops)])


def _build_operations(
    favorites: DataFrame, adds: DataFrame, deletes: DataFrame, has_skew: bool
) -> DataFrame:
    """Convert requests to operations. Stored favorites they may affect are inserted first, with a null `seq`."""
    stored = lookup_join_with_flag(
        favorites, adds.select(*FAVORITE_KEY).distinct(), FAVORITE_KEY, "by_id"
    )
    stored = lookup_join_with_flag(
        stored, deletes.select(*SHELF).distinct(), SHELF, "by_title"
    )
    inserts = adds.unionByName(
        stored.where("by_id OR by_title").drop("by_id", "by_title"),
        allowMissingColumns=True,
    )
    inserts = OrderedGroups(FAVORITE_KEY, ["seq"], has_skew).previous(
        inserts, col("title"), "last_title"
    )
    remove_and_insert = stack(
        lit(2), lit(_TAKE_ID), "last_title", lit(_PUT_ID), "title"
    ).alias("move", "title")
    add_ops = inserts.select("seq", *FAVORITE_KEY, remove_and_insert).where(
        "title IS NOT NULL"
    )
    return add_ops.unionByName(deletes.withColumn("move", lit(_TAKE_SMALLEST)))


def _resolve_unambiguous_deletes(moves: DataFrame, has_skew: bool) -> DataFrame:
    """Resolve removals with one candidate id. Each succeeds exactly when that id's previous operation was an insert."""
    with_target_id = moves.withColumn("imdb_id", coalesce("imdb_id", "only_id"))
    with_previous_op = OrderedGroups(
        [*SHELF, "imdb_id"], ["seq", "move"], has_skew
    ).previous(with_target_id, col("move"), "last_move")
    return with_previous_op.where(
        (col("move") != _PUT_ID) & (col("last_move") == _PUT_ID)
    ).select("seq", "imdb_id", "title")


def _resolve_deletes_by_id(moves: DataFrame, ids: int) -> Iterator[DataFrame]:
    """Resolve removals in one pass per id, in ascending id order.

    A group's smallest id matches every delete issued while it is present, regardless of the other ids. Unmatched
    deletes carry over to the next pass.
    """
    for _ in range(ids):
        min_ids = (
            moves.groupBy(*SHELF)
            .agg(F.min("imdb_id").alias("only_id"))
            .where("only_id IS NOT NULL")
        )
        moves = materialize(lookup_join(moves, min_ids, SHELF, "inner"), "shelf-moves")
        removals = materialize(
            _resolve_unambiguous_deletes(
                moves.where("imdb_id IS NULL OR imdb_id = only_id"), True
            ),
            "takes",
        )
        yield removals
        unmatched_deletes = moves.where("imdb_id IS NULL").join(
            removals, "seq", "left_anti"
        )
        moves = (
            moves.where("imdb_id > only_id")
            .unionByName(unmatched_deletes)
            .drop("only_id")
        )


def _takes_with_choice(moves: DataFrame) -> DataFrame:
    """Resolve removals with several candidate ids by sequential replay, since each depends on the previous result."""
    sorted_ops = moves.repartition(*SHELF).sortWithinPartitions(*SHELF, "seq", "move")
    # pandas would cast an integer column with nulls to float. Filling is safe because an insert's `seq` is not output.
    replay_input = sorted_ops.select(
        *SHELF, zeroifnull("seq").alias("seq"), "move", "imdb_id"
    )
    return replay_input.mapInPandas(
        _replay_operations, "seq long, imdb_id string, title string"
    )


def _replay_operations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay operations presorted by group and sequence, keeping only the current group's ids as state."""
    current_key = None
    active_ids = set()
    min_heap = []
    for batch in batches:
        removals = []
        for *owner, title, seq, operation, imdb_id in batch.itertuples(
            index=False, name=None
        ):
            if (owner, title) != current_key:
                current_key = (owner, title)
                active_ids = set()
                min_heap = []
            if operation == _PUT_ID:
                active_ids.add(imdb_id)
                heapq.heappush(min_heap, imdb_id)
                if len(min_heap) > 2 * len(active_ids):
                    min_heap = sorted(active_ids)
                continue
            while (
                operation == _TAKE_SMALLEST and active_ids and imdb_id not in active_ids
            ):
                imdb_id = heapq.heappop(min_heap)
            if imdb_id in active_ids:
                active_ids.remove(imdb_id)
                removals.append((seq, imdb_id, title))
        yield pd.DataFrame(removals, columns=["seq", "imdb_id", "title"])

"""Exact top-k inner products by norm-bucketed retrieval.

See Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", SIGMOD 2015. A score
is `|q| |v| cos(q, v)`, so a query whose k-th best score is `t` needs a cosine of at least `t / (|q| l)` in a bucket
with maximum norm `l`. This local threshold selects the strategy: above 1 the bucket is skipped, near 1 it uses
coordinate pruning, and otherwise norm pruning. The remaining candidates are verified by their exact inner product.

The bound is applied at two levels. Spark partitions the vectors into shards by norm and routes a query only to shards
that can meet its threshold. Each task then splits its shard into small buckets and searches them for one query block.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    map_from_arrays,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from reelspark.llm.batches import Batches
from reelspark.operators.scale.ranking import top_n, top_n_distinct
from reelspark.operators.scale.runs import positions_in_runs, ragged_range
from reelspark.session import task_slots
from reelspark.sources.scratch import materialize

_SEED_VECTORS = 1024
_BUCKET_ROWS = range(32, 1025)
_BUCKET_LENGTH_RATIO = 0.9
_QUERIES_PER_BATCH = 1024
_PREFIX_STEP = 128
_FOCUS_COORDINATES = 5
_VALUES_PER_VERIFICATION = 1 << 20
# Bounds are computed in floating point and widened by these margins, so that rounding never prunes a true result.
_SCORE_MARGIN = 1e-9
_COORDINATE_MARGIN = 1e-6
# Norm limits that keep inner products from overflowing each score type.
_MAX_NORM = {"long": 3e9, "double": 1e150}

Pairs = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "Vectors":
        """Build a dense matrix from `(id, vector, length)` rows, zero-padding each vector to `dim` components."""
        vectors = table["vector"].combine_chunks()
        components = vectors.flatten().to_numpy()
        values = np.zeros((len(table), dim), components.dtype)
        values[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            components
        )
        return cls(table["id"].to_numpy(), values, table["length"].to_numpy())

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        return self.values / np.where(self.lengths > 0, self.lengths, 1)[:, None]


class Bucket:
    """Vectors of similar norm, largest first. Both searches yield batches of `(query row, vector id, exact score)`."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors

    @cached_property
    def _coordinate_lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unit vectors, and each coordinate's sorted values and row indices. List `f` is offset by `4 * f`."""
        directions = self.vectors.directions()
        rows = np.argsort(directions.T, axis=1)
        values = (
            np.take_along_axis(directions.T, rows, 1)
            + 4 * np.arange(len(rows))[:, None]
        )
        return directions, values.ravel(), rows.ravel()

    def search_by_length(self, queries: Vectors, thresholds: np.ndarray) -> Pairs:
        """Score each query against the vectors whose norm is large enough to meet its threshold."""
        min_norms = np.divide(
            thresholds,
            queries.lengths,
            out=np.zeros(len(thresholds)),
            where=thresholds > 0,
        )
        steps = -(
            -np.searchsorted(-self.vectors.lengths, -min_norms, "right") // _PREFIX_STEP
        )
        exact_type = self.vectors.values.dtype
        # Floating-point products are much faster, and exact for integers as long as no sum reaches 2 ** 53.
        fast_type = (
            float
            if queries.lengths.max() * self.vectors.lengths[0] < 2**52
            else exact_type
        )
        for step in np.unique(steps):
            query_rows = np.flatnonzero(steps == step)
            prefix = self.vectors.values[: step * _PREFIX_STEP]
            scores = (
                queries.values[query_rows].astype(fast_type)
                @ prefix.astype(fast_type).T
            )
            query_idx, vec_idx = np.nonzero(scores >= thresholds[query_rows, None])
            yield query_rows[query_idx], self.vectors.ids[vec_idx], scores[
                query_idx, vec_idx
            ].astype(exact_type)

    def search_by_coordinates(self, queries: Vectors, min_cosines: np.ndarray) -> Pairs:
        """Score each query against the vectors whose direction is feasible in all of the query's largest coordinates.

        By the triangle inequality, two vectors' angles to a coordinate axis differ by at most the angle between them.
        """
        directions, list_values, list_rows = self._coordinate_lists
        query_dirs = queries.directions()
        focus = np.argsort(-np.abs(query_dirs), axis=1)[:, :_FOCUS_COORDINATES]
        angle = np.arccos(np.take_along_axis(query_dirs, focus, 1).clip(-1, 1))
        delta = np.arccos(min_cosines)[:, None]
        low = np.cos(np.minimum(angle + delta, np.pi)) - _COORDINATE_MARGIN
        high = np.cos(np.maximum(angle - delta, 0)) + _COORDINATE_MARGIN
        starts = np.searchsorted(list_values, low + 4 * focus)
        counts = np.searchsorted(list_values, high + 4 * focus) - starts
        most_selective = np.arange(len(query_dirs)), counts.argmin(1)
        query_idx = np.repeat(most_selective[0], counts[most_selective])
        vec_idx = list_rows[
            ragged_range(starts[most_selective], counts[most_selective])
        ]
        for column in range(focus.shape[1]):
            value = directions[vec_idx, focus[query_idx, column]]
            feasible = (low[query_idx, column] <= value) & (
                value <= high[query_idx, column]
            )
            query_idx = query_idx[feasible]
            vec_idx = vec_idx[feasible]
        num_chunks = 1 + len(vec_idx) * query_dirs.shape[1] // _VALUES_PER_VERIFICATION
        for q_rows, v_rows in zip(
            np.array_split(query_idx, num_chunks), np.array_split(vec_idx, num_chunks)
        ):
            yield q_rows, self.vectors.ids[v_rows], np.vecdot(
                queries.values[q_rows], self.vectors.values[v_rows]
            )


def bucket_by_norm(vectors: Vectors) -> list[Bucket]:
    """Bucket vectors by descending norm, splitting below 90% of a bucket's maximum norm, subject to size limits."""
    vectors = vectors.take(np.argsort(-vectors.lengths))
    buckets = []
    start = 0
    while start < len(vectors.ids):
        norms = vectors.lengths[start : start + _BUCKET_ROWS[-1]]
        size = max(
            np.count_nonzero(norms >= _BUCKET_LENGTH_RATIO * norms[0]), _BUCKET_ROWS[0]
        )
        buckets.append(Bucket(vectors.take(slice(start, start + size))))
        start += size
    return buckets


class Search:
    """The running top-k `ids` and `scores` per query (`rows`), and the `thresholds` that new candidates must meet."""

    def __init__(
        self,
        queries: Vectors,
        thresholds: np.ndarray,
        k: int,
        skip_own_id: bool,
        coordinate_cosine: float,
    ):
        self.queries = queries
        self.thresholds = thresholds.copy()
        self.k = k
        self.skip_own_id = skip_own_id
        self.coordinate_cosine = coordinate_cosine
        self.rows, self.ids = np.empty((2, 0), np.int64)
        self.scores = np.empty(0, queries.values.dtype)

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        eligible = (scores >= self.thresholds[rows]) & ~(
            self.skip_own_id & (ids == self.queries.ids[rows])
        )
        column_pairs = zip((self.rows, self.ids, self.scores), (rows, ids, scores))
        rows, ids, scores = (
            np.concatenate([current, new[eligible]]) for current, new in column_pairs
        )
        order = np.lexsort((ids, -scores, rows))
        ranks = positions_in_runs(rows[order]) + 1
        top_k = order[ranks <= self.k]
        kth = order[ranks == self.k]
        self.rows, self.ids, self.scores = rows[top_k], ids[top_k], scores[top_k]
        self.thresholds[rows[kth]] = scores[kth] - np.abs(scores[kth]) * _SCORE_MARGIN

    def run(self, buckets: list[Bucket]) -> "Search":
        for bucket in buckets:
            max_scores = self.queries.lengths * bucket.vectors.lengths[0]
            is_active = max_scores >= self.thresholds
            if not is_active.any():
                break
            is_bounded = is_active & (self.thresholds > 0)
            cosines = np.divide(
                self.thresholds,
                max_scores,
                out=np.full(len(max_scores), -np.inf),
                where=is_bounded,
            )
            use_coordinates = cosines >= self.coordinate_cosine
            for query_rows, search, bounds in (
                (
                    np.flatnonzero(use_coordinates),
                    bucket.search_by_coordinates,
                    cosines,
                ),
                (
                    np.flatnonzero(is_active & ~use_coordinates),
                    bucket.search_by_length,
                    self.thresholds,
                ),
            ):
                if len(query_rows):
                    for rows, ids, scores in search(
                        self.queries.take(query_rows), bounds[query_rows]
                    ):
                        self._offer(query_rows[rows], ids, scores)
        return self


def _filter_valid_vectors(
    df: DataFrame, id_column: str, element_type: str
) -> DataFrame:
    """Return valid `(id, vector, length)` rows. Null, infinite or NaN components propagate and fail the norm filter."""
    typed_df = df.select(
        col(id_column).cast("long").alias("id"),
        col("vector").cast(f"array<{element_type}>"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.withColumn("length", sqrt(squared_norm)).filter(
        col("id").isNotNull() & (col("length") < _MAX_NORM[element_type])
    )


def _shard_by_norm(vectors: DataFrame, shard_rows: int) -> tuple[Column, np.ndarray]:
    """Return a shard id expression and the maximum norm of each shard. Shards are numbered by descending norm.

    Norms are grouped into logarithmic bins, at most about 7,000 over the range of a double. Small bins share a shard,
    and large bins are hash-partitioned across as many shards as needed.
    """
    norm_bin = floor(
        log(greatest("length", lit(1e-160))) / -math.log(_BUCKET_LENGTH_RATIO)
    )
    bin_stats = sorted(
        vectors.groupBy(norm_bin).agg(count("*"), F.max("length")).collect(),
        reverse=True,
    )
    assignments, max_norms, group, group_rows = [], [], [], 0
    for position, (bin_id, row_count, max_norm) in enumerate(bin_stats, 1):
        group.append((bin_id, max_norm))
        group_rows += row_count
        if group_rows >= shard_rows // 2 or position == len(bin_stats):
            num_shards = math.ceil(group_rows / shard_rows)
            assignments += [
                (member_bin, len(max_norms), num_shards) for member_bin, _ in group
            ]
            max_norms += [group[0][1]] * num_shards
            group, group_rows = [], 0
    bin_ids, starts, counts = (
        lit(column) for column in np.array(assignments, np.int64).T
    )
    first_shard, shard_count = (
        map_from_arrays(bin_ids, column)[norm_bin] for column in (starts, counts)
    )
    return first_shard + pmod(xxhash64("id", "vector"), shard_count), np.array(
        max_norms
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    coordinate_cosine: float = 0.9,
    values_per_task: int = 1 << 21,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as `(query_id, rank, vec_id, score)`.

    `queries` has columns `(query_id, vector)` and `vectors` has `(vec_id, vector)`. Other columns are ignored and rows
    are deduplicated. Rows are dropped if the id, the vector or a component is null or not finite, or if the norm could
    overflow the scores. Vectors with fewer components are zero-padded.

    Ties go to the smaller `vec_id`. Scores are exact `long` values if both sides are integral, otherwise `double`.

    Coordinate pruning applies when the local threshold is at least `coordinate_cosine`, and each task holds about
    `values_per_task` components per side. Neither setting changes the result.
    """
    spark = vectors.sparkSession
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    dtype = "long" if is_integral else "double"
    # Among duplicate vectors, only the k + 1 smallest ids can appear in any query's results.
    corpus = top_n_distinct(
        _filter_valid_vectors(vectors, "vec_id", dtype), ["vector"], ["id"], k + 1
    ).drop("rank")
    corpus = materialize(corpus, "vectors")
    seeds = (
        corpus.orderBy(desc("length"), "id").limit(max(_SEED_VECTORS, k + 1)).toArrow()
    )
    query_df = _filter_valid_vectors(queries, "query_id", dtype).distinct()
    if not len(seeds):
        return spark.createDataFrame(
            [], f"query_id long, rank int, vec_id long, score {dtype}"
        )
    dim = max(corpus.unionByName(query_df).agg(F.max(F.size("vector"))).first()[0], 1)
    rows_per_task = max(values_per_task // dim, 1)
    shard, max_norms = _shard_by_norm(corpus, rows_per_task)

    def run_searches(
        query_table: pa.Table, thresholds: np.ndarray, candidates: pa.Table
    ) -> Iterator[Search]:
        buckets = bucket_by_norm(Vectors.of(candidates, dim))
        for start in range(0, len(query_table), _QUERIES_PER_BATCH):
            rows = slice(start, start + _QUERIES_PER_BATCH)
            yield Search(
                Vectors.of(query_table[rows], dim),
                thresholds[rows],
                k,
                skip_own_id,
                coordinate_cosine,
            ).run(buckets)

    def seed(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            searches = run_searches(
                pa.table(batch), np.full(len(batch), -np.inf), seeds
            )
            thresholds = np.concatenate([search.thresholds for search in searches])
            min_norm = np.divide(
                thresholds,
                batch["length"].to_numpy(),
                out=np.zeros(len(batch)),
                where=thresholds > 0,
            )
            shard_counts = np.searchsorted(-max_norms, -min_norm, "right")
            yield batch.append_column("threshold", pa.array(thresholds)).append_column(
                "reach", pa.array(shard_counts)
            )

    def search_tile(query_table: pa.Table, candidates: pa.Table) -> pa.Table:
        columns = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int64),
                np.empty(0, np.int64 if is_integral else float),
            )
        ]
        if len(query_table) and len(candidates):
            searches = run_searches(
                query_table, query_table["threshold"].to_numpy(), candidates
            )
            columns += [
                (search.queries.ids[search.rows], search.ids, search.scores)
                for search in searches
            ]
        return pa.table(
            [np.concatenate(chunks) for chunks in zip(*columns)],
            ["query_id", "vec_id", "score"],
        )

    seeded = query_df.mapInArrow(
        seed,
        f"id long, vector array<{dtype}>, length double, threshold double, reach long",
    )
    seeded = materialize(seeded, "queries")
    n_queries, n_shards = seeded.agg(
        count("*"), coalesce(F.max("reach"), lit(0))
    ).first()
    n_blocks = max(math.ceil(n_queries / rows_per_task), 1)
    query_tiles = seeded.withColumn(
        "shard", explode(sequence(lit(0), col("reach") - 1))
    )
    query_tiles = query_tiles.withColumn(
        "block", pmod(xxhash64("id", "vector"), lit(n_blocks))
    )
    vector_tiles = corpus.withColumn("shard", shard).filter(col("shard") < n_shards)
    vector_tiles = vector_tiles.withColumn(
        "block", explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))
    )
    n_tasks = min(max(n_shards * n_blocks, task_slots(spark)), 64 * task_slots(spark))
    left, right = (
        df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
        for df in (query_tiles, vector_tiles)
    )
    matches = left.cogroup(right).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {dtype}"
    )
    return top_n(matches, ["query_id"], [desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )

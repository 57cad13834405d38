"""Exact top-k search over an inverted index of non-negative sparse vectors.

Chunks are hash-partitioned into shards with their own posting lists, so every list fits in a task. Search uses
filter-and-refine, like a VA-file (Weber, Schek and Blott, VLDB 1998). Weights rounded up to small integers give a cheap
upper bound, and a chunk is scored only if its bound reaches the query's threshold, the k-th best score so far. Each task
searches several shards in sequence, so thresholds keep rising and only the top matches across those shards are emitted.

Upper bounds for term counts come from `tallies`, a whole shard at a time. Other weights are multiplied tile by tile.
"""

import math
from collections.abc import Callable, Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from reelspark.functions.numbers import SCORE_SCALE
from reelspark.functions.term_vectors import VECTOR_WIDTH
from reelspark.operators.knowledge.tallies import (
    QuantizedShard,
    QuantizedQuery,
    has_low_count,
    select_top_k_candidates,
    quantize_queries,
)
from reelspark.operators.scale.runs import (
    lengths_to_offsets,
    flatten_lists,
    positions_in_runs,
    find_run_offsets,
)
from reelspark.operators.scale.tiles import (
    top_k_per_row,
    iter_row_strips,
    get_tile_side,
)
from reelspark.schemas import POSTINGS
from reelspark.session import task_slots

_CHUNKS_PER_SHARD = 1 << 15
_SHARDS_PER_TASK = 16
_QUESTIONS_PER_BLOCK = 1 << 18
_QUESTIONS_WORTH_A_TASK = 256
_QUESTIONS_AT_ONCE = 1024
_CHUNKS_AT_ONCE = 1024
# Start each shard with narrow tiles to initialize the score thresholds cheaply.
_FIRST_TILES = (0, 32, 256)
# Sentinel bucket for the row that lists a shard's chunk ids. The `members` of all other rows index into that list.
_DIRECTORY = -1
# Sentinel shard id that sorts a task's queries before its posting lists.
_QUESTIONS = -1
# With vectors scaled to this norm and every weight rounded up, dot products fit in 16 bits.
_COARSE_LENGTH = 255 - math.sqrt(VECTOR_WIDTH)
_TIE_MARGIN = 2 / SCORE_SCALE
# Above this many candidates (e.g. with duplicate texts), scoring the whole shard is cheaper than individual lookups.
_MOST_CONTENDERS = 1024


def shard_postings(chunks: pa.Table) -> pa.Table:
    """Build posting lists from one shard's `(shard, chunk_id, buckets, weights)`. Members are numbered in id order."""
    chunks = chunks.sort_by("chunk_id")
    buckets, weights = (
        pc.list_flatten(chunks[name]).to_numpy() for name in ("buckets", "weights")
    )
    members = np.repeat(
        np.arange(len(chunks), dtype=np.int32),
        pc.list_value_length(chunks["buckets"]).to_numpy(),
    )
    order = np.argsort(buckets, kind="stable")
    unique_buckets, posting_counts = np.unique(buckets, return_counts=True)
    offsets = pa.array(lengths_to_offsets([0, *posting_counts]), pa.int32())
    columns = [
        pa.repeat(chunks["shard"][0], len(unique_buckets) + 1),
        pa.array([_DIRECTORY, *unique_buckets], pa.int32()),
        pa.ListArray.from_arrays(offsets, members[order]),
        pa.ListArray.from_arrays(offsets, weights[order]),
        pa.ListArray.from_arrays(
            [0, *[len(chunks)] * (len(unique_buckets) + 1)],
            chunks["chunk_id"].combine_chunks(),
        ),
    ]
    return pa.table(columns, POSTINGS.names)


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * SCORE_SCALE + 0.5)


class Tile:
    """A dense bucket-by-member block of a shard's `weights`, starting at member `first`.

    `coarse` holds the same weights multiplied by `scale` and rounded up.
    """

    def __init__(
        self,
        first: int,
        width: int,
        buckets: np.ndarray,
        columns: np.ndarray,
        weights: np.ndarray,
    ):
        self.first = first
        self.scale = _COARSE_LENGTH / (
            math.sqrt(np.bincount(columns, weights**2, width).max()) or 1
        )
        self.weights, self.coarse = (
            np.zeros((VECTOR_WIDTH, width), dtype) for dtype in (float, np.uint16)
        )
        self.weights[buckets, columns] = weights
        self.coarse[buckets, columns] = np.ceil(weights * self.scale)

    def weights_at(self, buckets: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self.weights[buckets, columns]


def _iter_tiles(postings: pa.Table, size: int) -> Iterator[Tile]:
    """Split the `postings` of a shard with `size` chunks into tiles that fit in the CPU cache, in chunk id order."""
    edges = np.unique(
        np.minimum([*_FIRST_TILES, *range(0, size, _CHUNKS_AT_ONCE), size], size)
    )
    members, weights = (
        pc.list_flatten(postings[name]).to_numpy() for name in ("members", "weights")
    )
    buckets = np.repeat(
        postings["bucket"].to_numpy().astype(np.int16),
        pc.list_value_length(postings["members"]).to_numpy(),
    )
    tile_ids = np.repeat(
        np.arange(len(edges) - 1, dtype=np.min_scalar_type(len(edges))), np.diff(edges)
    )[members]
    for tile_id, (first, stop) in enumerate(pairwise(edges.tolist())):
        indices = np.flatnonzero(tile_ids == tile_id)
        yield Tile(
            first,
            stop - first,
            buckets[indices],
            members[indices] - first,
            weights[indices],
        )


class QueryBatch:
    """Sparse query vectors of similar size, zero-padded and stored one per column of `buckets` and `factors`."""

    def __init__(self, vectors: pa.Table):
        query_rows, buckets = flatten_lists(vectors["buckets"])
        self.sizes = np.bincount(query_rows, minlength=len(vectors))
        self.buckets, self.factors = (
            np.zeros((self.sizes.max(), len(vectors)), dtype)
            for dtype in (np.int16, float)
        )
        coords = positions_in_runs(query_rows), query_rows
        self.buckets[coords], self.factors[coords] = (
            buckets.to_numpy(),
            pc.list_flatten(vectors["weights"]).to_numpy(),
        )
        norms = np.linalg.norm(self.factors, axis=0)
        self.scales = _COARSE_LENGTH / np.where(norms > 0, norms, 1)
        self.coarse = np.ceil(self.factors * self.scales).astype(np.uint16)
        # Term counts within a query are usually equal. Dividing by the GCD makes them ones, which avoids multiplication.
        divisors = np.gcd.reduce(self.coarse).clip(min=1)
        self.coarse, self.scales = self.coarse // divisors, self.scales / divisors

    def contenders(
        self, tile: Tile, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query row and tile column of each pair that may score above 0 and tie or beat the threshold."""
        coarse_thresholds = (
            ((thresholds - _TIE_MARGIN) * self.scales * tile.scale)
            .clip(1, np.iinfo(np.uint16).max)
            .astype(np.uint16)
        )
        width, candidates = tile.coarse.shape[1], []
        for strip in iter_row_strips(len(thresholds), width):
            max_terms = self.sizes[strip].max()
            all_ones = (self.coarse[:max_terms, strip] == 1).all()
            upper_bounds = np.zeros((strip.stop - strip.start, width), np.uint16)
            for buckets, factors in zip(
                self.buckets[:max_terms, strip], self.coarse[:max_terms, strip, None]
            ):
                term_scores = tile.coarse.take(buckets, axis=0)
                if not all_ones:
                    term_scores *= factors
                upper_bounds += term_scores
            candidates.append(
                np.flatnonzero(upper_bounds >= coarse_thresholds[strip, None])
                + strip.start * width
            )
        return np.divmod(np.concatenate(candidates), width)

    def scores(
        self, tile: Tile | QuantizedShard, query_rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return self._products(self.factors, tile.weights_at, query_rows, columns)

    def _products(
        self,
        factors: np.ndarray,
        lookup: Callable,
        query_rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        term_products = (
            term_factors[query_rows] * lookup(buckets[query_rows], columns)
            for buckets, term_factors in zip(
                self.buckets[: self.sizes[query_rows].max(initial=0)], factors
            )
        )
        return sum(term_products, np.zeros(len(query_rows)))


class QuantizedQueryBatch(QueryBatch):
    """A batch of quantized queries, whose candidates are pruned to the possible top `k` of a `QuantizedShard`."""

    def __init__(
        self, vectors: pa.Table, quantized_queries: list[QuantizedQuery], k: int
    ):
        super().__init__(vectors)
        self.tallies, self.k = quantized_queries, k
        self.units, self.slacks = np.array(
            [(query.unit, query.slack) for query in quantized_queries]
        ).T

    def contenders(
        self, tile: QuantizedShard, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        query_rows, columns, upper_bounds = map(
            np.concatenate, zip(*self._reaching(tile, thresholds))
        )
        low_count_factors = self.factors * has_low_count(self.factors, self.units)
        upper_bounds -= self._products(
            low_count_factors, tile.excess_at, query_rows, columns
        )
        is_candidate = upper_bounds >= thresholds[query_rows] - _TIE_MARGIN
        query_rows = query_rows[is_candidate]
        columns = columns[is_candidate]
        upper_bounds = upper_bounds[is_candidate]
        # The minimum of any k scores is a valid threshold. Scoring the highest upper bounds gives a tight one.
        needs_pruning = np.bincount(query_rows, minlength=len(thresholds)) > 2 * self.k
        prunable = np.flatnonzero(needs_pruning[query_rows])
        order = prunable[np.lexsort((-upper_bounds[prunable], query_rows[prunable]))]
        top_by_bound = order[positions_in_runs(query_rows[order]) < self.k]
        thresholds = np.where(needs_pruning, np.inf, thresholds)
        np.minimum.at(
            thresholds,
            query_rows[top_by_bound],
            self.scores(tile, query_rows[top_by_bound], columns[top_by_bound]),
        )
        is_candidate = upper_bounds >= thresholds[query_rows] - _TIE_MARGIN
        return np.divmod(
            np.sort(query_rows[is_candidate] * tile.width + columns[is_candidate]),
            tile.width,
        )

    def _reaching(
        self, shard: QuantizedShard, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query rows, columns and upper bounds of the pairs that pass the upper-bound filter."""
        scales = shard.scale / self.units
        scaled_thresholds = (thresholds - _TIE_MARGIN) * scales
        slacks = self.slacks + _TIE_MARGIN * scales
        for strip, upper_bounds in shard.ceilings(self.tallies):
            rows, columns = select_top_k_candidates(
                upper_bounds, scaled_thresholds[strip], slacks[strip], self.k
            )
            if len(rows) > _MOST_CONTENDERS:
                rows, columns = self._without_crowds(shard, strip, rows, columns)
            yield rows + strip.start, columns, upper_bounds[rows, columns] / scales[
                strip
            ][rows]

    def _without_crowds(
        self, shard: QuantizedShard, strip: slice, rows: np.ndarray, columns: np.ndarray
    ) -> list[np.ndarray]:
        needs_full_scan = np.bincount(rows) > _MOST_CONTENDERS
        candidates = [(rows[~needs_full_scan[rows]], columns[~needs_full_scan[rows]])]
        for row in np.flatnonzero(needs_full_scan):
            coords = slice(self.sizes[strip][row]), strip.start + row
            _, top_columns, scores = top_k_per_row(
                shard.products(self.buckets[coords], self.factors[coords])[None], self.k
            )
            candidates.append(
                (np.full(np.count_nonzero(scores), row), top_columns[scores > 0])
            )
        return [np.concatenate(arrays) for arrays in zip(*candidates)]


class _TopKCollector:
    """Tracks each query's running top `k` members of one shard and raises the score `thresholds` in place."""

    def __init__(self, queries: QueryBatch, thresholds: np.ndarray, k: int):
        self.askers = queries
        self.bars = thresholds
        self.k = k
        self.found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def meet(self, tile: Tile | QuantizedShard) -> None:
        query_rows, columns = self.askers.contenders(tile, self.bars)
        scores = self.askers.scores(tile, query_rows, columns)
        meets_threshold = scores >= self.bars[query_rows] - _TIE_MARGIN
        new_matches = (
            query_rows[meets_threshold],
            columns[meets_threshold] + tile.first,
            scores[meets_threshold],
        )
        query_rows, members, scores = map(np.concatenate, zip(self.found, new_matches))
        # Members arrive in id order and the sort is stable, so ties go to the smaller id.
        order = np.lexsort((-_quantize_scores(scores), query_rows))
        ranks = positions_in_runs(query_rows[order])
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        np.maximum.at(self.bars, query_rows[kth], scores[kth])
        self.found = query_rows[top_k], members[top_k], scores[top_k]


def _argsort_by_size_and_sum(weights: pa.ChunkedArray) -> np.ndarray:
    """Return the indices that sort vectors by size, then by weight sum (which is largest for equal weights)."""
    rows, values = flatten_lists(weights)
    return np.lexsort(
        [
            np.bincount(rows, bin_weights, len(weights))
            for bin_weights in (values.to_numpy(), None)
        ]
    )


def _batch_queries(
    queries: pa.Table, k: int
) -> tuple[pa.ChunkedArray, dict[int, QueryBatch]]:
    """Return the query ids in batch order, and the query batches keyed by their start offset."""
    quantized_queries = quantize_queries(queries)
    unquantized_rows = [
        row
        for row in _argsort_by_size_and_sum(queries["weights"]).tolist()
        if row not in quantized_queries
    ]
    vectors = queries.select(["buckets", "weights"]).combine_chunks()
    batches = [
        QuantizedQueryBatch(
            vectors.take(list(rows)), [quantized_queries[row] for row in rows], k
        )
        for _, group_rows in groupby(
            quantized_queries, lambda row: bool(quantized_queries[row].path)
        )
        for rows in batched(group_rows, _QUESTIONS_AT_ONCE)
    ]
    batches += [
        QueryBatch(vectors.take(list(rows)))
        for rows in batched(unquantized_rows, _QUESTIONS_AT_ONCE)
    ]
    offsets = lengths_to_offsets([len(batch.sizes) for batch in batches]).tolist()
    return queries["question_id"].take(
        pa.array([*quantized_queries, *unquantized_rows], pa.int64())
    ), dict(zip(offsets, batches))


def _search_shard(
    collectors: list[_TopKCollector], postings: pa.Table, size: int
) -> None:
    if quantized_collectors := [
        collector
        for collector in collectors
        if isinstance(collector.askers, QuantizedQueryBatch)
    ]:
        shard = QuantizedShard(postings, size)
        for collector in quantized_collectors:
            collector.meet(shard)
    if tiled_collectors := [
        collector for collector in collectors if collector not in quantized_collectors
    ]:
        for tile in _iter_tiles(postings, size):
            for collector in tiled_collectors:
                collector.meet(tile)


def search_shards(queries: pa.Table, shards: Iterator[pa.Table], k: int) -> pa.Table:
    """Return each query's top `k` positive dot products, loading one shard at a time. Ties go to the smaller id."""
    (question_ids, batches), thresholds = _batch_queries(queries, k), np.zeros(
        len(queries)
    )
    top_k = pa.schema(
        {"asker": "int64", "chunk_id": "string", "score": "double"}
    ).empty_table()
    for postings in shards:
        chunk_ids = pc.list_flatten(postings["chunk_ids"])
        collectors = {
            offset: _TopKCollector(
                batch, thresholds[offset : offset + len(batch.sizes)], k
            )
            for offset, batch in batches.items()
        }
        _search_shard(list(collectors.values()), postings, len(chunk_ids))
        matches = [top_k]
        for offset, collector in collectors.items():
            query_rows, members, scores = collector.found
            matches.append(
                pa.table(
                    [query_rows + offset, chunk_ids.take(members), scores],
                    schema=top_k.schema,
                )
            )
        top_k = pa.concat_tables(matches).combine_chunks()
        top_k = top_k.append_column(
            "order", pa.array(-_quantize_scores(top_k["score"].to_numpy()))
        )
        top_k = top_k.sort_by(
            [(name, "ascending") for name in ("asker", "order", "chunk_id")]
        ).drop_columns("order")
        query_rows = top_k["asker"].to_numpy()
        scores = top_k["score"].to_numpy()
        ranks = positions_in_runs(query_rows)
        thresholds[query_rows[ranks == k - 1]] = scores[ranks == k - 1]
        top_k = top_k.filter(ranks < k)
    return top_k.set_column(0, "question_id", question_ids.take(top_k["asker"]))


def _group_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            find_run_offsets(batch["shard"].to_numpy()).tolist()
        )
    )
    return (
        pa.Table.from_batches(shard_runs)
        for _, shard_runs in groupby(runs, lambda run: run["shard"][0].as_py())
    )


def compute_shard_count(chunks: DataFrame) -> int:
    return max(
        math.ceil(
            chunks.count() / get_tile_side(chunks.sparkSession, _CHUNKS_PER_SHARD)
        ),
        1,
    )


def build_inverted_index(chunks: DataFrame, num_shards: int) -> DataFrame:
    """Build a sharded inverted index from `(chunk_id, buckets, weights)` rows."""
    shard = pmod(xxhash64("chunk_id"), lit(num_shards)).cast("int").alias("shard")
    sharded_df = chunks.select(shard, "chunk_id", "buckets", "weights")
    return sharded_df.groupBy("shard").applyInArrow(shard_postings, POSTINGS)


def search_postings(
    vectors_df: DataFrame, index: DataFrame, num_shards: int, k: int
) -> DataFrame:
    """Return `(question_id, chunk_id, score)` candidates that include each query's top `k`.

    `vectors_df` holds materialized `(question_id, buckets, weights)` rows. Queries are partitioned into blocks and shards
    into groups (`lane`). Each task searches one query block against one shard group.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _group_by_shard(batches)
        for table in tables:
            if table["shard"][0].as_py() == _QUESTIONS:
                matches = search_shards(
                    table.select(["question_id", "buckets", "weights"]), tables, k
                )
                yield from matches.to_batches(k * _QUESTIONS_AT_ONCE)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    spark = vectors_df.sparkSession
    num_queries = vectors_df.count()
    num_slots = task_slots(spark)
    parallel_blocks = min(
        num_slots // num_shards, num_queries // _QUESTIONS_WORTH_A_TASK
    )
    num_blocks = max(
        math.ceil(num_queries / get_tile_side(spark, _QUESTIONS_PER_BLOCK)),
        parallel_blocks,
        1,
    )
    num_waves = math.ceil(num_blocks * num_shards / (_SHARDS_PER_TASK * num_slots))
    num_shard_groups = min(math.ceil(num_waves * num_slots / num_blocks), num_shards)
    queries_df = vectors_df.withColumns(
        {
            "shard": lit(_QUESTIONS),
            "block": pmod(xxhash64("question_id"), lit(num_blocks)),
        }
    )
    combined_df = queries_df.withColumn(
        "lane", explode_range(num_shard_groups)
    ).unionByName(
        index.withColumn("lane", col("shard") % num_shard_groups).withColumn(
            "block", explode_range(num_blocks)
        ),
        allowMissingColumns=True,
    )
    partitioned_df = combined_df.repartitionById(
        num_blocks * num_shard_groups,
        (col("block") * num_shard_groups + col("lane")).cast("int"),
    )
    return partitioned_df.sortWithinPartitions("shard").mapInArrow(
        search_partition, "question_id string, chunk_id string, score double"
    )

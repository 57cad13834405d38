"""Top-k search between query rows and candidate rows, without materializing the cross join.

Each group's score matrix is split into tiles of bounded size. A task receives a tile's queries and candidates, scores
them in NumPy and returns only the top matches for each query. A skewed group is simply split into more tiles.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelspark.functions.numbers import SCORE_SCALE
from reelspark.operators.scale.joins import lookup_join
from reelspark.schemas import DOUBLE, build_schema
from reelspark.session import get_shuffle_partitions, task_slots

# Given a tile's queries and candidates, a scorer returns a function that scores a slice of the queries
# against all candidates.
Scorer = Callable[[pa.Table, pa.Table], Callable[[slice], np.ndarray]]

# Overrides the maximum rows per tile side. Within that limit, tiles are as large as possible while keeping all cores busy.
TILE_SIDE_SETTING = "spark.reelspark.tileSide"
_MIN_TILE_AREA = 1 << 22
_TILES_PER_SLOT = 4
# Approximate number of scores a task holds at once, with a minimum row count to keep matrix multiplication efficient.
_STRIP_CELLS = 1 << 16
_STRIP_ROWS = 16
# If more than this fraction of the scores tie at the top-k cutoff, breaking ties first is cheaper than sorting them.
_SORT_THRESHOLD = 1 / 32
_TILE_KEY = ["_tile_row", "_tile_column"]


def get_tile_side(spark: SparkSession, default: int) -> int:
    return int(spark.conf.get(TILE_SIDE_SETTING, str(default)))


def cogroup_shards(
    queries: DataFrame,
    shards: DataFrame,
    keys: Sequence[str],
    query_id_col: str,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup queries and index shards on `keys`, and call `search` with each block of queries and its full shard.

    Both inputs need a `blocks` column: the number of blocks a shard's queries are hashed into, each searched separately.
    """
    spark = queries.sparkSession
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    num_blocks = col("blocks").cast("long")
    queries = queries.withColumn("blocks", pmod(xxhash64(query_id_col), num_blocks))
    shards = shards.toDF(*shards.columns).withColumn(
        "blocks", explode(sequence(lit(0).cast("long"), num_blocks - 1))
    )
    left, right = (
        df.repartition(get_shuffle_partitions(spark), *keys, "blocks").groupBy(
            *keys, "blocks"
        )
        for df in (queries, shards)
    )
    return left.cogroup(right).applyInArrow(
        lambda query_block, shard: (
            search(query_block, shard) if query_block and shard else empty_result
        ),
        schema,
    )


@dataclass(frozen=True)
class TiledSearch:
    """Finds each query's top `k` candidates, by descending score at nine decimals, then ascending `offer_id` columns."""

    asker_id: str
    offer_id: Sequence[str]
    scorer: Scorer
    k: int
    largest_side: int = 32_768

    def across(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `(query id, candidate id, score)` rows that include each query's top `k` across all candidates."""
        grid = self._blocks(
            lit(queries.count()), lit(candidates.count()), queries.sparkSession
        )
        return self._search(queries.withColumns(grid), candidates.withColumns(grid), [])

    def within(
        self, keys: Sequence[str], queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return `(keys, query id, candidate id, score)` rows that include each query's top `k` within its `keys` group."""
        tagged = queries.select(*keys, lit(True).alias("asks")).union(
            candidates.select(*keys, lit(False))
        )
        sizes = tagged.groupBy(*keys).agg(
            count_if("asks").alias("askers"), count_if(~col("asks")).alias("offers")
        )
        grid = self._blocks(col("askers"), col("offers"), queries.sparkSession)
        sizes = sizes.withColumns(grid).drop("askers", "offers")
        return self._search(
            lookup_join(queries, sizes, keys),
            lookup_join(candidates, sizes, keys),
            list(keys),
        )

    def _blocks(
        self, num_queries: Column, num_candidates: Column, spark: SparkSession
    ) -> dict[str, Column]:
        """Compute the number of tile rows and columns for a group with the given query and candidate counts.

        Each extra tile column adds `k` candidates per query to the final ranking, so tiles are wider than they are tall.
        """
        max_side = get_tile_side(spark, self.largest_side)
        area = greatest(
            num_queries / (_TILES_PER_SLOT * task_slots(spark)) * num_candidates,
            lit(_MIN_TILE_AREA),
        )
        width = greatest(
            least(sqrt(area * self.k), num_candidates, lit(max_side)), lit(1)
        )
        height = least(area / width, lit(max_side))
        return {
            "_rows": ceil(num_queries / height),
            "_columns": ceil(num_candidates / width),
        }

    def _search(
        self, queries: DataFrame, candidates: DataFrame, keys: list[str]
    ) -> DataFrame:
        # Both sides often derive from the same table, so re-alias the columns to avoid ambiguous references in the cogroup.
        candidates = candidates.toDF(*candidates.columns)
        spark = queries.sparkSession
        num_partitions = max(
            get_shuffle_partitions(spark), _TILES_PER_SLOT * task_slots(spark)
        )

        def group_by_tile(df: DataFrame, tile_row: Column, tile_column: Column):
            tiled = df.where("_rows > 0 AND _columns > 0").withColumns(
                dict(zip(_TILE_KEY, (tile_row, tile_column)))
            )
            partitioned = tiled.drop("_rows", "_columns").repartition(
                num_partitions, *keys, *_TILE_KEY
            )
            return partitioned.groupBy(*keys, *_TILE_KEY)

        def hash_to_block(count_col: str, *id_cols: str) -> Column:
            return pmod(xxhash64(*id_cols), col(count_col))

        def explode_blocks(count_col: str) -> Column:
            return explode(sequence(lit(0).cast("long"), col(count_col) - 1))

        query_fields = {
            name: queries.schema[name].dataType for name in (*keys, self.asker_id)
        }
        schema = build_schema(
            **query_fields,
            **{name: candidates.schema[name].dataType for name in self.offer_id},
            score=DOUBLE,
        )
        return (
            group_by_tile(
                queries,
                hash_to_block("_rows", self.asker_id),
                explode_blocks("_columns"),
            )
            .cogroup(
                group_by_tile(
                    candidates,
                    explode_blocks("_rows"),
                    hash_to_block("_columns", *self.offer_id),
                )
            )
            .applyInArrow(
                _make_tile_search(
                    list(query_fields), list(self.offer_id), self.scorer, self.k
                ),
                schema,
            )
        )


def _make_tile_search(
    query_id_cols: list[str], candidate_id_cols: list[str], scorer: Scorer, k: int
) -> Callable:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(
            [(name, "ascending") for name in candidate_id_cols]
        )
        strip_results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and candidates.num_rows:
            score_strip = scorer(queries, candidates)
            for strip in iter_row_strips(queries.num_rows, candidates.num_rows):
                rows, columns, scores = top_k_per_row(score_strip(strip), k)
                strip_results.append((rows + strip.start, columns, scores))
        rows, columns, scores = map(np.concatenate, zip(*strip_results))
        matches = {name: queries[name].take(rows) for name in query_id_cols}
        matches |= {name: candidates[name].take(columns) for name in candidate_id_cols}
        return pa.table({**matches, "score": scores})

    return search


def iter_row_strips(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices of a matrix, each small enough to fit in the CPU cache."""
    height = max(_STRIP_CELLS // num_columns, _STRIP_ROWS)
    return (
        slice(start, min(start + height, num_rows))
        for start in range(0, num_rows, height)
    )


def _kth_largest_lower_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Compute a close lower bound on each row's k-th largest value in one pass, from the maxima of strided lanes."""
    height, width = values.shape
    num_lanes = min(width, max(8 * k, 128))
    maxima = (
        values[:, : width - width % num_lanes]
        .reshape(height, -1, num_lanes)
        .max(axis=1)
    )
    return np.sort(maxima, axis=1)[:, max(num_lanes - k, 0), None]


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of each row's top `k` scores, breaking ties by lowest column."""
    width = scores.shape[1]

    def sort_key(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the quantized score (nine decimals) minus a fractional tie-breaker, so keys are unique within a row."""
        return np.floor(values * SCORE_SCALE + 0.5) - columns / width

    candidate_mask = scores >= _kth_largest_lower_bound(scores, k) - 2 / SCORE_SCALE
    if np.count_nonzero(candidate_mask) > scores.size * _SORT_THRESHOLD:
        sort_keys = sort_key(scores, np.arange(width))
        candidate_mask = sort_keys >= _kth_largest_lower_bound(sort_keys, k)
    rows, columns = np.divmod(np.flatnonzero(candidate_mask), width)
    values = scores[rows, columns]
    sort_order = np.lexsort((-sort_key(values, columns), rows))
    top_indices = sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_indices], columns[top_indices], values[top_indices]


def sparse_dot_products(
    queries: pa.Table,
    candidates: pa.Table,
    features_col: str,
    weights_col: str | None = None,
) -> Callable[[slice], np.ndarray]:
    """Return a function that computes sparse dot products between a slice of the queries and all candidates.

    Each vector is a list of distinct features with their weights. Without `weights_col`, this counts shared features.
    """

    def to_coo(table: pa.Table) -> tuple[np.ndarray, pa.ChunkedArray, np.ndarray]:
        lengths = pc.list_value_length(table[features_col]).to_numpy()
        values = (
            pc.list_flatten(table[weights_col]).to_numpy()
            if weights_col
            else np.ones(lengths.sum())
        )
        return (
            np.repeat(np.arange(table.num_rows), lengths),
            pc.list_flatten(table[features_col]),
            values,
        )

    query_rows, query_features, query_weights = to_coo(queries)
    candidate_rows, candidate_features, candidate_weights = to_coo(candidates)
    vocabulary = pc.unique(query_features)
    query_features, candidate_features = (
        pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
        for features in (query_features, candidate_features)
    )
    feature_order = np.argsort(candidate_features, kind="stable")
    candidate_rows, candidate_weights = (
        candidate_rows[feature_order],
        candidate_weights[feature_order],
    )
    offsets = np.searchsorted(
        candidate_features[feature_order], np.arange(len(vocabulary) + 1)
    )

    def score_strip(strip: slice) -> np.ndarray:
        scores = np.zeros((strip.stop - strip.start, candidates.num_rows))
        for i in range(*np.searchsorted(query_rows, (strip.start, strip.stop))):
            postings = slice(offsets[query_features[i]], offsets[query_features[i] + 1])
            scores[query_rows[i] - strip.start][candidate_rows[postings]] += (
                query_weights[i] * candidate_weights[postings]
            )
        return scores

    return score_strip

"""Exact nearest neighbor search over dense vectors by cosine similarity. See `cells` for approximate search.

Vectors are rows of `(vec_id, embedding)`. A query never matches the stored vector with the same id.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    greatest,
    size,
)

from reelspark.operators.scale.joins import lookup_join
from reelspark.operators.scale.ranking import by_score, top_n, top_n_distinct
from reelspark.operators.scale.tiles import TiledSearch
from reelspark.sources.scratch import materialize

DEFAULT_NUM_NEIGHBORS = 5


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )


def dense_cosines(askers: pa.Table, offers: pa.Table) -> Callable[[slice], np.ndarray]:
    query_vectors = to_unit_vectors(askers["embedding"])
    candidate_vectors = to_unit_vectors(offers["embedding"])
    return lambda query_slice: query_vectors[query_slice] @ candidate_vectors.T


def filter_valid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Keep rows whose embedding has exactly `dimension` values, all finite and at least one nonzero."""
    vector = col("embedding")
    # NaN sorts above infinity in Spark, so the largest magnitude is finite only if all values are.
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_complete = (size(vector) == dimension) & (
        size(array_compact(vector)) == dimension
    )
    return df.filter(is_complete & (max_abs > 0) & (max_abs < math.inf)).select(
        "vec_id", "embedding"
    )


def prune_duplicate_vectors(stored_vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids per distinct embedding, since no other duplicate can rank in a query's top `k`."""
    return top_n(stored_vectors, ["embedding"], ["vec_id"], k + 1).select(
        col("vec_id").alias("neighbor_id"), "embedding"
    )


def search_deduplicated(
    queries: DataFrame, search: Callable[[DataFrame], DataFrame], k: int
) -> DataFrame:
    """Search for `k + 1` matches per distinct embedding, then return each query's top `k`, excluding self-matches."""
    distinct_queries = materialize(
        queries.groupBy("embedding").agg(F.min("vec_id").alias("asker")), "questions"
    )
    top_matches = top_n_distinct(
        search(distinct_queries), ["asker"], by_score("neighbor_id"), k + 1
    ).drop("rank")
    query_mapping = lookup_join(queries, distinct_queries, ["embedding"]).select(
        "vec_id", "asker"
    )
    neighbors = lookup_join(query_mapping, top_matches, ["asker"], "inner").filter(
        "vec_id != neighbor_id"
    )
    return top_n(neighbors, ["vec_id"], by_score("neighbor_id"), k).select(
        "vec_id", "rank", "neighbor_id", "score"
    )


def find_nearest_vectors(
    queries: DataFrame, stored_vectors: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """Return each query's exact `k` nearest neighbors. Compute cost is O(queries * stored vectors)."""
    candidates = materialize(prune_duplicate_vectors(stored_vectors, k), "vectors")
    search = TiledSearch("asker", ["neighbor_id"], dense_cosines, k + 1)
    return search_deduplicated(
        queries, lambda askers: search.across(askers, candidates), k
    )

"""Tests for exact search over a sharded inverted index. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from reelspark.functions.term_vectors import VECTOR_WIDTH
from reelspark.operators.knowledge import postings
from reelspark.operators.scale.ranking import by_score, top_n
from reelspark.session import task_slots
from tests.brute_force import rank_top_n
from tests.support import assert_rows_equal


def _random_unit_vectors(seed: int, count: int) -> np.ndarray:
    """Generate one-hot, sparse and dense unit vectors, with many equal weights to produce ties."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((count, VECTOR_WIDTH))
    for row, nnz in zip(matrix, rng.choice([1, 1, 2, 3, 3, 12, VECTOR_WIDTH], count)):
        row[rng.choice(max(nnz, 20), nnz, replace=False)] = rng.integers(
            1, rng.choice([2, 2, 900]), nnz
        )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_sparse_table(matrix: np.ndarray, id_column: str) -> pa.Table:
    ids = [f"{'aé🌙￮'[row % 4]}{row}" for row in range(len(matrix))]
    buckets = [np.flatnonzero(row).astype(np.int32) for row in matrix]
    return pa.table(
        {
            id_column: ids,
            "buckets": buckets,
            "weights": [row[row > 0] for row in matrix],
        }
    )


def _build_test_case(
    num_questions: int, num_chunks: int, k: int
) -> tuple[pa.Table, pa.Table, list[tuple]]:
    question_vectors = _random_unit_vectors(1, num_questions)
    chunk_vectors = _random_unit_vectors(2, num_chunks)
    tables = (
        _to_sparse_table(question_vectors, "question_id"),
        _to_sparse_table(chunk_vectors, "chunk_id"),
    )
    expected = []
    question_ids, chunk_ids = (table[0].to_pylist() for table in tables)
    for question, scores in zip(
        question_ids, (question_vectors @ chunk_vectors.T).tolist()
    ):
        hits = rank_top_n(
            {chunk: score for chunk, score in zip(chunk_ids, scores) if score > 0}, k
        )
        expected += [(question, chunk, score) for _, chunk, score in hits]
    return *tables, expected


@pytest.mark.parametrize(("asking", "stored", "k"), [(200, 3000, 5), (1100, 90, 1)])
def test_upper_bound_pruning_preserves_top_k_and_ties(asking, stored, k):
    questions, chunks, expected = _build_test_case(asking, stored, k)
    chunks = chunks.append_column("shard", pa.array(np.zeros(stored, np.int32)))
    shards = (
        postings.shard_postings(half)
        for half in (chunks[stored // 2 :], chunks[: stored // 2])
    )
    assert_rows_equal(postings.search_shards(questions, shards, k), expected)


def test_each_task_returns_only_top_k_across_its_shards(spark):
    (questions, chunks, expected), slots = _build_test_case(
        10, 100 * task_slots(spark), 2
    ), task_slots(spark)
    index = postings.build_inverted_index(spark.createDataFrame(chunks), 5 * slots)
    hits_df = postings.search_postings(
        spark.createDataFrame(questions), index, 5 * slots, 2
    )
    assert hits_df.count() <= len(expected) * slots
    assert_rows_equal(
        top_n(hits_df, ["question_id"], by_score("chunk_id"), 2).drop("rank"), expected
    )

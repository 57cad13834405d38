"""Tests for the compute and shuffle cost of chat answers. Vectors, catalogs and questions are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from reelspark.functions.term_vectors import VECTOR_WIDTH
from reelspark.operators.knowledge import postings
from tests.brute_force import rank_top_n
from tests.support import assert_rows_equal
from tests.test_postings import _to_sparse_table


def _random_term_vectors(
    seed: int, num_docs: int, doc_lengths: list[int]
) -> np.ndarray:
    """Generate unit vectors for documents of the given lengths with Zipf-distributed terms, plus 40 equal-weight ones."""
    rng = np.random.default_rng(seed)
    docs = (
        rng.zipf(1.2, length) % VECTOR_WIDTH
        for length in rng.choice(doc_lengths, num_docs)
    )
    matrix = np.array([np.bincount(doc, minlength=VECTOR_WIDTH) for doc in docs])
    equal_weight_vectors = np.tri(40, VECTOR_WIDTH)
    matrix = np.vstack([matrix, equal_weight_vectors])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize(("copies", "k"), [(0, 5), (0, 1), (4000, 5)])
def test_term_vector_search_returns_exact_top_k_while_scoring_few_pairs(
    monkeypatch, copies, k
):
    queries = _random_term_vectors(1, 150, [1, 3, 7, 12, 20, 400])
    corpus = _random_term_vectors(2, 4000, [2, 40, 90, 800])
    corpus = np.vstack([corpus, np.tile(queries[-35], (copies, 1))])
    questions, chunks, expected = (
        _to_sparse_table(queries, "question_id"),
        _to_sparse_table(corpus, "chunk_id"),
        [],
    )
    chunk_ids = chunks["chunk_id"].to_pylist()
    for question_id, scores in zip(
        questions["question_id"].to_pylist(), (queries @ corpus.T).tolist()
    ):
        hits = rank_top_n(
            {
                chunk_id: score
                for chunk_id, score in zip(chunk_ids, scores)
                if score > 0
            },
            k,
        )
        expected += [(question_id, chunk_id, score) for _, chunk_id, score in hits]
    pair_counts = []
    score_fn = postings.QueryBatch.scores
    monkeypatch.setattr(
        postings.QueryBatch,
        "scores",
        lambda *args: pair_counts.append(len(args[-1])) or score_fn(*args),
    )
    monkeypatch.delattr(postings, "Tile")
    chunks = chunks.append_column("shard", pa.array(np.zeros(len(chunks), np.int32)))
    shards = (postings.shard_postings(chunks[offset::2]) for offset in (1, 0))
    assert_rows_equal(postings.search_shards(questions, shards, k), expected)
    assert sum(pair_counts) < len(queries) * len(corpus) / 50

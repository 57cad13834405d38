"""Tests for the hashing cost of building term vectors."""

import pyarrow as pa
import pytest

from reelspark.functions import term_vectors
from tests import brute_force


def test_each_term_is_hashed_once_per_batch(monkeypatch):
    hashed_terms = []
    original_term_bucket = term_vectors.term_bucket
    monkeypatch.setattr(
        term_vectors,
        "term_bucket",
        lambda term: hashed_terms.append(term) or original_term_bucket(term),
    )
    token_lists = pa.array([None, [], *[["thé", "end", "thé"]] * 50])
    null_vector, empty_vector, *vectors = term_vectors.count_terms(
        token_lists
    ).to_pylist()
    assert sorted(hashed_terms) == ["end", "thé"]
    assert null_vector == {"buckets": None, "weights": None} and empty_vector == {
        "buckets": [],
        "weights": [],
    }
    for vector in vectors:
        assert dict(zip(*vector.values())) == pytest.approx(
            brute_force.build_term_vector("thé end thé")
        )


def test_count_terms_handles_batch_with_no_terms():
    token_lists = pa.array([[]], pa.list_(pa.string()))
    assert term_vectors.count_terms(token_lists).to_pylist() == [
        {"buckets": [], "weights": []}
    ]

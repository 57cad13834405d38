"""Top-k inner products against all products."""

import math

import numpy as np
import pytest

from reelspark.llm.inner_products import (
    Bucket,
    Search,
    Vectors,
    bucket_by_norm,
    top_inner_products,
)
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_rows_equal, create_df


def _brute_force_top_k(
    queries: dict, vectors: dict, k: int, skip_own_id: bool
) -> list[tuple]:
    expected = []
    for query_id, query in queries.items():
        others = (
            item
            for item in vectors.items()
            if not (skip_own_id and item[0] == query_id)
        )
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return expected


def _search(spark, kind: str, queries, vectors, k: int, **options):
    sides = (
        add_conflicting_columns(
            create_df(spark, f"{name} long, vector array<{kind}>", rows),
            "score",
            "rank",
            "length",
            "id",
        )
        for name, rows in (("query_id", queries), ("vec_id", vectors))
    )
    return top_inner_products(*sides, k, **options)


@pytest.mark.parametrize("coordinate_cosine", [0.0, 0.9])
def test_integer_scores_are_exact_with_ties_copies_and_unusable_rows(
    spark, coordinate_cosine
):
    rng = np.random.default_rng(6)
    usable = (
        rng.integers(-3, 4, (1500, 4)) * rng.choice([1, 1, 2, 5], (1500, 1))
    ).tolist() + [[15, 15, 0, 0]] * 700
    usable += [[], [0, 0], [1], [0, 0, 0, 0, 2**31 + 1], [0, 0, 0, 1, 2**31]]
    vectors = dict(zip(rng.permutation(len(usable)).tolist(), usable))
    queries = dict([*list(vectors.items())[::25], *list(vectors.items())[-5:]])
    unusable = [(None, [99, 99]), (-1, None), (-2, [99, None]), (-3, [2**62])]
    sides = (
        [*rows.items(), *list(rows.items())[:30], *unusable]
        for rows in (queries, vectors)
    )
    found = _search(
        spark,
        "long",
        *sides,
        5,
        skip_own_id=True,
        coordinate_cosine=coordinate_cosine,
        values_per_task=300,
    )
    assert_rows_equal(found, _brute_force_top_k(queries, vectors, 5, True))


def test_floating_point_vectors_and_fewer_candidates_than_asked(spark):
    vectors = {1: [0.5, -1.0], 2: [-2.0, 0.25], 3: [1e-200, 0.0]}
    queries = {1: [1.0, 1.0], 9: [-1.0, 0.0]}
    found = _search(
        spark,
        "double",
        queries.items(),
        [*vectors.items(), (4, [math.nan]), (5, [-math.inf])],
        5,
    )
    assert_rows_equal(found, _brute_force_top_k(queries, vectors, 5, False))


@pytest.mark.parametrize("spread", [0, 1], ids=["by coordinates", "by length"])
def test_pruning_spares_most_products_and_loses_nothing(monkeypatch, spread):
    rng = np.random.default_rng(7)
    values = rng.normal(size=(100, 16))[
        rng.integers(100, size=20_000)
    ] + 0.05 * rng.normal(size=(20_000, 16))
    values *= np.exp(spread * rng.normal(size=(20_000, 1))) / np.linalg.norm(
        values, axis=1, keepdims=True
    )
    vectors = Vectors(np.arange(20_000), values, np.linalg.norm(values, axis=1))
    products = []

    def counting(method, cost):
        def counted(bucket, queries, bounds):
            found = list(method(bucket, queries, bounds))
            products.append(cost(bucket, queries, found))
            return found

        monkeypatch.setattr(Bucket, method.__name__, counted)

    counting(
        Bucket.search_by_length,
        lambda bucket, queries, _: len(bucket.vectors.ids) * len(queries.ids),
    )
    counting(
        Bucket.search_by_coordinates,
        lambda _, __, found: sum(len(rows) for rows, *_ in found),
    )
    search = Search(vectors.take(slice(100)), np.full(100, -np.inf), 3, False, 0.9).run(
        bucket_by_norm(vectors)
    )
    assert (
        search.ids.reshape(100, 3).tolist()
        == np.argsort(-values[:100] @ values.T)[:, :3].tolist()
    )
    assert sum(products) < 0.1 * 100 * 20_000

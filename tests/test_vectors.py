"""Tests for dense vector search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from reelspark.operators.knowledge import cells, vectors
from reelspark.operators.scale.tiles import TILE_SIDE_SETTING
from reelspark.plans import knowledge as plans
from reelspark.plans import knowledge_sql
from reelspark.schemas import CELL_MEMBERS, CELL_REGIONS, EMBEDDINGS
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_ranked_lists,
    run_sql,
    settings,
    count_shuffled_rows,
)


def _brute_force_nearest(
    queries: dict[int, list], corpus: dict[int, list]
) -> list[tuple]:
    unit_vectors = vectors.normalize_rows(np.array(list(corpus.values()), float))
    expected = []
    for vec_id, query in queries.items():
        similarities = dict(
            zip(corpus, (unit_vectors @ query / np.linalg.norm(query)).tolist())
        )
        similarities.pop(vec_id, None)
        expected += [(vec_id, *hit) for hit in brute_force.rank_top_n(similarities, 5)]
    return expected


def _compute_recall(approx, exact) -> float:
    approx, exact = collect_ranked_lists(approx), collect_ranked_lists(
        exact, noise=1e-9
    )
    true_positives = sum(
        dict(exact[vec_id]).get(neighbor) == pytest.approx(score)
        for vec_id in approx
        for neighbor, score in approx[vec_id]
    )
    return true_positives / sum(map(len, exact.values()))


def test_exact_search_handles_ties_duplicates_and_invalid_vectors(spark):
    rng = np.random.default_rng(20)
    valid = (
        [row for row in rng.integers(-2, 3, (120, 3)).tolist() if any(row)]
        + [[1, 2, 0]] * 60
        + [[2.0**100, 0, 0]]
    )
    corpus = dict(zip(rng.permutation(len(valid)).tolist(), valid))
    invalid = [
        None,
        [],
        [1, 2],
        [0, -0.0, 0],
        [1, None, 1],
        [1, math.nan, 1],
        [1, -math.inf, 1],
        [1, 1, 1, None],
    ]
    df = vectors.filter_valid_vectors(
        create_df(
            spark, EMBEDDINGS, [*corpus.items(), *enumerate(invalid, start=1000)]
        ),
        3,
    )
    with settings(spark, {TILE_SIDE_SETTING: 16}):
        assert_rows_equal(
            vectors.find_nearest_vectors(df, df), _brute_force_nearest(corpus, corpus)
        )


def test_persisted_index_has_high_recall_on_unseen_queries_with_few_probes(
    spark, warehouse
):
    rng = np.random.default_rng(21)
    centers = rng.normal(size=(40, 16))
    points = (
        (centers[rng.integers(40, size=3100)] + 0.3 * rng.normal(size=(3100, 16)))
        .astype(np.float32)
        .tolist()
    )
    corpus = dict(enumerate(points[:3000]))
    queries = dict(enumerate(points[3000:], start=3000))
    warehouse.vector_index.save(
        cells.build_cell_index(create_df(spark, EMBEDDINGS, corpus.items()))
    )

    index = warehouse.vector_index.load()
    region = index.regions.first()
    assert (
        region.probes * region.share <= index.regions.count() / 20
        and index.members.count() == len(corpus)
    )
    neighbors_df = cells.search_cell_index(
        create_df(spark, EMBEDDINGS, queries.items()), index
    )
    assert _compute_recall(neighbors_df, _brute_force_nearest(queries, corpus)) >= 0.85


def test_approximate_search_has_high_recall_on_sample_data(spark, data_dir):
    archive = str(data_dir / "sf0.01")
    assert (
        _compute_recall(
            plans.vector_search_approx(spark, archive),
            run_sql(knowledge_sql.VECTOR_SEARCH, archive),
        )
        >= 0.85
    )


def test_query_is_shuffled_once_per_task_instead_of_per_region(spark, monkeypatch):
    points = (
        np.random.default_rng(32).normal(size=(1600, 8)).astype(np.float32).tolist()
    )
    corpus = dict(enumerate(points[:1200]))
    queries = dict(enumerate(points[1200:], start=1200))
    regions = [
        {"region": n, "center": points[n], "probes": 60, "share": 1.0}
        for n in range(60)
    ]
    members = [
        {
            "region": n % 60,
            "part": n % 7 // 6,
            "cell": 0,
            "neighbor_id": n,
            "embedding": points[n],
        }
        for n in corpus
    ]
    index = cells.CellIndex(
        create_df(spark, CELL_REGIONS, regions), create_df(spark, CELL_MEMBERS, members)
    )
    monkeypatch.setattr(cells, "task_slots", lambda _: 2, raising=False)
    neighbors_df = cells.search_cell_index(
        create_df(spark, EMBEDDINGS, queries.items()), index
    ).drop("score")
    assert count_shuffled_rows(neighbors_df) < len(queries) * len(regions)
    assert_rows_equal(
        map(tuple, neighbors_df.collect()),
        [hit[:-1] for hit in _brute_force_nearest(queries, corpus)],
    )

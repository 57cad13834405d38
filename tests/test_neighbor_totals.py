"""Tests for aggregating neighbor scores over full user histories. All users, items and scores are synthetic."""

import random
from collections import Counter

import pytest

from reelspark.operators.recommend import serving
from reelspark.operators.scale.tiles import TILE_SIDE_SETTING
from tests.brute_force import rank_top_n
from tests.support import assert_rows_equal, create_df, settings, count_shuffled_rows


@pytest.mark.parametrize(
    "side", [16, 10_000], ids=["a history beyond one task", "all histories whole"]
)
def test_score_totals_are_exact_without_shuffling_all_candidates(
    spark, monkeypatch, side
):
    rng = random.Random(31)
    ids = [f"{prefix}{n}" for prefix in ("tt", "🌙", "\uffee") for n in range(100)]
    neighbor_scores = {
        item: {neighbor: rng.randint(1, 4) / 8 for neighbor in rng.sample(ids, 40)}
        for item in ids[5:]
    }
    items_by_user = {
        f"u{user}": rng.sample(ids, length)
        for user, length in enumerate([30] + [5] * 400)
    }
    expected, candidate_count = [], 0
    for user, items in items_by_user.items():
        totals = sum((Counter(neighbor_scores.get(item)) for item in items), Counter())
        unseen_totals = {
            item: total for item, total in totals.items() if item not in items
        }
        expected += [
            (user, item, "movies", rank, total)
            for rank, item, total in rank_top_n(unseen_totals, 3)
        ]
        candidate_count += len(totals)

    history_rows = [
        (user, item, "movies")
        for user, items in items_by_user.items()
        for item in items
    ]
    histories_df = create_df(
        spark, "user_id string, item_id string, content_type string", history_rows
    )
    neighbor_rows = [
        (item, "movies", *entry)
        for item, scores in neighbor_scores.items()
        for entry in scores.items()
    ]
    neighbors_df = create_df(
        spark,
        "item_id string, content_type string, similar_item_id string, score double",
        neighbor_rows,
    )
    monkeypatch.setattr(serving, "materialize", lambda df, _: df)
    with settings(spark, {TILE_SIDE_SETTING: side}):
        result_df = serving._recommend_from_neighbors(
            histories_df.drop("item_id").distinct(), histories_df, neighbors_df, 3
        )
    assert count_shuffled_rows(result_df) < candidate_count / 3
    assert_rows_equal(map(tuple, result_df.collect()), expected)

"""Evaluate the recommender against brute-force scoring and on held-out items. All users and items are synthetic."""

import random
from collections import defaultdict
from statistics import mean

import pytest
from reelspark.operators.recommend import serving
from reelspark.operators.recommend.datasets import histories
from reelspark.operators.scale.ordered import SMALL_GROUP_SETTING
from reelspark.plans import inputs_sql
from reelspark.plans import recommendations as plans
from reelspark.schemas import NEIGHBORS
from reelspark.sources.tables import create_empty_df
from tests.brute_force import ReferenceRecommender, rank_top_n
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_ranked_lists,
    run_sql,
    settings,
    to_tuples,
    write_archive,
)

ITEM_IDS = [f"{prefix}{i}" for prefix in ("tt", "é", "🌙", "\uffee") for i in range(30)]


def _random_genres(rng: random.Random) -> dict[str, list[str]]:
    return {
        item: sorted(rng.sample(["Drama", "drama", "Comedy"], rng.randint(0, 2)))
        for item in ITEM_IDS[5:]
    }


def _random_histories(rng: random.Random, lengths: list[int]) -> list[tuple]:
    return [
        (f"u{user}", item)
        for user, length in enumerate(lengths)
        for item in rng.sample(ITEM_IDS, length)
    ]


def _make_input_dfs(spark, user_item_pairs: list[tuple], genres: dict):
    interactions_df = create_df(
        spark,
        "user_id string, item_id string, content_type string",
        [(*p, "movies") for p in user_item_pairs],
    )
    return (
        histories(interactions_df),
        create_df(
            spark,
            "content_type string, item_id string, genres array<string>",
            [("movies", *g) for g in genres.items()],
        ),
    )


HISTORY_LENGTHS = {
    "no giant": [3] * 80,
    "one giant": [120] + [2] * 40,
    "overlapping giants": [110, 70, 40, 9] + [3] * 60,
    "more long histories than bits": [9] * 70 + [30],
    "two hundred long histories": [*range(10, 30)] * 10 + [120] + [4] * 200,
}


def _compute_recall(
    reference: ReferenceRecommender, neighbor_lists: dict[str, list[tuple]]
) -> float:
    """Return recall@10 against the exact neighbors, counting ties as hits. Assert that all scores are exact."""
    exact = reference.neighbors(10)
    hit_count = 0
    for item, ranked in neighbor_lists.items():
        for neighbor, score in ranked:
            assert item != neighbor and reference.cosine(item, neighbor) > 0
            assert abs(score - reference.score(item, neighbor)) < 1e-9
            hit_count += score >= exact[item][-1][2] - 1e-9
    return hit_count / sum(map(len, exact.values()))


def test_popularity_fallback_skips_seen_items_for_any_history_length(spark):
    user_item_pairs = _random_histories(random.Random(15), [118, 120, 40, 40, 1])
    interactions_df, _ = _make_input_dfs(spark, user_item_pairs, {})
    users_df = create_df(
        spark,
        "user_id string, content_type string",
        [(user, "movies") for user in ("u0", "u1", "u4", "new")],
    )
    with settings(spark, {SMALL_GROUP_SETTING: 1}):
        model = serving.Model(
            create_empty_df(spark, NEIGHBORS), serving.popularity(interactions_df)
        )
    reference = ReferenceRecommender(user_item_pairs, {})
    expected = [
        (user, item, "movies", rank, 0.0, True)
        for user in ("u0", "u4", "new")
        for rank, item in enumerate(reference.popular_unseen(user, 5), start=1)
    ]
    assert_rows_equal(serving.recommend(users_df, interactions_df, model, 5), expected)


def test_every_interaction_is_either_accepted_or_rejected(spark, tmp_path):
    rows = [
        ("u", "a", "1", "movies"),
        ("", "a", "1", "series"),
        ("u", "", "2", "movie"),
        ("u", "b", "x", ""),
    ]
    archive = write_archive(tmp_path, interactions=rows)
    assert_rows_equal(
        plans.interactions_import(spark, archive), [("movies", "u", "a", 1)]
    )
    assert_rows_equal(
        plans.interactions_rejected(spark, archive),
        [
            ("series", None, "a", "1", "user_id"),
            ("movie", "u", None, "2", "content_type"),
            ("", "u", "b", "x", "content_type"),
        ],
    )


@pytest.fixture(scope="module")
def sample(data_dir):
    """Return the sample archive path, with its interactions and genres grouped by content type."""
    archive = str(data_dir / "sf0.01")
    interactions = defaultdict(list)
    genres = defaultdict(dict)
    for content_type, *interaction in to_tuples(
        run_sql(inputs_sql.INTERACTIONS, archive)
    ):
        interactions[content_type].append(interaction)
    for content_type, item, _, genre_names in to_tuples(
        run_sql(inputs_sql.ITEMS, archive)
    ):
        genres[content_type][item] = genre_names
    return archive, interactions, genres


def _ranked_lists_for_type(
    rows: list[tuple], content_type: str
) -> dict[str, list[tuple]]:
    return collect_ranked_lists(row[1:] for row in rows if row[0] == content_type)


def test_sample_approximate_neighbors_have_high_recall(spark, sample):
    archive, interactions, genres = sample
    rows = to_tuples(plans.item_similarity_approx(spark, archive))
    for content_type in interactions:
        assert (
            _compute_recall(
                ReferenceRecommender(
                    [row[:2] for row in interactions[content_type]],
                    genres[content_type],
                ),
                _ranked_lists_for_type(rows, content_type),
            )
            >= 0.95
        )


def test_sample_trained_neighbor_lists_are_complete_and_beat_popularity_baseline(
    spark, sample
):
    archive, interactions, genres = sample
    rows = to_tuples(plans.similar_items_training(spark, archive))
    for content_type in interactions:
        reference, neighbor_lists = ReferenceRecommender(
            [row[:2] for row in interactions[content_type]], genres[content_type]
        ), _ranked_lists_for_type(rows, content_type)
        known_items = {*reference.users, *genres[content_type]}
        assert {
            item: len(ranked) for item, ranked in neighbor_lists.items()
        } == dict.fromkeys(known_items, 10)
        trained_pairs = [
            (item, neighbor)
            for item, ranked in neighbor_lists.items()
            for neighbor, _ in ranked
        ]
        assert all(
            item != neighbor and neighbor in known_items
            for item, neighbor in trained_pairs
        )
        baseline_pairs = [
            (item, neighbor)
            for item in known_items
            for neighbor in [i for i in reference.by_popularity[:11] if i != item][:10]
        ]
        for similarity in (reference.cosine, reference.genre_overlap):
            assert mean(similarity(*pair) for pair in trained_pairs) > mean(
                similarity(*pair) for pair in baseline_pairs
            )


def test_sample_learned_recommendations_beat_popularity_baseline_on_held_out_items(
    spark, sample
):
    archive, interactions, _ = sample
    rows = to_tuples(plans.user_recommendations_learned(spark, archive))
    for content_type in interactions:
        items_by_recency = defaultdict(dict)
        for user, item, _ in sorted(
            interactions[content_type], key=lambda row: (-row[2], row[1])
        ):
            items_by_recency[user][item] = None
        held_out = {
            user: next(iter(items))
            for user, items in items_by_recency.items()
            if len(items) > 1
        }
        baseline = ReferenceRecommender(
            [
                (user, item)
                for user, item, _ in interactions[content_type]
                if held_out.get(user) != item
            ],
            {},
        )
        recommendations = {
            user: {item for item, _ in ranked}
            for user, ranked in _ranked_lists_for_type(rows, content_type).items()
        }

        assert recommendations.keys() == items_by_recency.keys()
        assert all(
            len(items) == 10 and items <= baseline.users.keys() - baseline.items[user]
            for user, items in recommendations.items()
        )
        baseline_hits = sum(
            item in baseline.popular_unseen(user, 10) for user, item in held_out.items()
        )
        assert (
            sum(item in recommendations[user] for user, item in held_out.items())
            > baseline_hits
        )

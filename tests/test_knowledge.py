"""Compare the knowledge base with brute-force references. All texts, people and chat messages are synthetic."""

import json
import random

import numpy as np
import pytest
from reelspark.operators.catalog import build_catalog
from reelspark.operators.knowledge import chunks, retrieval
from reelspark.operators.scale.tiles import TILE_SIDE_SETTING
from reelspark.plans import knowledge as plans
from reelspark.plans import knowledge_sql
from reelspark.schemas import (
    ENTITIES,
    ENTITY_LINKS,
    RAW_MOVIES,
    RAW_SERIES,
    REPLY_FRAGMENTS,
)
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_chat_questions,
    create_df,
    collect_ranked_lists,
    run_sql,
    settings,
    to_tuples,
)

CHUNK_TEXT_SCHEMA = "chunk_id string, chunk_text string"
HITS_SCHEMA = "question_id string, rank int, chunk_id string"


def test_chunks_overlap_and_cover_every_token(spark):
    chunk_counts = {0: 0, 1: 1, 800: 1, 801: 2, 1480: 2, 1481: 3, 9000: 14}
    words = [f"w{i}," for i in range(9000)]
    documents = [
        (size, "\xa0" + " \n\u3000".join(words[:size])) for size in chunk_counts
    ] + [(-1, None)]
    expected = [
        (size, chunk_index, 680 * chunk_index, len(tokens), " ".join(tokens))
        for size, count in chunk_counts.items()
        for chunk_index in range(count)
        for tokens in [words[:size][680 * chunk_index :][:800]]
    ]
    assert_rows_equal(
        chunks.chunk_documents(
            create_df(spark, "doc_id int, text string", documents), "text"
        ),
        expected,
    )


def test_retrieval_matches_brute_force_scoring(spark):
    rng = random.Random(17)
    words = ["the"] * 6 + [f"w{i}" for i in range(30)]
    texts = [
        (
            f"{rng.choice('aé🌙\uffee')}{i}",
            " ".join(rng.choices(words, k=rng.randint(0, 9))),
        )
        for i in range(120)
    ]
    texts += [(f"copy{i}", "the w1") for i in range(60)]
    messages = [
        "???",
        "unheard",
        "The W1!",
        "The W1!",
        *(" ".join(rng.choices(words, k=3)) for _ in range(40)),
    ]
    expected = []
    for request_id, message in enumerate(messages):
        query_vector = brute_force.build_term_vector(message)
        scores = {
            c: sum(
                query_vector.get(b, 0) * w
                for b, w in brute_force.build_term_vector(text).items()
            )
            for c, text in texts
        }
        expected += [
            (request_id, *hit)
            for hit in brute_force.rank_top_n(
                {c: s for c, s in scores.items() if s > 0}, 5
            )
        ]
    questions_df = make_chat_questions(spark, messages)
    chunks_df = chunks.with_term_vector(
        create_df(spark, CHUNK_TEXT_SCHEMA, texts), "chunk_text"
    )
    with settings(spark, {TILE_SIDE_SETTING: 16}):
        assert_rows_equal(
            retrieval.map_results_to_requests(
                questions_df, retrieval.retrieve_chunks(questions_df, chunks_df)
            ),
            expected,
        )


def _random_mentions(rng: random.Random) -> list[tuple]:
    """Generate mentions with a hot key in a third of the chunks, a repeated cast, a long chain and random links."""
    ids = [f"d{i}#0" for i in rng.sample(range(1000), 320)]
    mentions = {(chunk, "star") for chunk in ids[:100]} | {
        (chunk, p) for chunk in ids[80:130] for p in ("p1", "p2")
    }
    mentions |= {
        (chunk, f"p{int(rng.paretovariate(0.3))}")
        for chunk in ids[:300]
        for _ in range(rng.randint(0, 3))
    }
    return sorted(
        mentions
        | {(ids[300 + i + step], f"link{i}") for i in range(19) for step in (0, 1)}
    )


def _make_entity_links(spark, mentions: list[tuple]):
    rows = [(chunk, "person", person, 2) for chunk, person in mentions]
    return create_df(
        spark,
        ENTITY_LINKS,
        rows + [(chunk, "genre", "drama", 1) for chunk in dict(mentions)],
    )


def _brute_force_nearest(
    seeds: list[tuple], mentions: list[tuple], n: int
) -> list[tuple]:
    adjacency = brute_force.build_adjacency(mentions)
    expected = []
    for question, seed_chunk in seeds:
        nearest = sorted(
            brute_force.compute_hop_distances(seed_chunk, adjacency).items(),
            key=lambda entry: entry[::-1],
        )[1 : n + 1]
        expected += [
            (question, rank, *entry) for rank, entry in enumerate(nearest, start=1)
        ]
    return expected


def _make_catalog(spark, movies: dict[str, tuple]):
    fields = ["line_no", "imdb_id", "title", "actors", "plot"]
    rows = [
        dict(zip(fields, (line_no, imdb_id, *movie)))
        for line_no, (imdb_id, movie) in enumerate(movies.items())
    ]
    return build_catalog(
        {
            "movies": create_df(spark, RAW_MOVIES, rows),
            "series": create_df(spark, RAW_SERIES, []),
        }
    )


@pytest.fixture(scope="module")
def archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def sample_people(archive) -> list[tuple]:
    return [
        (row[0], row[2])
        for row in to_tuples(run_sql(knowledge_sql.KB_ENTITY_LINKS, archive))
        if row[1] == "person"
    ]


def test_sample_index_contains_every_chunk_with_its_embedding(spark, archive):
    rows = to_tuples(plans.knowledge_base_ingestion(spark, archive))
    assert_rows_equal(
        [row[:5] for row in rows], run_sql(knowledge_sql.CATALOG_CHUNKS, archive)
    )
    for _, doc_id, _, _, text, metadata, embedding in rows:
        assert "{content_type}/{imdb_id}".format(**json.loads(metadata)) == doc_id
        vector = brute_force.build_term_vector(text)
        assert np.allclose(embedding, [vector.get(bucket, 0) for bucket in range(1536)])


def test_sample_connected_components_match_brute_force(spark, archive, sample_people):
    adjacency = brute_force.build_adjacency(
        [(chunk.rpartition("#")[0], person) for chunk, person in sample_people]
    )
    components = {
        doc: brute_force.compute_hop_distances(doc, adjacency)
        for doc, *_ in to_tuples(run_sql(knowledge_sql.KB_DOCUMENTS, archive))
    }
    assert_rows_equal(
        plans.kb_graph_components(spark, archive),
        [(doc, min(docs), len(docs)) for doc, docs in components.items()],
    )


def test_sample_multi_hop_expansion_matches_brute_force(spark, archive, sample_people):
    seeds = [
        (row[0], row[2])
        for row in to_tuples(run_sql(knowledge_sql.KB_RETRIEVE_CHUNKS, archive))
        if row[1] == 1
    ]
    assert_rows_equal(
        plans.kb_multi_hop_expansion(spark, archive),
        _brute_force_nearest(seeds, sample_people, 50),
    )


def test_sample_champion_list_retrieval_has_high_recall(spark, archive):
    exact = collect_ranked_lists(
        run_sql(knowledge_sql.KB_RETRIEVE_CHUNKS, archive), noise=1e-9
    )
    approximate = collect_ranked_lists(plans.kb_retrieve_approx(spark, archive))
    matched_scores = [
        (score, dict(exact[request_id])[hit])
        for request_id, hits in approximate.items()
        for hit, score in hits
        if hit in dict(exact[request_id])
    ]
    assert all(
        score == pytest.approx(exact_score) for score, exact_score in matched_scores
    )
    assert len(matched_scores) >= 0.9 * sum(map(len, exact.values()))

"""Tests for pluggable language models, encoders and built-in fallbacks. All models, titles and chats are synthetic."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from reelspark.jobs.catalog import upsert_titles
from reelspark.operators.knowledge import encoders, topics
from reelspark.operators.knowledge.language import (
    MODEL_SETTING,
    LanguageModel,
    complete,
    get_configured_model,
)
from reelspark.plans import inputs_sql
from reelspark.plans import knowledge as plans
from reelspark.schemas import RAW_MOVIES
from tests.support import (
    assert_rows_equal,
    make_chat_questions,
    create_df,
    run_sql,
    settings,
    to_tuples,
)

MOVIES = [
    {
        "line_no": 1,
        "imdb_id": "a",
        "title": "Glass Harbor",
        "director": "Ann Lee",
        "plot": "A trip to Port Ember.",
    },
    {
        "line_no": 2,
        "imdb_id": "b",
        "title": "Dry Season",
        "director": "Bo Ray",
        "plot": "Rain skips port ember again.",
    },
]


def test_sample_extractive_answers_contain_correct_director(spark, data_dir):
    archive = str(data_dir / "sf0.01")
    answers = dict(
        to_tuples(plans.chat_answers(spark, archive).select("request_id", "answer"))
    )
    questions = dict(to_tuples(run_sql(inputs_sql.QUESTIONS, archive)))
    assert answers.keys() == questions.keys() and all(answers.values())
    titles = to_tuples(
        run_sql(
            f"SELECT title, director FROM ({inputs_sql.CATALOG}) WHERE director NOT IN ('', 'N/A')",
            archive,
        )
    )
    directors = {f"Who directed {title}?": director for title, director in titles}
    is_correct = [
        directors[message] in answers[request_id]
        for request_id, message in questions.items()
        if message in directors
    ]
    assert is_correct and sum(is_correct) >= 0.9 * len(is_correct)


def _make_flaky_place_extractor() -> LanguageModel:
    """Build a stub that returns truncated JSON, then valid fenced JSON on retry. Prompts without "trip" get no JSON."""
    reply = json.dumps(
        [
            {"kind": "Place", "name": "Port Ember"},
            {"kind": "person", "name": "Ann Lee"},
            {"name": "?"},
        ]
    )

    def load():
        replies = iter([reply[:20], f"Here [all]:\n```json\n{reply}\n```"])
        return lambda prompt: (
            next(replies) if "trip" in prompt else "Sorry, nothing here."
        )

    return LanguageModel(load, backoff_s=0)


def _embed(spark, encoder: encoders.Encoder, texts: list[str]) -> list[np.ndarray]:
    embeddings = dict(
        to_tuples(
            encoder.embed(create_df(spark, "text string", zip(texts)), "text").select(
                "text", "embedding"
            )
        )
    )
    return [np.array(embeddings[text]) for text in texts]


def test_topic_model_gives_related_words_similar_embeddings(spark):
    topic_words = [
        ["ship", "sail", "harbor", "tide", "crew"],
        ["robot", "laser", "orbit", "alien", "probe"],
    ]
    rng = random.Random(22)
    texts = [
        " ".join(["the", *rng.sample(rng.choice(topic_words), 3)]) for _ in range(200)
    ]
    model = topics.train_topic_model(
        create_df(spark, "text string", zip(texts)), "text", topics=1, topic_share=0.75
    )
    ship, harbor, robot, punctuation = _embed(
        spark, model.encoder(), ["ship", "harbor", "robot", "?"]
    )
    assert ship @ harbor > 0.5 > 0.1 > ship @ robot
    assert len(punctuation) == 1536 and not punctuation.any()


def test_language_model_is_loaded_from_spark_config(spark, tmp_path):
    (tmp_path / "shouting_model.py").write_text("def load():\n    return str.upper\n")
    spark.sparkContext.addPyFile(str(tmp_path / "shouting_model.py"))
    assert get_configured_model(spark) is None
    with settings(spark, {MODEL_SETTING: "shouting_model:load"}):
        assert_rows_equal(
            complete(spark.range(1), lit("hello"), get_configured_model(spark)),
            [(0, "HELLO", 1, None)],
        )


def test_sample_embeddings_cover_all_chunks_and_questions(spark, data_dir):
    archive = str(data_dir / "sf0.001")
    rows = to_tuples(plans.kb_model_embeddings(spark, archive))
    expected = [
        ("chunk", chunk_id)
        for chunk_id, *_ in to_tuples(plans.knowledge_base_ingestion(spark, archive))
    ]
    expected += [
        ("question", str(request_id))
        for request_id, _ in to_tuples(run_sql(inputs_sql.QUESTIONS, archive))
    ]
    assert_rows_equal([row[:2] for row in rows], expected)
    assert all(len(row[2]) == 1536 and np.isfinite(row[2]).all() for row in rows)


def _encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, integer or bytes) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    return b"".join(
        (
            encode_varint(tag << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(tag << 3 | 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


def _build_onnx_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model that maps each token ID to its row in `embeddings`."""

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return _encode_protobuf(
            (1, name), (2, _encode_protobuf((1, _encode_protobuf((1, element_type)))))
        )

    weights = _encode_protobuf(
        *((1, size) for size in embeddings.shape),
        (2, 1),
        (8, b"table"),
        (9, embeddings.tobytes()),
    )
    gather = _encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    graph = _encode_protobuf(
        (1, gather),
        (2, b"lookup"),
        (5, weights),
        (11, encode_value_info(b"input_ids", 7)),
        (12, encode_value_info(b"states", 1)),
    )
    return _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))

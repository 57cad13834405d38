"""Tests for dense embeddings from the trained topic encoder. All texts are synthetic."""

import numpy as np

from reelspark.functions.term_vectors import VECTOR_WIDTH
from reelspark.operators.knowledge.topics import train_topic_model
from tests.support import get_executed_plan, create_df


def test_dense_vectors_match_sparse_vectors_without_elementwise_expansion(spark):
    texts = [None, "", *(f"title: w{n} plot: w{n % 7} w{n % 3} the" for n in range(30))]
    df = create_df(spark, "id int, text string", enumerate(texts)).coalesce(1)
    model = train_topic_model(df, "text")
    expected = np.zeros((len(texts), VECTOR_WIDTH), np.float32)
    for row_id, vector in df.select("id", model.vector("text")).collect():
        expected[row_id, vector.buckets] = vector.weights
    embeddings_df = model.encoder().embed(df, "text")
    assert np.allclose(
        [row.embedding for row in sorted(embeddings_df.collect())],
        expected,
        atol=1e-7,
        rtol=0,
    )
    assert "array_repeat" not in get_executed_plan(embeddings_df)

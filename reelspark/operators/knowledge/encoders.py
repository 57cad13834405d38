"""Semantic text encoders that replace hashed term counts with dense embeddings."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, raise_error, when

from reelspark.functions.term_vectors import VECTOR_WIDTH
from reelspark.operators.knowledge.retrieval import (
    DEFAULT_TOP_K,
    rank_top_chunks,
    deduplicate_questions,
    map_results_to_requests,
)
from reelspark.operators.knowledge.vectors import (
    to_list_array,
    dense_cosines,
    normalize_rows,
)
from reelspark.operators.scale.tiles import TiledSearch
from reelspark.sources.scratch import materialize

# Config key for a folder with `model.onnx` and `tokenizer.json`. It must exist on every executor, e.g. via `--archives`.
ENCODER_SETTING = "spark.reelspark.encoderFolder"

_EMBEDDING_TILE_SIZE = 8_192
_TEXT_BATCH_SIZE = 1_024
# Maps each supported transformer input to the tokenizer encoding attribute that provides it.
_MODEL_INPUT_ATTRS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


@dataclass(frozen=True)
class Encoder:
    """A text encoder whose `embed(df, text_col)` adds an `embedding` column of `VECTOR_WIDTH` floats.

    Embeddings are comparable only if their encoders have the same `name`.
    """

    name: str
    embed: Callable[[DataFrame, str], DataFrame]


def get_configured_encoder(spark: SparkSession) -> Encoder | None:
    model_dir = spark.conf.get(ENCODER_SETTING, None)
    return create_onnx_encoder(model_dir) if model_dir else None


def embed_chunks_and_questions(
    chunks_df: DataFrame, questions_df: DataFrame, encoder: Encoder
) -> DataFrame:
    """Embed all chunks and questions in the same vector space, returning `(kind, text_id, embedding, encoder)`."""
    chunk_embeddings_df = encoder.embed(chunks_df, "chunk_text").selectExpr(
        "'chunk'", "chunk_id", "embedding"
    )
    # Spark's size estimate assumes one element per array, so without the hint it would broadcast huge embedding tables.
    message_embeddings_df = encoder.embed(
        deduplicate_questions(questions_df), "message"
    ).hint("merge")
    question_embeddings_df = map_results_to_requests(
        questions_df, message_embeddings_df
    ).selectExpr("'question'", "string(request_id)", "embedding")
    return (
        chunk_embeddings_df.union(question_embeddings_df)
        .toDF("kind", "text_id", "embedding")
        .withColumn("encoder", lit(encoder.name))
    )


def retrieve_by_embedding(
    questions_df: DataFrame,
    chunks_df: DataFrame,
    encoder: Encoder,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Like `retrieve_chunks`, but rank by embedding similarity. The chunks must have been embedded by `encoder`."""
    mismatch_error = raise_error(
        f"The index was not embedded by {encoder.name}; sync it with that encoder first"
    )
    embedding = when(col("encoder") == encoder.name, col("embedding")).otherwise(
        mismatch_error
    )
    queries_df = encoder.embed(deduplicate_questions(questions_df), "message").select(
        "question_id", "embedding"
    )
    search = TiledSearch(
        "question_id", ["chunk_id"], dense_cosines, k, largest_side=_EMBEDDING_TILE_SIZE
    )
    matches_df = search.across(
        materialize(queries_df, "questions"),
        chunks_df.select("chunk_id", embedding.alias("embedding")),
    )
    return rank_top_chunks(matches_df, k)


def create_onnx_encoder(
    model_dir: str, window_size: int = 512, batch_size: int = 32
) -> Encoder:
    """Create an encoder from a pretrained transformer whose first output is one vector per token.

    Texts longer than `window_size` tokens are split into windows, and all token vectors are mean-pooled. Vectors shorter
    than `VECTOR_WIDTH` are zero-padded, which preserves cosine similarity. Windows of similar length are batched
    together. Requires `onnxruntime` and `tokenizers`.
    """

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(str(Path(model_dir, "tokenizer.json")))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_text_tokens = window_size - tokenizer.num_special_tokens_to_add(False)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(Path(model_dir, "model.onnx"), options)
        input_names = [model_input.name for model_input in model.get_inputs()]

        def iter_windows(texts: list[str]) -> Iterator[tuple]:
            for row, encoding in enumerate(
                tokenizer.encode_batch(texts, add_special_tokens=False)
            ):
                encoding.truncate(max_text_tokens)
                encoding = tokenizer.post_process(encoding)
                yield from (
                    (row, window)
                    for window in [encoding, *encoding.overflowing]
                    if len(window)
                )

        for texts in (
            text_batch
            for batch in batches
            for text_batch in batched(batch.fill_null("").to_pylist(), _TEXT_BATCH_SIZE)
        ):
            vectors = np.zeros((len(texts), VECTOR_WIDTH), np.float32)
            for window_batch in batched(
                sorted(iter_windows(texts), key=lambda entry: len(entry[1])), batch_size
            ):
                rows, windows = zip(*window_batch)
                for window in windows:
                    window.pad(len(windows[-1]))
                inputs = {
                    name: np.array([getattr(window, attr) for window in windows])
                    for name, attr in _MODEL_INPUT_ATTRS.items()
                }
                hidden_states = model.run(
                    None, {name: inputs[name] for name in input_names}
                )[0]
                np.add.at(
                    vectors[:, : hidden_states.shape[2]],
                    list(rows),
                    np.einsum("wt,wtd->wd", inputs["attention_mask"], hidden_states),
                )
            yield to_list_array(normalize_rows(vectors))

    return Encoder(
        f"onnx:{Path(model_dir).name}",
        lambda df, text_col: df.withColumn("embedding", embed(text_col)),
    )

"""Retrieve the chunks most similar to chat questions by cosine similarity of their term vectors.

Questions are rows of `(request_id, question_id, message)`. Identical messages share a `question_id`, so each is
processed only once, and `map_results_to_requests` joins the results back to the requests.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    inline,
    percentile,
    sha2,
    size,
    xxhash64,
    zeroifnull,
)

from reelspark.functions.binding import evaluate_once
from reelspark.operators.knowledge.chunks import with_term_vector
from reelspark.operators.knowledge.postings import (
    build_inverted_index,
    search_postings,
    compute_shard_count,
)
from reelspark.operators.requests import extract_chat_message
from reelspark.operators.scale.joins import lookup_join
from reelspark.operators.scale.ranking import (
    by_score,
    top_n,
    top_n_distinct,
    with_rounded_score,
)
from reelspark.operators.scale.tiles import TiledSearch, sparse_dot_products
from reelspark.sources.scratch import materialize

DEFAULT_TOP_K = 5

_VECTOR_COLUMNS = ["buckets", "weights"]
_WEIGHT_LEVELS = 1_000
_CALIBRATION_REQUESTS = 256


def parse_chat_requests(requests: DataFrame) -> DataFrame:
    """Parse each chat request into a question. Invalid requests have a null `message` and `question_id`."""
    chats = requests.filter("route = 'chat'").select(
        "request_id", evaluate_once(extract_chat_message(col("body"))).alias("message")
    )
    return chats.withColumn("question_id", sha2("message", 256))


def get_chat_questions(requests: DataFrame) -> DataFrame:
    """Return the questions from valid chat requests."""
    return parse_chat_requests(requests).filter("message IS NOT NULL")


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    return (
        questions.filter("message IS NOT NULL")
        .select("question_id", "message")
        .distinct()
    )


def map_results_to_requests(questions: DataFrame, results: DataFrame) -> DataFrame:
    """Re-key results from `question_id` to `request_id`."""
    return lookup_join(
        questions.select("request_id", "question_id"), results, ["question_id"], "inner"
    ).drop("question_id")


def _vectorize_questions(questions: DataFrame) -> DataFrame:
    vectors = with_term_vector(deduplicate_questions(questions), "message").filter(
        size("buckets") > 0
    )
    return materialize(vectors.drop("message"), "questions")


def _cosine_scorer(askers: pa.Table, offers: pa.Table) -> Callable[[slice], np.ndarray]:
    return sparse_dot_products(askers, offers, "buckets", "weights")


def rank_top_chunks(scored: DataFrame, k: int) -> DataFrame:
    """Return the top `k` chunks with a positive score for each question, ranked from 1."""
    ranked = top_n(scored.filter("score > 0"), ["question_id"], by_score("chunk_id"), k)
    return ranked.select("question_id", "rank", "chunk_id", "score")


def scan_chunks(vectors: DataFrame, chunks: DataFrame, k: int) -> DataFrame:
    """Find the top `k` chunks for a few question vectors by brute force, as ground truth for the indexes."""
    search = TiledSearch("question_id", ["chunk_id"], _cosine_scorer, k)
    return rank_top_chunks(
        search.across(vectors, chunks.select("chunk_id", *_VECTOR_COLUMNS)), k
    )


def retrieve_chunks(
    questions: DataFrame, chunks: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each question's exact top `k` chunks with positive cosine similarity, using an inverted index."""
    num_shards = compute_shard_count(chunks)
    return rank_top_chunks(
        search_postings(
            _vectorize_questions(questions),
            build_inverted_index(chunks, num_shards),
            num_shards,
            k,
        ),
        k,
    )


def _build_postings(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per bucket, rounding its weight down to one of a fixed number of levels."""
    postings = chunks.select(
        "*", inline(arrays_zip(*_VECTOR_COLUMNS)).alias("bucket", "weight")
    )
    return postings.withColumn("level", floor(col("weight") * _WEIGHT_LEVELS)).drop(
        "weight"
    )


def build_champion_index(
    chunks: DataFrame,
    questions: DataFrame,
    k: int = DEFAULT_TOP_K,
    recall: float = 0.95,
) -> DataFrame:
    """Index the highest-weighted chunks in each bucket, along with their full vectors.

    These are champion lists (Manning, Raghavan and Schütze, "Introduction to Information Retrieval", 2008). Their
    length is calibrated rather than fixed: it is the depth at which a sample of the representative `questions`
    reaches the target `recall` against exact search.
    """
    chunks = chunks.select("chunk_id", *_VECTOR_COLUMNS)
    # The window sees at most one row per bucket and level, regardless of the number of chunks.
    higher_levels_window = (
        Window.partitionBy("bucket")
        .orderBy(desc("level"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    level_counts = _build_postings(chunks).groupBy("bucket", "level").count()
    level_counts = materialize(
        level_counts.withColumn(
            "ahead", zeroifnull(F.sum("count").over(higher_levels_window))
        ),
        "levels",
    )

    sample = questions.orderBy(xxhash64("request_id")).limit(_CALIBRATION_REQUESTS)
    vectors = _vectorize_questions(sample)
    ground_truth = scan_chunks(vectors, chunks, k).join(
        vectors.selectExpr("question_id", "buckets AS asked"), "question_id"
    )
    matched_postings = _build_postings(
        chunks.join(broadcast(ground_truth), "chunk_id")
    ).filter(array_contains("asked", col("bucket")))
    matched_postings = matched_postings.join(level_counts, ["bucket", "level"])
    required_depths = matched_postings.groupBy("question_id", "chunk_id").agg(
        F.min("ahead").alias("depth")
    )
    depth = (
        map_results_to_requests(sample, required_depths)
        .agg(ceil(percentile("depth", recall)))
        .first()[0]
    )

    min_levels = (
        level_counts.filter(col("ahead") <= max(depth or 0, k))
        .groupBy("bucket")
        .agg(F.min("level").alias("floor"))
    )
    champions = (
        _build_postings(chunks)
        .join(broadcast(min_levels), "bucket")
        .filter("level >= floor")
    )
    return champions.select("bucket", *chunks.columns)


def retrieve_champions(
    questions: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each question's top `k` chunks from its buckets' champion lists. Scores are exact cosine similarities."""
    queries = _vectorize_questions(questions).withColumn("bucket", explode("buckets"))
    candidates = TiledSearch("question_id", ["chunk_id"], _cosine_scorer, k).within(
        ["bucket"], queries, index
    )
    top_chunks = top_n_distinct(
        candidates.drop("bucket"), ["question_id"], by_score("chunk_id"), k
    )
    return with_rounded_score(top_chunks).select(
        "question_id", "rank", "chunk_id", "score"
    )

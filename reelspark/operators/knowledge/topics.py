"""An encoder trained on the knowledge base, and the persisted index that uses it to serve later queries.

Each text vector has two parts. The first holds IDF-weighted terms, each hashed to several buckets to distinguish
names. The second holds the text's top topics from latent semantic analysis (Deerwester et al., 1990), so that related
words match. Both parts are sparse and non-negative, which allows exact search with an inverted index.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode,
    lit,
    log1p,
    pmod,
    size,
    substring_index,
    transform,
    xxhash64,
)

from reelspark.functions.term_vectors import VECTOR_WIDTH
from reelspark.functions.text import terms
from reelspark.operators.knowledge.encoders import Encoder
from reelspark.operators.knowledge.postings import (
    build_inverted_index,
    search_postings,
    compute_shard_count,
)
from reelspark.operators.knowledge.retrieval import DEFAULT_TOP_K, deduplicate_questions
from reelspark.operators.knowledge.vectors import to_list_array, normalize_rows
from reelspark.operators.scale.ranking import by_score, top_n, with_rounded_score
from reelspark.operators.scale.runs import lengths_to_offsets, ragged_range
from reelspark.session import task_slots
from reelspark.sources.scratch import materialize

# Each topic has one bucket per sign. The rest of the vector is split into bands, and a term hashes to one bucket in each.
_MAX_TOPICS = 120
_TERM_WIDTH = VECTOR_WIDTH - 2 * _MAX_TOPICS
_BAND_WIDTHS = np.array([431, 432, 433])
_TERM_SLOTS = 1 << 20
_TOPICS_PER_TEXT = 8
_TEXT_BATCH_SIZE = 1024


def _hash_terms(text: Column | str) -> Column:
    return array_distinct(
        transform(terms(text), lambda term: pmod(xxhash64(term), lit(_TERM_SLOTS)))
    )


def _count_heading_terms(text: Column | str) -> Column:
    """Count the distinct hashed terms in the heading: the title, genres and credits that precede the plot."""
    return size(_hash_terms(substring_index(text, " plot: ", 1)))


def _keep_top_weights(matrix: np.ndarray, count: int) -> np.ndarray:
    return normalize_rows(
        matrix * (matrix >= np.partition(matrix, -count, axis=1)[:, -count, None])
    )


def _iter_term_vectors(
    slots: pa.ListArray, heading_sizes: pa.Array, idf: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the term part of the text vectors, with all terms retained, in batches of bounded size.

    Headings are boosted to weigh at least as much as the body, so that a long plot does not dominate the names.
    """
    heading_sizes = heading_sizes.fill_null(0).to_numpy()
    for start in range(0, len(slots), _TEXT_BATCH_SIZE):
        batch = slots[start : start + _TEXT_BATCH_SIZE]
        flat_slots = batch.flatten().to_numpy()
        sizes = batch.value_lengths().fill_null(0).to_numpy()
        rows, squared_weights = (
            np.repeat(np.arange(len(batch)), sizes),
            idf[flat_slots] ** 2,
        )
        in_heading = ragged_range(0, sizes) < heading_sizes[start + rows]
        heading_sums, body_sums = (
            np.bincount(rows, squared_weights * mask, len(batch))
            for mask in (in_heading, ~in_heading)
        )
        boosts = np.divide(
            body_sums, heading_sums, out=np.ones(len(batch)), where=heading_sums > 0
        ).clip(min=1)
        squared_weights[in_heading] *= boosts[rows[in_heading]]
        flat_indices = (
            rows[:, None] * _TERM_WIDTH
            + lengths_to_offsets(_BAND_WIDTHS)[:-1]
            + flat_slots[:, None] % _BAND_WIDTHS
        )
        matrix = np.zeros(len(batch) * _TERM_WIDTH, np.float32)
        # Sum squared weights on hash collisions, so that a rarer term never masks the other.
        np.add.at(
            matrix, flat_indices.ravel(), np.repeat(squared_weights, len(_BAND_WIDTHS))
        )
        yield normalize_rows(np.sqrt(matrix).reshape(-1, _TERM_WIDTH))


def _iter_embeddings(
    slots: pa.ListArray,
    heading_sizes: pa.Array,
    idf: np.ndarray,
    components: np.ndarray,
    share: float,
) -> Iterator[np.ndarray]:
    for term_vectors in _iter_term_vectors(slots, heading_sizes, idf):
        topic_vectors = _keep_top_weights(
            (term_vectors @ components).clip(min=0), _TOPICS_PER_TEXT
        )
        yield normalize_rows(
            np.hstack(
                [term_vectors * (1 - share) ** 0.5, topic_vectors * share**0.5],
                dtype=float,
            )
        )


def _idf_by_slot(idf_weights: DataFrame) -> np.ndarray:
    table = idf_weights.toArrow()
    idf = np.zeros(_TERM_SLOTS, np.float32)
    idf[table["slot"].to_numpy()] = table["rarity"].to_numpy()
    return idf


@dataclass(frozen=True)
class TopicModel:
    """IDF weights (`rarities`) for up to 2 ** 20 hashed terms, and the `topics` with their share of the cosine score."""

    rarities: DataFrame
    topics: DataFrame

    @cached_property
    def _arrays(self) -> tuple[np.ndarray, np.ndarray, float]:
        topics = self.topics.toArrow().sort_by("topic")
        components = np.zeros((_MAX_TOPICS, _TERM_WIDTH), np.float32)
        components[: len(topics)] = (
            topics["direction"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _TERM_WIDTH)
        )
        return (
            _idf_by_slot(self.rarities),
            np.vstack([components, -components]).T,
            topics["share"][0].as_py(),
        )

    def vector(self, text: Column | str) -> Column:
        """Encode text as a sparse unit vector of `(buckets, weights)`. Out-of-vocabulary terms are ignored."""
        model_arrays = self._arrays

        @arrow_udf("buckets array<int>, weights array<double>")
        def encode(slots: pa.Array, heading_sizes: pa.Array) -> pa.Array:
            sizes, buckets, weights = [], [], []
            for vectors in _iter_embeddings(slots, heading_sizes, *model_arrays):
                sizes.append(np.count_nonzero(vectors, axis=1))
                buckets.append(vectors.nonzero()[1].astype(np.int32))
                weights.append(vectors[vectors > 0])
            offsets = pa.array(lengths_to_offsets(np.concatenate(sizes)), pa.int32())
            list_arrays = [
                pa.ListArray.from_arrays(offsets, np.concatenate(batches))
                for batches in (buckets, weights)
            ]
            return pa.StructArray.from_arrays(list_arrays, ["buckets", "weights"])

        return encode(_hash_terms(text), _count_heading_terms(text))

    def encoder(self) -> Encoder:
        """Return an encoder that produces the same vectors as `vector`, in dense form."""
        idf, components, share = self._arrays

        @arrow_udf("array<float>")
        def encode(slots: pa.Array, heading_sizes: pa.Array) -> pa.Array:
            batches = _iter_embeddings(slots, heading_sizes, idf, components, share)
            return to_list_array(
                np.concatenate([vectors.astype(np.float32) for vectors in batches])
            )

        def embed(df: DataFrame, text_col: str) -> DataFrame:
            return df.withColumn(
                "embedding",
                encode(_hash_terms(text_col), _count_heading_terms(text_col)),
            )

        return Encoder(
            f"topics:{sha256(idf.tobytes() + components.tobytes()).hexdigest()[:12]}",
            embed,
        )


def train_topic_model(
    df: DataFrame, text_col: str, topics: int = _MAX_TOPICS, topic_share: float = 0.1
) -> TopicModel:
    """Fit IDF weights and LSA topics on the full corpus.

    Spark computes the document frequencies and the co-occurrence matrix, whose size is fixed by the vector width.
    """
    spark, num_docs = df.sparkSession, df.count()
    slots = materialize(
        df.select(
            _hash_terms(text_col).alias("slots"),
            _count_heading_terms(text_col).alias("heading"),
        ),
        "term-slots",
    )
    doc_frequencies = (
        slots.select(explode("slots").alias("slot")).groupBy("slot").count()
    )
    idf_weights = materialize(
        doc_frequencies.select("slot", log1p(num_docs / col("count")).alias("rarity")),
        "rarities",
    )
    idf = _idf_by_slot(idf_weights)

    def sum_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((_TERM_WIDTH, _TERM_WIDTH))
        for vectors in (
            vectors
            for batch in batches
            for vectors in _iter_term_vectors(batch["slots"], batch["heading"], idf)
        ):
            cooccurrence += vectors.T @ vectors
        yield pa.record_batch(
            {"place": np.arange(_TERM_WIDTH), "together": to_list_array(cooccurrence)}
        )

    # Each task emits a full matrix, so coalesce to the number of tasks that can run concurrently.
    partial_sums = slots.coalesce(task_slots(spark)).mapInArrow(
        sum_cooccurrences, "place long, together array<double>"
    )
    cooccurrence = np.zeros((_TERM_WIDTH, _TERM_WIDTH), np.float32)
    for bucket, row in (
        partial_sums.groupBy("place")
        .agg(Summarizer.sum(array_to_vector("together")))
        .collect()
    ):
        cooccurrence[bucket] = row.toArray()
    # Skip the leading eigenvector: it captures what all texts have in common and is not discriminative.
    components = np.linalg.eigh(cooccurrence).eigenvectors.T[-2::-1][:topics]
    table = pa.table(
        {
            "topic": np.arange(topics),
            "direction": to_list_array(components),
            "share": np.full(topics, topic_share),
        }
    )
    return TopicModel(idf_weights, spark.createDataFrame(table))


@dataclass(frozen=True)
class SemanticIndex(TopicModel):
    """A topic model with the embedded `chunks` (text, metadata and vectors) and their inverted index, `postings`."""

    chunks: DataFrame
    postings: DataFrame

    def question_vectors(self, questions: DataFrame) -> DataFrame:
        vectors = deduplicate_questions(questions).select(
            "question_id", self.vector("message").alias("vector")
        )
        return materialize(
            vectors.select("question_id", "vector.*"), "questions"
        ).filter(size("buckets") > 0)

    def retrieve(self, questions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return each question's top `k` chunks by cosine similarity. Questions with no known terms get no results."""
        vectors = self.question_vectors(questions)
        num_shards = (self.postings.agg(F.max("shard")).first()[0] or 0) + 1
        fallback_ids = [
            row.chunk_id
            for row in self.chunks.select("chunk_id").orderBy("chunk_id").take(k)
        ]
        fallbacks = vectors.select(
            "question_id", explode(lit(fallback_ids).cast("array<string>")), lit(0.0)
        )
        candidates = search_postings(vectors, self.postings, num_shards, k).union(
            fallbacks
        )
        candidates = candidates.groupBy("question_id", "chunk_id").agg(
            F.max("score").alias("score")
        )
        ranked = with_rounded_score(
            top_n(candidates, ["question_id"], by_score("chunk_id"), k)
        )
        return ranked.select("question_id", "rank", "chunk_id", "score")


def build_semantic_index(chunks: DataFrame) -> SemanticIndex:
    """Train on the stored `chunks`, embed each once, and index the vectors."""
    model = train_topic_model(chunks, "chunk_text")
    columns = ["chunk_id", "chunk_text", "metadata"]
    embedded = chunks.select(
        *columns, model.vector("chunk_text").alias("vector")
    ).select(*columns, "vector.*")
    embedded = materialize(embedded, "embedded-chunks")
    return SemanticIndex(
        model.rarities,
        model.topics,
        embedded,
        build_inverted_index(embedded, compute_shard_count(embedded)),
    )

"""Convert catalog rows to documents and split documents into overlapping chunks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    least,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from reelspark.functions.binding import let, evaluate_once
from reelspark.functions.numbers import format_fixed_point
from reelspark.functions.term_vectors import term_vector
from reelspark.functions.text import null_if_missing, tokens
from reelspark.schemas import CATALOG_FIELDS, NUMERIC_FIELDS

# Maximum chunk size and the overlap between consecutive chunks.
MAX_TOKENS = 800
OVERLAP_PERCENT = 15

DOCUMENT_FIELDS = ("title", *(name for name in CATALOG_FIELDS if name != "title"))


def document_id() -> Column:
    return concat_ws("/", "content_type", "imdb_id")


def chunk_id(doc_id: Column | str, chunk_no: Column | str) -> Column:
    return concat_ws("#", doc_id, chunk_no)


def document_id_from_chunk(chunk_id_col: Column | str) -> Column:
    return regexp_replace(chunk_id_col, r"#\d+\z", "")


def build_catalog_documents(catalog_df: DataFrame) -> DataFrame:
    """Build one document per title, with a `<field>: <value>` line for every non-missing field."""

    def format_field(name: str) -> Column:
        value = (
            format_fixed_point(col(name), 1)
            if name in NUMERIC_FIELDS
            else null_if_missing(col(name))
        )
        return concat(lit(f"{name}: "), value)

    text = concat_ws("\n", *map(format_field, DOCUMENT_FIELDS))
    return catalog_df.select(
        document_id().alias("doc_id"), "content_type", "imdb_id", text.alias("doc_text")
    )


def chunk_documents(
    documents_df: DataFrame,
    text_col: str,
    max_tokens: int = MAX_TOKENS,
    overlap_percent: int = OVERLAP_PERCENT,
) -> DataFrame:
    """Replace `text_col` with one row per chunk. Every whitespace-delimited token appears in at least one chunk.

    Chunking stops at the first chunk that includes the document's last token. Documents without tokens produce no rows.
    """
    stride = max_tokens - max_tokens * overlap_percent // 100
    if not 0 < stride <= max_tokens:
        raise ValueError(
            "Chunks need at least one token and an overlap from 0 to below 100 percent"
        )

    def split_into_chunks(words: Column) -> Column:
        def build_chunk(start: Column, chunk_no: Column) -> Column:
            return struct(
                chunk_no.alias("chunk_no"),
                start.alias("first_token"),
                least(size(words) - start, lit(max_tokens)).alias("n_tokens"),
                array_join(F.slice(words, start + 1, max_tokens), " ").alias(
                    "chunk_text"
                ),
            )

        max_start = greatest(size(words) - max_tokens + stride - 1, lit(0))
        return when(
            size(words) > 0,
            transform(sequence(lit(0), max_start, lit(stride)), build_chunk),
        )

    return documents_df.select(
        *(name for name in documents_df.columns if name != text_col),
        inline(let(tokens(text_col), split_into_chunks)),
    )


def build_catalog_chunks(documents_df: DataFrame) -> DataFrame:
    """Chunk the output of `build_catalog_documents`, adding a chunk id and metadata identifying the source title."""
    return chunk_documents(documents_df, "doc_text").select(
        chunk_id("doc_id", "chunk_no").alias("chunk_id"),
        "doc_id",
        "chunk_no",
        "n_tokens",
        "chunk_text",
        to_json(struct("content_type", "imdb_id")).alias("metadata"),
    )


def with_term_vector(df: DataFrame, text_col: str) -> DataFrame:
    """Add the sparse term vector of `text_col` as `buckets` and `weights`."""
    return df.select("*", evaluate_once(term_vector(text_col)).alias("vector")).select(
        *df.columns, "vector.*"
    )


def explode_term_vectors(chunks_df: DataFrame) -> DataFrame:
    """Explode each chunk's term vector into one row per non-zero weight."""
    return chunks_df.select(
        "chunk_id", inline(arrays_zip("buckets", "weights")).alias("bucket", "weight")
    )


def diff_chunks(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming chunks that were `added` or `changed`, and the ids of stored chunks that were `removed`.

    Chunks are compared by hash to avoid shuffling the stored text. A different `encoder` also counts as a change.
    """
    fingerprint = struct(sha2("chunk_text", 256).alias("text"), "encoder")
    stored_fingerprints_df = stored_df.select("chunk_id", fingerprint.alias("old"))
    sync_action = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") != col("new"), "changed")
    )
    joined_df = incoming_df.withColumn("new", fingerprint).join(
        stored_fingerprints_df, "chunk_id", "full"
    )
    changes_df = joined_df.withColumns(
        {"sync_action": sync_action, "doc_id": document_id_from_chunk("chunk_id")}
    )
    return changes_df.filter("sync_action IS NOT NULL").drop("old", "new")

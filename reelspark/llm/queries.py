"""Queries that run each operator on its full input table in a corpus directory, using production parameters.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each as `<name>.parquet`. Large
outputs are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha1,
    sha2,
    transform,
    trim,
    when,
)

from reelspark.llm.decontamination import contamination_report, find_leaks
from reelspark.llm.inner_products import top_inner_products
from reelspark.llm.languages import fit_language_model
from reelspark.llm.main_text import extract_main_text
from reelspark.llm.packing import pack_documents
from reelspark.llm.quality import fit_quality_model
from reelspark.llm.simhash import simhash_components
from reelspark.llm.substrings import remove_repeated_passages
from reelspark.llm.token_files import read_token_files, write_token_files
from reelspark.llm.tokenizing import ID_TYPE
from reelspark.llm.web_archives import (
    read_record_index,
    read_records,
    resolve_revisits,
    write_web_archives,
    list_committed_packages,
)
from reelspark.sources.location import Location
from reelspark.sources.scratch import new_scratch_folder

GOOD_SCORE = 0.7
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_WORDS = 20
SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (Location(spark, str(corpus_dir)) / f"{name}.parquet").path
    )


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the document belongs to `fold`. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by inner product for every 50th one, with components quantized to 1/256."""
    quantized = transform(
        "embedding",
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * 256)),
    )
    vectors = read_corpus_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    query_vectors = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(query_vectors, vectors, k=5, skip_own_id=True)


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document contains a verbatim or paraphrased benchmark item, with supporting evidence."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_corpus_table(spark, corpus_dir, "benchmark"))
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = read_corpus_table(spark, corpus_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def web_archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages, read them back, and return each page's record with its payload size and SHA-1."""
    folder = new_scratch_folder(spark, "archives")
    write_web_archives(read_corpus_table(spark, corpus_dir, "pages"), folder)
    records = read_records(read_record_index(list_committed_packages(folder)))
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    resolved = resolve_revisits(
        records.withColumns(payload_cols).drop("payload"), list(payload_cols)
    )
    return resolved.select(
        "page_id", *payload_cols, "record_type", col("original_id").alias("refers_to")
    )


def learned_quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model on `docs`, holding out 25% of the positive labels, and return its score column for `text`."""
    trusted = labels.filter((col("quality") == 1) & ~_is_in_fold(2, 4))
    return fit_quality_model(docs, trusted).score("text")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class, and whether its label was held out from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    score = learned_quality_score(docs, read_corpus_table(spark, corpus_dir, "labels"))
    scored = docs.select(
        "doc_id", _is_in_fold(2, 4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= GOOD_SCORE).cast("int"))


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 20% of the documents held out."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    is_held_out = _is_in_fold(0, 5)
    prediction = (
        fit_language_model(docs.filter(~is_held_out)).predict("text").alias("guess")
    )
    predictions_df = docs.select("doc_id", is_held_out.alias("held_out"), prediction)
    return predictions_df.select(
        "doc_id",
        "held_out",
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.ambiguous",
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 4)."""
    components = simhash_components(
        read_corpus_table(spark, corpus_dir, "documents"),
        SHINGLE_WORDS,
        MAX_BIT_DISTANCE,
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, token count and checksum."""
    folder = new_scratch_folder(spark, "tokens")
    tokenizer_path = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, corpus_dir, "documents"),
        folder,
        tokenizer_path,
        end_id=0,
    )
    n_tokens = (length("ids") / ID_TYPE.itemsize).cast("long")
    return read_token_files(folder).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def pack_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token ids and their checksum."""
    chunks = pack_documents(
        docs,
        _tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        window=SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_training_chunks(
        read_corpus_table(spark, corpus_dir, "documents"), tokenizer_dir
    ).drop("ids")


def repeated_passage_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text"),
        REPEAT_WORDS,
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )

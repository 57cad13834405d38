"""Five-stage pipeline from raw documents to packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage takes the session, the previous stage's output, and the directory containing the other tables. Its result is
checkpointed to Parquet, so losing an executor recomputes only part of one stage. All stages except the last preserve
their input columns, regardless of column names. Empty input produces empty output.

The command writes each stage's result to OUTPUT_DIR/<stage> and prints the path of the packed chunks. After an
interruption, rerunning it resumes from the first incomplete stage.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, struct, when

from reelspark.llm import queries
from reelspark.llm.decontamination import find_leaks
from reelspark.llm.simhash import simhash_components
from reelspark.llm.substrings import remove_repeated_passages
from reelspark.operators.scale.joins import lookup_join
from reelspark.operators.scale.ranking import first_per_key
from reelspark.session import create_session
from reelspark.sources.location import Location
from reelspark.sources.scratch import materialize, new_scratch_folder, scratch_scope
from reelspark.sources.tables import VersionStore

log = logging.getLogger("reelspark.corpus_pipeline")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Scoring uses only the text, treating null as empty."""
    return docs.filter(
        queries.learned_quality_score(
            docs, queries.read_corpus_table(spark, sf_dir, "labels")
        )
        >= queries.GOOD_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash component.

    Rows with a null id are dropped. If several rows share a retained id, the one whose text sorts last is kept. Only
    those rows are ranked, and each task deduplicates locally first, so even a heavily skewed id never sends all of its
    rows to one task.
    """
    components = simhash_components(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    is_canonical = bool_or(col("doc_id") == col("component_id"))
    id_stats = components.groupBy("doc_id").agg(
        count("*").alias("n_rows"), is_canonical.alias("is_first")
    )
    canonical_ids = materialize(id_stats.filter("is_first"), "firsts")
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    unique_ids, duplicate_ids = (
        canonical_ids.filter(cond).select("doc_id")
        for cond in ("n_rows = 1", "n_rows > 1")
    )
    unique_docs = lookup_join(keyed_docs, unique_ids, ["doc_id"], "left_semi").select(
        "row.*"
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = lookup_join(keyed_docs, duplicate_ids, ["doc_id"], "left_semi")
    return unique_docs.union(
        first_per_key(duplicate_docs, ["doc_id"], [desc("row.text")]).select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated passages, and drop documents that lose all of their words.

    `n_chars` is recomputed when the text changes. Rows with null or empty text or a null id pass through unchanged.
    """
    cleaned = remove_repeated_passages(docs, queries.REPEAT_WORDS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    return cleaned.select([column.alias(name) for name, column in columns.items()])


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, along with all rows that share their id (including null)."""
    leaks = find_leaks(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    ).select("doc_id")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, treating null text as empty. Return one row per chunk, with its token ids."""
    return queries.pack_training_chunks(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def write_stages(spark: SparkSession, sf_dir: str, output: Location) -> Location:
    """Commit each stage's result as a version under `output`, and return the last stage's directory.

    A stage that has already committed a result for the same input is skipped. The corpus is identified only by its
    path and table sizes, so use a new `output` after any change that affects neither. A stage's intermediate results
    are deleted as soon as it finishes.
    """
    corpus = Location(spark, str(sf_dir))
    sizes = [
        (corpus / f"{table}.parquet").size()
        for table in ("documents", "labels", "benchmark")
    ]
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    input_id = f"{corpus.uri} {sizes}"
    for name, stage in STAGES:
        store = VersionStore(output / name)
        if store.number_of(input_id) is None:
            with scratch_scope(spark), store.new(batch=input_id) as folder:
                stage(spark, docs, sf_dir).write.parquet(folder.path)
        folder = store.latest(store.number_of(input_id)).folder
        docs = spark.read.parquet(folder.path)
        input_id = folder.name
        if log.isEnabledFor(logging.INFO):
            log.info("Stage %s gave %d rows in %s", name, docs.count(), folder.path)
    return folder


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    return spark.read.parquet(
        write_stages(spark, sf_dir, new_scratch_folder(spark, "pipeline")).path
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder for the results of the stages")
    args = parser.parse_args()
    session = create_session()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    print(
        write_stages(session, args.corpus_dir, Location(session, args.output_dir)).path
    )

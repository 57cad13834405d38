"""Tests for the corpus queries and pipeline on sample data, edge-case rows and empty tables."""

import html
import re
import zlib
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelspark.llm import queries, queries_sql
from reelspark.llm.__main__ import main
from reelspark.session import map_concurrently
from reelspark.sources.location import Location
from reelspark.sources.scratch import materialize
from tests.llm.corpora import (
    TextGenerator,
    documents,
    read_rows,
    run_corpus_sql,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, to_tuples

EXPECTED_SCHEMAS = {
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.web_archive_round_trip: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.near_duplicate_components: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.token_file_round_trip: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint",
    queries.repeated_passage_removal: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint",
}


def test_empty_tables_return_empty_results_with_expected_schema(spark, tmp_path):
    empty_corpus_dir = write_corpus(tmp_path)

    def is_empty_with_expected_schema(query) -> bool:
        result = query(spark, empty_corpus_dir)
        return (
            result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
            and not result.collect()
        )

    assert map_concurrently(
        spark, is_empty_with_expected_schema, EXPECTED_SCHEMAS
    ) == dict.fromkeys(EXPECTED_SCHEMAS, True)


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "web_archive_round_trip", "repeated_passage_removal"]
)
def test_query_matches_sql_on_sample_data_and_edge_cases(
    spark, corpus_dir, tmp_path, name
):
    vectors = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [float("nan"), 0.0],
        [float("inf"), 0.0],
        [],
        *[[0.25, 0.75]] * 8,
    ]
    texts = [None, "", " \x0b", "\ta  b\xa0c ", " w " * 30, "x " + "w\n" * 20 + "y"]
    edge_case_dir = write_corpus(
        tmp_path,
        embeddings=[(25 * i, vector) for i, vector in enumerate(vectors)],
        pages=[
            (i, None, page)
            for i, page in enumerate([None, "", "é" * 500, "x" * 999] * 2)
        ],
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )
    for input_dir in (corpus_dir, edge_case_dir):
        assert_rows_equal(
            getattr(queries, name)(spark, input_dir),
            run_corpus_sql(getattr(queries_sql, name.upper()), input_dir),
        )


def test_cli_saves_article_text_of_sample_pages(spark, corpus_dir, tmp_path):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("<article>(.*)</article>", page, re.S)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in read_rows(corpus_dir, "pages")
    ]
    main(
        [
            "page_texts",
            "--corpus",
            corpus_dir,
            "--save",
            output_path := str(tmp_path / "texts"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_path), [(*row, len(row[2])) for row in expected]
    )


def test_sample_contamination_matches_brute_force(spark, corpus_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = [normalize_text(item) for item in read_rows(corpus_dir, "benchmark")]
    expected = [
        (row["doc_id"], any(map(normalize_text(row).__contains__, items)))
        for row in read_rows(corpus_dir, "documents")
    ]
    assert_rows_equal(
        queries.benchmark_contamination(spark, corpus_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_quality_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(corpus_dir, "labels")}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    scores = to_tuples(queries.quality_scores(spark, corpus_dir))
    assert {
        doc_id for doc_id, is_held_out, *_ in scores if is_held_out
    } & labels.keys() == held_out_ids
    assert (
        mean(
            predicted == labels[doc_id]
            for doc_id, *_, predicted in scores
            if doc_id in held_out_ids
        )
        >= 0.97
    )

    flipped_labels = [
        (doc_id, quality ^ (doc_id in held_out_ids))
        for doc_id, quality in labels.items()
    ]
    text_only_rows = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in read_rows(corpus_dir, "documents")
    ]
    assert_rows_equal(
        queries.quality_scores(
            spark,
            write_corpus(tmp_path, documents=text_only_rows, labels=flipped_labels),
        ),
        scores,
    )


def test_language_predictions_are_accurate_on_held_out_split(spark, corpus_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(corpus_dir, "documents")}
    predictions = dict(
        to_tuples(
            queries.language_predictions(spark, corpus_dir)
            .filter("held_out")
            .select("doc_id", "lang_pred")
        )
    )
    assert predictions.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        mean(predicted == labels[doc_id] for doc_id, predicted in predictions.items())
        >= 0.98
    )


def test_each_stage_removes_expected_documents(spark, tmp_path, tokenizer_dir):
    generator = TextGenerator(14)
    texts = dict(enumerate(generator.text(300) for _ in range(200)))
    item = generator.text(40)
    passage = generator.text(60)
    low_quality = {300 + i: " | ".join(generator.words(200)).upper() for i in range(40)}
    injected = {
        200: texts[0],
        201: f"{texts[1]} also",
        202: f"{generator.text(200)} {item}",
        205: passage,
    }
    injected |= {
        203: f"{passage} {generator.text(200)}",
        204: f"{(unique_text := generator.text(200))} {passage}",
    }
    rows = [
        (doc_id, text, None, "web", len(text))
        for doc_id, text in (texts | low_quality | injected).items()
    ]
    rows += [
        rows[7],
        (None, texts[8], None, None, None),
        (400, None, None, None, None),
        (401, "", "", "", 0),
    ]
    input_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(doc_id, 1) for doc_id in texts],
        benchmark=[(0, item)],
    )

    docs = add_conflicting_columns(
        queries.read_corpus_table(spark, input_dir, "documents"),
        "row",
        "twin",
        "others",
        "n_words",
        "score",
    )
    expected_dtypes = docs.dtypes
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, input_dir), name)
        assert docs.dtypes == expected_dtypes
        dropped_ids_by_stage.append(
            {row[0] for row in to_tuples(input_docs)}
            - {row[0] for row in to_tuples(docs)}
            - {400, 401}
        )
    assert dropped_ids_by_stage == [set(low_quality), {200, 201, None}, {205}, {202}]

    expected_texts = texts | {203: injected[203], 204: unique_text}
    assert_rows_equal(
        docs.filter("doc_id < 400").select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected_texts.items()],
    )
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
        .filter("doc_id < 400")
        .select("doc_id", "ids_crc32")
    )
    encodings = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json").encode_batch(
        list(expected_texts.values())
    )
    assert_rows_equal(
        pieces,
        zip(
            expected_texts,
            (zlib.crc32(np.array([*encoding.ids, 1], "<u4")) for encoding in encodings),
        ),
    )


def test_pipeline_resumes_after_failure_and_restarts_when_corpus_changes(
    spark, folder, monkeypatch
):
    calls, scratch_files = [], []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, corpus_dir):
            calls.append(doc_id)
            filtered_df = materialize(docs.filter(docs.doc_id != doc_id), "kept")
            scratch_files.extend(filtered_df.inputFiles())
            return (
                filtered_df.filter("raise_error('stopped') IS NULL")
                if calls == [0, 1]
                else filtered_df
            )

        return f"without-{doc_id}", stage

    def run_and_collect_ids() -> list[tuple]:
        result = corpus_pipeline.write_stages(spark, folder.path, folder / "output")
        return sorted(to_tuples(spark.read.parquet(result.path).select("doc_id")))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    write_corpus(
        Path(folder.path), documents=[{"doc_id": doc_id} for doc_id in range(4)]
    )
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [(3,)] and calls == [
        0,
        1,
        1,
        2,
    ]

    write_corpus(
        Path(folder.path),
        documents=[{"doc_id": doc_id, "text": "later"} for doc_id in range(5)],
    )
    assert run_and_collect_ids() == [(3,), (4,)] and calls[4:] == [0, 1, 2]
    assert scratch_files and not any(
        Location(spark, file).exists() for file in scratch_files
    )


def test_deduplication_keeps_one_row_for_skewed_doc_id(spark):
    generator = TextGenerator(15)
    unique_rows = [(doc_id, generator.text(80)) for doc_id in range(60)]
    hot_key_rows = [(100, generator.text(80)) for _ in range(30)]
    same_id_pair = [(101, unique_rows[0][1]), (101, f"~ {generator.text(80)}")]
    duplicate_rows = [(102, unique_rows[1][1])] * 2
    docs = documents(
        spark,
        [*unique_rows, *hot_key_rows, *same_id_pair, *duplicate_rows],
        "row",
        "n_rows",
        "is_first",
        "_first",
        "_key_hash",
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [*unique_rows, max(hot_key_rows), same_id_pair[1]],
    )

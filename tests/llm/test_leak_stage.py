"""Tests for the pipeline's benchmark decontamination stage, using synthetic documents and items."""

import corpus_pipeline
from reelspark.llm import latent_space
from reelspark.llm.batches import sum_over_tasks
from tests.llm.corpora import TextGenerator, write_corpus
from tests.support import assert_rows_equal, create_df


def test_latent_space_is_fitted_on_all_documents(spark, tmp_path, monkeypatch):
    generator, fitted_texts = TextGenerator(14), set()
    texts = [generator.text(30) for _ in range(1200)]

    def sum_over_tasks_spy(rows, shape, add):
        if "weight" in rows.columns:
            fitted_texts.update(row.text for row in rows.filter("weight > 0").collect())
        return sum_over_tasks(rows, shape, add)

    monkeypatch.setattr(latent_space, "sum_over_tasks", sum_over_tasks_spy)
    docs = create_df(spark, "doc_id long, text string", enumerate(texts))
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, docs, write_corpus(tmp_path, benchmark=[(1, texts[0])])
    )
    assert_rows_equal(decontaminated_df, list(enumerate(texts))[1:])
    assert fitted_texts == set(texts)

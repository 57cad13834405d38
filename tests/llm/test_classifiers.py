"""Tests for the quality and language classifiers on held-out documents. All languages and texts are synthetic."""

import numpy as np
import pytest

from reelspark.llm.languages import LanguageModel, build_codewords, fit_language_model
from reelspark.llm.quality import fit_quality_model
from tests.llm.corpora import TextGenerator, documents, add_conflicting_columns
from tests.support import assert_rows_equal, create_df, to_tuples


def _generate_labeled_texts(
    generator: TextGenerator, num_texts: int
) -> list[tuple[str, bool]]:
    """Generate `(text, is_clean)` pairs. Three in ten texts are corrupted, each in a different way."""
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} {word} {word}",
    ]
    texts = [generator.text(generator.rng.randint(40, 300)) for _ in range(num_texts)]
    return [
        (
            (" ".join(map(corruptions[i % 10], text.split())), False)
            if i % 10 < 3
            else (text, True)
        )
        for i, text in enumerate(texts)
    ]


def test_detects_low_quality_text_without_negative_labels(spark):
    generator = TextGenerator(11)
    training = _generate_labeled_texts(generator, 1500)
    held_out = _generate_labeled_texts(generator, 300)
    rows = [
        *enumerate(text for text, _ in training),
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (4, training[4][0]),
    ]
    trusted_ids = [
        (i,) for i, (_, is_clean) in enumerate(training[:700]) if is_clean
    ] + [(None,), (4,), (10**9,)]
    model = fit_quality_model(
        documents(spark, rows, "features", "bin"),
        create_df(spark, "doc_id long", trusted_ids),
    )
    assert model.prior == pytest.approx(0.7, abs=0.04)

    text_with_spam_suffix = generator.text(2000) + " BUY!!" * 30_000
    texts = [text for text, _ in held_out] + [text_with_spam_suffix, None, ""]
    scores = dict(
        to_tuples(
            documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
        )
    )
    assert (
        np.mean(
            [(scores[i] >= 0.7) == is_clean for i, (_, is_clean) in enumerate(held_out)]
        )
        >= 0.98
    )
    assert scores[300] < 0.3 and 0 <= scores[301] == scores[302] <= 1


def test_quality_model_accepts_all_without_trusted_documents(spark):
    docs = documents(spark, [(1, "Some text."), (2, None)])
    assert_rows_equal(
        docs.select(fit_quality_model(docs, docs.limit(0)).score("text")),
        [(0.99,), (0.99,)],
    )


@pytest.mark.parametrize("languages", [4, 12, 60])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords).sum(2)[
        ~np.eye(languages, dtype=bool)
    ]
    correctable_bits = (hamming_distances.min() - 1) // 2
    margins = (
        5.0
        * codewords
        * np.where(np.arange(codewords.shape[1]) < correctable_bits, -1, 1)
    )
    model = LanguageModel([], codewords, np.empty(0), np.ones(codewords.shape))
    assert correctable_bits >= 1 and model.probabilities(margins).argmax(
        1
    ).tolist() == list(range(languages))


@pytest.mark.parametrize("count", [2, 9])
def test_identifies_held_out_text_and_marks_non_linguistic_text_undetermined(
    spark, count
):
    generators = {f"l{i}": TextGenerator(i) for i in range(1, count)} | {
        "el": TextGenerator(0, "αβγδεζηθικλμ")
    }
    rows = [
        (gen.text(80), lang)
        for lang, gen in generators.items()
        for _ in range(200 if lang == "l1" else 20)
    ]
    rows += [rows[0], (None, "l1"), ("", "xx"), ("unlabelled text", None)]
    model = fit_language_model(
        add_conflicting_columns(
            create_df(spark, "text string, lang string", rows), "count", "draw"
        ),
        10,
    )

    held_out = [
        (gen.text(30).upper(), lang)
        for lang, gen in generators.items()
        for _ in range(10)
    ]
    held_out += [
        (f"{generators['el'].text(500)} {generators['l1'].text(40_000)}", "l1")
    ]
    test_df = create_df(
        spark,
        "text string, truth string",
        held_out + [(text, "und") for text in (None, "", "12 + 3 🙂")],
    )
    for expected, prediction in to_tuples(
        test_df.select("truth", model.predict("text"))
    ):
        assert prediction["lang"] == expected
        assert (
            (prediction["score"] == 0 and prediction["ambiguous"])
            if expected == "und"
            else 0.5 < prediction["score"] <= 1
        )


def test_language_model_flags_ties_as_ambiguous_and_handles_few_labels(spark):
    def fit_and_predict(labeled_rows: list[tuple]) -> tuple:
        model = fit_language_model(
            create_df(spark, "text string, lang string", labeled_rows)
        )
        return tuple(
            documents(spark, [(1, "same words")])
            .select(model.predict("text"))
            .first()[0]
        )

    assert fit_and_predict([("same words", "b"), ("same words", "a")]) == (
        "a",
        0.5,
        True,
    )
    assert fit_and_predict([("other", "only")]) == ("only", 1.0, False)
    assert fit_and_predict([]) == ("und", 0.0, True)

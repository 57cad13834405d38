"""Tests that injected benchmark items and paraphrases are flagged and clean documents are not. All data is synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from reelspark.llm.decontamination import (
    LeakRules,
    contamination_report,
    find_leaks,
    lcs_length,
)
from reelspark.llm.latent_space import (
    Passages,
    TfidfVectorizer,
    compute_idf,
    fit_latent_basis,
)
from tests.llm.corpora import TextGenerator, documents, add_conflicting_columns
from tests.support import assert_rows_equal, create_df, to_tuples


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(8)
    for _ in range(200):
        item, words = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(item) + 1)
        for word in words:
            prev_row = row[:]
            for i, item_word in enumerate(item):
                row[i + 1] = max(
                    row[i], prev_row[i + 1], prev_row[i] + (item_word == word)
                )
        position_masks = {
            word: sum(1 << i for i, item_word in enumerate(item) if item_word == word)
            for word in item
        }
        assert lcs_length(position_masks, len(item), words) == row[-1]


def test_randomized_basis_captures_as_much_energy_as_exact_svd(spark):
    texts = [
        generator.text(150)
        for generator in map(TextGenerator, range(6))
        for _ in range(10)
    ]
    docs = documents(spark, enumerate(texts))
    passages = Passages(pa.array(texts), 64)
    vectorizer = TfidfVectorizer(
        compute_idf(docs, 64), np.unique(passages.counts.columns), 64
    )
    matrix = vectorizer.vectors(passages).times(
        np.eye(vectorizer.width, dtype=np.float32)
    )
    basis = fit_latent_basis(
        docs.select("text", lit(1.0).alias("weight")), vectorizer, rank=6
    )
    assert np.allclose(np.linalg.norm(matrix, axis=1), 1) and np.allclose(
        basis.T @ basis, np.eye(6), atol=1e-4
    )
    assert np.linalg.norm(matrix @ basis) > 0.99 * np.linalg.norm(
        np.linalg.svdvals(matrix)[:6]
    )


def test_detects_copies_and_paraphrases_with_more_items_than_dimensions(spark):
    generator = TextGenerator(9)
    items = [generator.words(generator.rng.randint(15, 60)) for _ in range(300)]

    def paraphrase(words: list[str]) -> str:
        return " ".join(
            "other words" if i % 5 == 2 else word for i, word in enumerate(words)
        )

    def truncate(words: list[str]) -> str:
        return " ".join(words[:24])

    transforms = [
        " ".join,
        lambda words: "“" + ",\n".join(words).upper() + "”",
        paraphrase,
        truncate,
    ]
    contaminated_texts = [
        f"{generator.text(7 * n)} {transforms[n % 4](items[n])} {generator.text(n % 50)}"
        for n in range(90)
    ]
    clean_texts = [generator.text(300) for _ in range(200)] + [
        " ".join(generator.rng.sample(items[100], len(items[100])))
    ]
    hot_item_texts = [
        f"{generator.text(100)} {' '.join(items[200])} {generator.text(100)}"
        for _ in range(150)
    ]
    benchmark = create_df(
        spark, "item_id long, text string", enumerate(map(" ".join, items))
    )
    docs = documents(
        spark,
        [
            *enumerate(contaminated_texts + clean_texts),
            *enumerate(hot_item_texts, 1000),
        ],
    )
    leaks = find_leaks(docs, benchmark, LeakRules(rank=96, block_characters=35_000))
    assert_rows_equal(
        leaks.select("doc_id", "item_id"),
        [(n, n) for n in range(90)] + [(1000 + n, 200) for n in range(150)],
    )


def test_short_quotes_of_long_items_match_brute_force_ngram_overlap(spark):
    generator = TextGenerator(11)
    items = [generator.words(size) for size in [*range(40, 65), 97, 400] * 2]
    items.append(generator.words(20) + items[0])
    texts = [items[1][:7], items[1][7:14], items[2][:13], items[26][-13:]]
    for i in range(400):
        item, size = generator.rng.choice(items), 12 + i % 8
        start = generator.rng.randrange(len(item) - size + 1)
        texts.append(
            generator.words(i % 97)
            + item[start : start + size]
            + generator.words(i % 71)
        )

    def extract_ngrams(words: list[str]) -> set[tuple]:
        return {tuple(words[offset : offset + 13]) for offset in range(len(words) - 12)}

    ngrams_by_doc, ngrams_by_item = (
        list(enumerate(map(extract_ngrams, word_lists)))
        for word_lists in (texts, items)
    )
    expected = [
        (doc_id, item_id)
        for doc_id, doc_ngrams in ngrams_by_doc
        for item_id, item_ngrams in ngrams_by_item
        if doc_ngrams & item_ngrams
    ]
    docs = create_df(spark, "doc_id long, text string", enumerate(map(" ".join, texts)))
    benchmark = create_df(
        spark, "item_id long, text string", enumerate(map(" ".join, items))
    )
    assert len(expected) > 350
    assert_rows_equal(find_leaks(docs, benchmark).select("doc_id", "item_id"), expected)


def test_report_handles_answers_long_items_and_edge_cases(spark):
    generator = TextGenerator(10)
    question = [f"q{i}" for i in range(20)]
    long_item = generator.words(400)
    partial_match = " ".join(
        word if i % 5 < 3 else "hm" for i, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "Forty Two"),
        (2, " ".join(long_item), None),
        (3, None, None),
        (4, "q0 q1", ""),
    ]
    items += [items[0], (0, " ".join(long_item), None)]
    rows = [
        (1, f"{partial_match}? It is forty-two."),
        (2, f"{partial_match}? Nobody knows."),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, f"{generator.text(50_000)} {' '.join(long_item[100:220])}"),
        (None, " ".join(question)),
        rows[0],
    ]

    docs = documents(spark, rows, "item_id", "key", "weight")
    benchmark = add_conflicting_columns(
        create_df(spark, "item_id long, text string, answer string", items),
        "doc_id",
        "cosine",
    )
    report = to_tuples(
        contamination_report(docs, find_leaks(docs, benchmark)).drop("cosine")
    )
    flagged = [(1, True, 1, 1, 0.6, True)] * 2 + [
        (5, True, 2, 0, 1.0, False),
        (None, True, 1, 1, 1.0, False),
    ]
    assert_rows_equal(
        report, flagged + [(doc_id, False, 0, None, None, None) for doc_id in (2, 3, 4)]
    )


def test_short_items_require_full_match_with_answer_and_skipped_count_is_logged(
    spark, caplog
):
    generator = TextGenerator(12)
    question = "Which river runs through old Port Ember?"
    items = [
        (1, question, "The Glass River"),
        (2, "Name three moons", None),
        (3, "Zorblat?", "A small fish"),
    ]
    items += [(4, "old Port", None), (5, "?", "fish"), (6, None, None)]
    rows = [
        (
            n,
            f"{generator.text(n)} {question.upper()} Answer: the glass river. {generator.text(n % 3)}",
        )
        for n in range(100)
    ]
    rows += [
        (100, f"{generator.text(62)} name, three moons {generator.text(90)}"),
        (101, "zorblat: a small fish"),
    ]
    clean_texts = [
        f"{question} Nobody knows.",
        "Which river runs through Port Ember? The Glass River",
        "Name three",
        "moons",
    ]
    docs = create_df(
        spark,
        "doc_id long, text string",
        [*rows, *enumerate([*clean_texts, "Zorblat"], 200)],
    )
    benchmark = create_df(spark, "item_id long, text string, answer string", items)

    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id", "lcs_share")
    assert_rows_equal(
        leaks, [(n, 1, 1.0) for n in range(100)] + [(100, 2, 1.0), (101, 3, 1.0)]
    )
    assert "3 benchmark items were not searched for" in caplog.text
    assert_rows_equal(find_leaks(docs, benchmark.filter("item_id = 6")), [])
    assert "1 benchmark items were not searched for" in caplog.text
    assert_rows_equal(find_leaks(docs, benchmark.limit(0)), [])


def test_cosine_similarities_are_independent_of_doc_ids(spark):
    generator = TextGenerator(13)
    items = [generator.text(30) for _ in range(40)]
    texts = [f"{generator.text(20)} {item}" for item in items] + [
        generator.text(40) for _ in range(1500)
    ]
    benchmark = create_df(spark, "item_id long, text string", enumerate(items))

    def compute_similarities(first_id: int) -> list[float]:
        docs = create_df(spark, "doc_id long, text string", enumerate(texts, first_id))
        return [
            row.cosine
            for row in sorted(find_leaks(docs, benchmark, LeakRules(rank=16)).collect())
        ]

    similarities = compute_similarities(0)
    assert len(similarities) == len(items) and np.allclose(
        similarities, compute_similarities(10_000), atol=1e-4, rtol=0
    )

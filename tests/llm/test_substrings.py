"""Tests for repeated-passage removal against a brute-force reference that tracks all previously seen windows."""

import random

import pytest

from reelspark.llm.substrings import remove_repeated_passages
from tests.llm.corpora import TextGenerator, documents
from tests.support import assert_rows_equal, get_executed_plan, settings


def _brute_force_deduplicate(
    texts: dict[int, str | None], window: int
) -> dict[int, list[bytes]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if passage in seen else ()
            )
            seen.add(passage)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return deduplicated


@pytest.mark.parametrize(("window", "block_words"), [(20, 256), (7, 4), (1, 16)])
def test_removal_matches_brute_force_and_factors_match_source_spans(
    spark, window, block_words
):
    rng = random.Random(window)
    generator = TextGenerator(2)
    texts = [generator.words(300)]
    for _ in range(60):
        spans = [
            rng.choice(texts)[rng.randrange(60) :][: rng.randint(5, 70)]
            for _ in range(4)
        ]
        texts.append(
            [
                word
                for span in spans
                for word in span + generator.words(rng.randint(0, 2))
            ]
        )
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", "\t \r"]) for word in words)
        for words in texts
    ]
    long_text = generator.text(40_000)
    long_word = "w" * 50
    texts += [" ".join(rng.choices("ab", k=500)) for _ in range(8)] + [
        long_text,
        f"x {long_text} y",
        *[texts[5]] * 40,
    ]
    texts += [
        None,
        "",
        " ",
        "q " * 21,
        "r s " * 11,
        "t " * 19,
        "t " * 19,
        "é\xa0ü " * 30,
    ]
    texts += [
        " ".join(f"{long_word}{i}" for i in range(start, start + 25))
        for start in (0, 3, 100)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    cleaned = (
        remove_repeated_passages(documents(spark, texts.items()), window, block_words)
        .toArrow()
        .to_pylist()
    )
    assert {
        row["doc_id"]: (row["text"] or "").encode().split() for row in cleaned
    } == _brute_force_deduplicate(texts, window)
    for row in cleaned:
        words = (texts[row["doc_id"]] or "").encode().split()
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len((row["text"] or "").encode().split()),
        )
        assert row["n_removed"] or row["text"] == texts[row["doc_id"]]
        for start, length, source_id, source_start in map(dict.values, row["factors"]):
            assert length >= window and (source_id, source_start) < (
                row["doc_id"],
                start,
            )
            if len(words) < 1000:
                assert (
                    words[start : start + length]
                    == texts[source_id].encode().split()[source_start:][:length]
                )


def test_detects_window_spanning_two_greedy_factors(spark):
    rows = [(1, "a b c d"), (2, "c d e"), (3, "a b c d e f")]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), 3).select("text"),
        [("a b c d",), ("c d e",), ("f",)],
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\na b c  y"),
        (2, "x\na b c  y"),
        (2, "z"),
        (None, "a b c"),
    ]
    cleaned = remove_repeated_passages(
        documents(spark, rows, "n_words", "others", "runs", "a.b"), 3
    )
    expected = (
        [(1, "a b c", 0)] * 2 + [(2, "x\ny", 3)] * 2 + [(2, "z", 0), (None, "a b c", 0)]
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_removed", "others.n_words"),
        [(*row, "clash") for row in expected],
    )


def test_texts_are_shuffled_once(spark, corpus_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        cleaned = remove_repeated_passages(
            spark.read.parquet(f"{corpus_dir}/documents.parquet")
        )
        assert (
            get_executed_plan(cleaned)
            .partition("== Initial Plan ==")[0]
            .count("ReusedExchange")
            == 2
        )

"""Tests for SimHash connected components against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from reelspark.llm.simhash import find_hamming_edges, simhash_components
from tests.llm.corpora import TextGenerator, documents
from tests.support import assert_rows_equal, create_df, to_tuples


def _compute_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def _find_close_pairs(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    }


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_hamming_edges_are_valid_unique_and_match_brute_force_components(
    spark, distance
):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1]
    for _ in range(400):
        base = rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    varying_bits = rng.sample(range(64), 14)
    center = rng.getrandbits(64)
    fingerprints = {
        *fingerprints,
        *(
            center ^ sum(1 << bit for bit in varying_bits if rng.random() < 0.5)
            for _ in range(200)
        ),
    }

    edges_df = find_hamming_edges(
        create_df(
            spark,
            "fingerprint long",
            [(_to_signed_int64(value),) for value in fingerprints],
        ),
        distance,
    )
    edges = [(a % 2**64, b % 2**64) for a, b in to_tuples(edges_df)]
    close_pairs = _find_close_pairs(fingerprints, distance)
    assert len(set(edges)) == len(edges) and set(edges) <= close_pairs
    assert _find_connected_components(
        fingerprints, edges
    ) == _find_connected_components(fingerprints, close_pairs)


def test_components_match_brute_force_on_edge_cases(spark):
    generator = TextGenerator(1)
    base_words = generator.words(400)
    near_duplicates = [
        " ".join(base_words[:i] + ["changed"] + base_words[i + 1 :])
        for i in range(0, 400, 10)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "ÄB c\x0bD",
        "äb C d",
        "a\xa0b\x1cc d e",
        "x y z w " * 9,
        generator.text(30_000),
    ]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                *edge_cases,
                *[generator.text(50)] * 30,
                *(generator.text(60) for _ in range(20)),
            ],
            start=-5,
        )
    )
    rows += [rows[3], (None, near_duplicates[7]), (None, "alone without an id")]

    fingerprints = [_compute_simhash(text) for _, text in rows]
    components = _find_connected_components(
        fingerprints, _find_close_pairs(set(fingerprints), 4)
    )
    rows_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            _to_signed_int64(value),
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert max(map(len, components.values())) > 10
    assert_rows_equal(
        simhash_components(documents(spark, rows, "fingerprint", "component_id")),
        expected,
    )

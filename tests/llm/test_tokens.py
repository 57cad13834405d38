"""Tests for token files and sequence packing against full-text tokenization. Edge-case texts are synthetic."""

import json
import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelspark.llm.batches import compute_num_tasks
from reelspark.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from reelspark.llm.token_files import (
    TokenFile,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from reelspark.llm.tokenizing import DocumentEncoder, make_encoder_factory
from reelspark.session import task_slots
from tests.llm.corpora import TextGenerator, documents
from tests.support import assert_rows_equal, to_tuples

_EDGE_CASE_FRAGMENTS = [
    *"ab A.,'s1 \n\t\r\x1c\x85\xa0    　́àΣİ語🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def _make_edge_case_rows() -> list[tuple]:
    generator = TextGenerator(3)
    texts = [
        None,
        "",
        " \n",
        "It's  naïve.\n\n語",
        generator.text(8000),
        *(generator.text(size) for size in range(1, 120)),
    ]
    rows = list(zip(generator.rng.sample(range(-100, 10**12), len(texts)), texts))
    return [*rows, rows[9], (None, "no id")]


def _encode(tokenizer: Tokenizer, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def _unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_cached_fragment_encoding_matches_full_text_tokenization(
    tokenizer_dir, name, prefix_space
):
    tokenizer_config = json.loads(Path(tokenizer_dir, name).read_text())
    if prefix_space:
        tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    rng = random.Random(4)
    encoder = DocumentEncoder(json.dumps(tokenizer_config), end_id=7)
    assert encoder.by_words != prefix_space
    for max_fragments in (0, 1, 30, 30):
        texts = [
            "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
            for _ in range(1500)
        ]
        ids, lengths = encoder.encode([text.encode() for text in texts])
        actual = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert actual == [_encode(encoder.tokenizer, text, 7) for text in texts]


def test_full_cache_evicts_entries_to_fit_new_words(tokenizer_dir):
    encoder = DocumentEncoder(
        Path(tokenizer_dir, "byte_bpe_50k.json").read_text(),
        end_id=7,
        memory_bytes=30_000,
    )
    for seed in range(12):
        text = TextGenerator(seed).text(400)
        assert encoder.encode([text.encode()])[0].tolist() == _encode(
            encoder.tokenizer, text, 7
        )
        assert encoder.fragments.nbytes + encoder.fragment_ids.nbytes <= 30_000
        assert {f" {word.strip('.,')}" for word in text.split()[1:]} <= set(
            encoder.fragments.to_pylist()
        )


def test_encoder_cache_is_reused_across_tasks_on_same_worker(spark, tokenizer_dir):
    get_encoder = make_encoder_factory(spark, f"{tokenizer_dir}/byte_bpe_50k.json", 0)

    def report_cache_size(batches):
        for _ in batches:
            yield pa.record_batch({"known": [len(get_encoder().fragments)]})
            get_encoder().encode([b"two words"])

    n_tasks = 8 * task_slots(spark)
    assert set(
        to_tuples(
            spark.range(0, n_tasks, 1, n_tasks).mapInArrow(
                report_cache_size, "known long"
            )
        )
    ) == {(0,), (2,)}


def test_task_count_scales_with_input_at_up_to_eight_parts_per_task():
    assert [
        compute_num_tasks(n_parts, slots=4) for n_parts in (1, 7, 64, 500, 80_000)
    ] == [1, 7, 64, 64, 10_000]


@pytest.mark.parametrize("planes", [4, 32])
def test_token_file_round_trips_arbitrary_ranges_of_uint32_ids(planes):
    rng = np.random.default_rng(5)
    sink = pa.BufferOutputStream()
    ids = (rng.integers(2**32, size=1003) >> rng.integers(32, size=1003)).astype(
        np.uint32
    )
    writer = TokenFileWriter(sink, 100, planes, 1)
    writer.add(np.array([-4, 9]), ids[:250], np.array([1, 249]))
    writer.add(np.array([10]), ids[250:], np.array([753]))
    writer.finish()
    buffer = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(buffer))
    assert (token_file.doc_ids.tolist(), token_file.bounds.tolist()) == (
        [-4, 9, 10],
        [0, 1, 250, 1003],
    )
    for start, stop in [(0, 1003), (99, 101), (100, 200), (1000, 1003), (300, 300)]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(buffer[:-1]))


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_documents_round_trip_in_order_ignoring_uncommitted_files(
    spark, folder, tokenizer_dir, planes
):
    rows = _make_edge_case_rows()
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    write_token_files(
        documents(spark, rows, "ids", "start"),
        folder,
        tokenizer_path,
        0,
        planes,
        chunk_ids=500,
        ids_per_file=1,
    )
    (folder / "tokens-00000000-000000-of-a-lost-task.tok").create_file("half written")

    tokenizer = Tokenizer.from_file(tokenizer_path)
    sorted_rows = sorted(row for row in rows if row[0] is not None)
    encoded = [_encode(tokenizer, text, 0) for _, text in sorted_rows]
    expected = zip(
        (doc_id for doc_id, _ in sorted_rows),
        accumulate(map(len, encoded), initial=0),
        encoded,
    )
    assert_rows_equal(
        [
            (doc_id, start, _unpack_token_ids(ids))
            for doc_id, start, ids in to_tuples(read_token_files(folder))
        ],
        expected,
    )


@pytest.mark.parametrize("window", [1, 7, 64])
def test_best_fit_decreasing_matches_linear_scan(window):
    lengths = np.random.default_rng(window).integers(1, window + 1, 500)
    sequence_ids, offsets = best_fit_decreasing(lengths, window)
    sequence_lengths = {}
    for i in np.argsort(-lengths, kind="stable"):
        best_fit_offset = max(
            (used for used in sequence_lengths.values() if used + lengths[i] <= window),
            default=0,
        )
        assert offsets[i] == sequence_lengths.get(sequence_ids[i], 0) == best_fit_offset
        sequence_lengths[sequence_ids[i]] = best_fit_offset + lengths[i]


def test_packs_each_token_once_with_low_padding_regardless_of_partitioning(
    spark, tokenizer_dir
):
    rows = _make_edge_case_rows()
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    window = 128
    docs = documents(spark, rows, "pool", "offset", "ids")
    packed = pack_documents(docs, tokenizer_path, 1, window, documents_per_pool=50)
    pieces = to_tuples(packed)
    tokenizer = Tokenizer.from_file(tokenizer_path)

    encoded = [(doc_id, _encode(tokenizer, text, 1)) for doc_id, text in rows]
    expected_pieces = [
        (doc_id, start, ids[start : start + window], len(ids))
        for doc_id, ids in encoded
        for start in range(0, len(ids), window)
    ]
    assert_rows_equal(
        [
            (doc_id, start, _unpack_token_ids(ids), doc_tokens)
            for doc_id, start, _, ids, doc_tokens, *_ in pieces
        ],
        expected_pieces,
    )
    sequences = defaultdict(list)
    for _, _, length, ids, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert (
            offset == len(sequences[sequence_id])
            and offset + length <= window
            and length == len(_unpack_token_ids(ids))
        )
        sequences[sequence_id] += _unpack_token_ids(ids)
    assert sum(map(len, sequences.values())) > 0.97 * window * len(sequences)
    assert_rows_equal(
        pack_documents(
            docs.repartition(5), tokenizer_path, 1, window, documents_per_pool=50
        ),
        pieces,
    )

    assembled = to_tuples(
        assemble_sequences(packed, 9, window).select("sequence_id", "ids")
    )
    padded = {
        key: ids + [9] * (window - len(ids)) * (len(ids).bit_count() > 1)
        for key, ids in sequences.items()
    }
    assert {key: _unpack_token_ids(ids) for key, ids in assembled} == padded


def test_few_long_documents_are_partitioned_by_byte_size(spark, folder, tokenizer_dir):
    generator = TextGenerator(8)
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = [(doc_id, generator.text(400)) for doc_id in range(4 * task_slots(spark))]
    docs = documents(spark, rows)
    total_bytes = sum(len(text) for _, text in rows)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [(doc_id, _encode(tokenizer, text, 0)) for doc_id, text in rows]

    pieces = to_tuples(
        pack_documents(
            docs, tokenizer_path, 0, bytes_per_pool=total_bytes // 3 + 1
        ).select("doc_id", "ids", "sequence_id")
    )
    assert {sequence_id >> 32 for *_, sequence_id in pieces} == {0, 1, 2}
    assert_rows_equal(
        [(doc_id, _unpack_token_ids(ids)) for doc_id, ids, _ in pieces], expected
    )

    write_token_files(
        docs,
        folder,
        tokenizer_path,
        0,
        bytes_per_part=total_bytes // (task_slots(spark) + 1),
    )
    assert len(list(Path(folder.path).glob("*.tok"))) > task_slots(spark)
    assert_rows_equal(
        [
            (doc_id, _unpack_token_ids(ids))
            for doc_id, _, ids in to_tuples(read_token_files(folder))
        ],
        expected,
    )

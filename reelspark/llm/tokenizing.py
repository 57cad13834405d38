"""Tokenization with a `tokenizers` file, cached so that each distinct word is encoded only once per worker process.

Byte-level BPE never merges across a word boundary, so texts are split into fragments at word ends. Only uncached
fragments go to the tokenizer, and Arrow assembles the result from the cached ids. The output is identical to encoding
each text in full, which is the fallback for any tokenizer that is not known to split this way.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelspark.llm.batches import Batches, slice_text_batches, to_utf8_list
from reelspark.operators.scale.runs import lengths_to_offsets
from reelspark.sources.location import Location

ID_TYPE = np.dtype("<u4")

_MAX_SLICE_BYTES = 6 << 20
_MAX_SLICE_ROWS = 1 << 16
_CACHE_BYTES = 64 << 20
_FRAGMENTS_PER_CALL = 2048

# Normalizer and pre-tokenizer configs, in tokenizer file syntax, for which every word end is a token boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
]

# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def _splits_at_word_ends(definition: dict) -> bool:
    def get_steps(step: dict | None, sequence_key: str) -> list[dict]:
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, allowed: list[dict]) -> bool:
        return any(
            all(step.get(name) == value for name, value in settings.items())
            for settings in allowed
        )

    splitter, *other_steps = get_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    added_tokens = definition["added_tokens"]
    return (
        matches_any(splitter, _WORD_SPLITTERS)
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in other_steps + get_steps(definition["normalizer"], "normalizers")
        )
        and not any(
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in added_tokens
        )
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and newlines after a visible character, and of periods and commas after a letter."""
    previous, current = data[:-1], data[1:]
    is_word_end = np.zeros(len(data) + 1, bool)
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_word_end[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    is_word_end[1:-1] |= ((current == ord(".")) | (current == ord(","))) & after_letter
    after_multibyte = np.flatnonzero(is_word_end[1:-1] & (previous > 127)) + 1
    is_word_end[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    return is_word_end


class DocumentEncoder:
    """Encodes texts, caching up to `memory_bytes` of fragments and ids. A full cache resets to the latest batch."""

    def __init__(self, definition: str, end_id: int, memory_bytes: int = _CACHE_BYTES):
        self.definition = definition
        self.end_id = end_id
        self.memory_bytes = memory_bytes
        self.fragments = pa.array([], pa.large_string())
        self.fragment_ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def by_words(self) -> bool:
        return _splits_at_word_ends(json.loads(self.definition))

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        """Return the token ids of each unique fragment, using the cache where possible."""
        positions = pc.index_in(self.fragments, value_set=unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid().to_numpy(zero_copy_only=False)
        )
        uncached = unique_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(uncached)) + len(
            self.fragments
        )
        id_arrays = [self.fragment_ids]
        for start in range(0, len(uncached), _FRAGMENTS_PER_CALL):
            texts = (
                uncached[start : start + _FRAGMENTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_arrays.append(
                pa.array(
                    [encoding.ids for encoding in encodings], self.fragment_ids.type
                )
            )
        fragment_ids = pa.concat_arrays(id_arrays)
        ids = fragment_ids.take(cache_indices)
        if (
            self.by_words
            and self.fragments.nbytes + uncached.nbytes + fragment_ids.nbytes
            <= self.memory_bytes
        ):
            self.fragments, self.fragment_ids = (
                pa.concat_arrays([self.fragments, uncached]),
                fragment_ids,
            )
        elif (
            self.by_words and unique_fragments.nbytes + ids.nbytes <= self.memory_bytes
        ):
            self.fragments, self.fragment_ids = unique_fragments, ids
        return ids

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with `end_id` after each text, and the token count of each text."""
        data = b"".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = (
            _word_end_mask(np.frombuffer(data, np.uint8))
            if self.by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        )
        fragments = fragments.dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        bounds = ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)]
        return (
            np.insert(ids.values.to_numpy(), bounds[1:], self.end_id),
            np.diff(bounds) + 1,
        )

    def encode_batches(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield `(doc_ids, ids, lengths)` for `(doc_id, text)` rows, encoding a few megabytes of text at a time."""
        for batch in slice_text_batches(batches, _MAX_SLICE_BYTES, _MAX_SLICE_ROWS):
            yield batch["doc_id"], *self.encode(to_utf8_list(batch["text"]))


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read the JSON definition from a tokenizer file. A path without a scheme is treated as local."""
    return (
        Location(spark, path if "://" in path else f"file://{os.path.abspath(path)}")
        .head()
        .decode()
    )


def make_encoder_factory(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Return a function that gets the worker process's shared encoder, so tasks reuse its fragment cache.

    Only the tokenizer file is broadcast. Workers retain the broadcast value across tasks, so the encoder is stored in it.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": read_tokenizer(spark, path)}
    )
    return lambda: broadcast_state.value.setdefault(
        "encoder", DocumentEncoder(broadcast_state.value["definition"], end_id)
    )


def serialize_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `ids` by `lengths` and serialize each slice as a binary value of little-endian uint32."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * ID_TYPE.itemsize)
    values = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, values]
    ).cast(pa.binary())

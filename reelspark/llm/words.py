"""Vectorized tokenization and word hashing with NumPy, avoiding a Python object per word."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_intdigest

from reelspark.operators.scale.runs import lengths_to_offsets, ragged_range

# Translation tables that flag word bytes. Both treat every non-ASCII byte as part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LANE = 8
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_LANE + 1)], np.uint64)
_LANES_PER_WORD = 4
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each window of `n` consecutive word hashes, indexed by its first word."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, n):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return ngram_hashes


class TokenizedTexts:
    """A batch of tokenized UTF-8 texts, with words indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `offsets[t]` and contains `counts[t]` words,
    starting at word index `bounds[t]`.
    """

    def __init__(self, texts: Sequence[bytes], word_byte_table: bytes = NOT_SPACE):
        self.data = b" ".join([b"", *texts, b" " * _LANE])
        self.offsets = (
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
            + 1
        )
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of `size` words within a single text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), ragged_range(
            self.bounds[:-1], window_counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, read in 8-byte lanes. Rare long words are hashed individually."""
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        first_lanes = lanes[self.starts] & _LANE_MASKS.take(lengths, mode="clip")
        hashes = splitmix64_finalize(
            first_lanes + lengths.view(np.uint64) * _GOLDEN_RATIO
        )
        pending_indices = np.flatnonzero(lengths > _LANE)
        for offset in range(_LANE, _LANE * _LANES_PER_WORD, _LANE):
            remaining_bytes = lengths[pending_indices] - offset
            lane = lanes[self.starts[pending_indices] + offset] & _LANE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending_indices] = splitmix64_finalize(
                hashes[pending_indices] ^ lane
            )
            pending_indices = pending_indices[remaining_bytes > _LANE]
        for word_index in pending_indices:
            hashes[word_index] = xxh64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

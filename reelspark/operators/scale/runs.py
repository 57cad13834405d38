"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in a flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values."""
    return ragged_range(0, np.diff(find_run_offsets(values)))


def iter_run_aligned_slices(
    values: np.ndarray, costs: np.ndarray, budget: int
) -> Iterator[slice]:
    """Yield consecutive slices aligned to runs of equal values. Each slice's `costs` exceed `budget` by at most one run."""
    offsets = find_run_offsets(values)
    for start, stop in pairwise(
        find_run_offsets(lengths_to_offsets(costs)[offsets[:-1]] // budget)
    ):
        yield slice(offsets[start], offsets[stop])


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Flatten `lists`, returning the row index and value of every element."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
    ), pc.list_flatten(lists)


def dictionary_encode(values: pa.ChunkedArray, dictionary: pa.Array) -> np.ndarray:
    """Return the index of each value in a `dictionary` of distinct entries, or -1 if it is absent."""
    return pc.index_in(values, dictionary).fill_null(-1).to_numpy().astype(np.int64)

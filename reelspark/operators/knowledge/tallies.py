"""Score upper bounds for queries whose weights are mostly equal, as is typical of term counts.

Such a score is a plain sum of chunk weights, so an upper bound costs one uint8 addition per term and chunk. The most
frequent query terms are added first and queries are sorted by their terms, so each reuses the previous one's prefix sum.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelspark.functions.term_vectors import VECTOR_WIDTH
from reelspark.operators.scale.runs import lengths_to_offsets, flatten_lists

# For a vector of this norm, the sum of rounded-up weights fits in a byte if the sum of squared counts is within this limit.
_BYTE_LENGTH, _SQUARES_PER_BYTE = 56, 17
_MAX_EXCESS_STEPS = 255
# Higher counts would amplify the quantization error too much.
_LOW_COUNTS = (1, 2, 3)
_MAX_HIGH_COUNTS = 8
# For high counts, cache this many buckets as dense float rows, if they occur in more than this fraction of the chunks.
_UNROUNDED_ROWS, _WORTH_A_ROW = 256, 1 / 8
_STRIP_BYTES = 1 << 19
# Exceeds the worst-case float32 rounding error of a sum over all buckets.
_FLOAT_TOLERANCE = 2e-4
# Each row of upper bounds is split into this many blocks, which are pruned by their maximum.
_PEAKS = 1024
_FEW_PEAKS_PER_PLACE = 8


class QuantizedQuery(NamedTuple):
    """A query vector expressed as multiples (counts) of its smallest weight, the `unit`.

    A short query is stored as a `path` of buckets, each repeated by its count. Other queries store low counts as
    `(count, buckets)` in `bundles` and the rest as `(count, bucket)` in `high`. Upper bounds overestimate the scaled
    score by at most `slack`.
    """

    path: tuple[int, ...]
    slack: float
    unit: float
    bundles: Sequence[tuple[int, tuple[int, ...]]] = ()
    high: Sequence[tuple[float, int]] = ()


def _weights_to_counts(weights: np.ndarray, units: np.ndarray) -> np.ndarray:
    return np.round(weights / units, 13)


def has_low_count(weights: np.ndarray, units: np.ndarray) -> np.ndarray:
    return np.isin(_weights_to_counts(weights, units), _LOW_COUNTS)


def _quantize_query(
    counts: list[float], buckets: list[int], unit: float
) -> QuantizedQuery:
    terms = list(zip(counts, buckets))
    high_terms = [
        (count, bucket) for count, bucket in terms if count not in _LOW_COUNTS
    ]
    path = tuple(
        bucket
        for count, bucket in terms
        if count in _LOW_COUNTS
        for _ in range(int(count))
    )
    squared_norm = math.sumprod(counts, counts)
    if not high_terms and squared_norm <= _SQUARES_PER_BYTE:
        return QuantizedQuery(path, len(path), unit)
    buckets_by_count = {
        low_count: [bucket for count, bucket in terms if count == low_count]
        for low_count in _LOW_COUNTS
    }
    batches = [
        (low_count, batch)
        for low_count, group in buckets_by_count.items()
        for batch in batched(group, _SQUARES_PER_BYTE)
    ]
    max_bound = _BYTE_LENGTH * math.sqrt(squared_norm) + len(path)
    return QuantizedQuery(
        (), len(path) + 3 * _FLOAT_TOLERANCE * max_bound, unit, batches, high_terms
    )


def quantize_queries(questions: pa.Table) -> dict[int, QuantizedQuery]:
    """Quantize the queries with mostly low counts, keyed by row index and ordered to maximize prefix sum reuse."""
    query_rows, buckets = flatten_lists(questions["buckets"])
    weights = pc.list_flatten(questions["weights"]).to_numpy()
    query_rows, buckets, weights = (
        values[weights > 0] for values in (query_rows, buckets.to_numpy(), weights)
    )
    units = np.full(len(questions), np.inf)
    np.minimum.at(units, query_rows, weights)
    counts = _weights_to_counts(weights, units[query_rows])
    weightings = None, ~has_low_count(weights, units[query_rows]), counts
    sizes, num_high, totals = (
        np.bincount(query_rows, weighting, len(questions)) for weighting in weightings
    )
    is_eligible = (
        (sizes > 0)
        & (num_high <= np.maximum(sizes / 2, _MAX_HIGH_COUNTS))
        & (totals < np.iinfo(np.int32).max)
    )
    query_rows, buckets, counts = (
        values[is_eligible[query_rows]] for values in (query_rows, buckets, counts)
    )
    frequency_order = np.lexsort((buckets, -np.bincount(buckets)[buckets], query_rows))
    buckets, counts, offsets = (
        buckets[frequency_order],
        counts[frequency_order],
        lengths_to_offsets(sizes[is_eligible]).tolist(),
    )
    queries = {
        row: _quantize_query(
            counts[start:stop].tolist(), buckets[start:stop].tolist(), unit
        )
        for row, unit, start, stop in zip(
            np.flatnonzero(is_eligible).tolist(),
            units[is_eligible].tolist(),
            offsets,
            offsets[1:],
        )
    }
    return dict(sorted(queries.items(), key=lambda item: item[1][:2]))


class QuantizedShard:
    """A shard's posting lists, with weights multiplied by `scale` and rounded up into `width` bytes per bucket."""

    first = 0

    def __init__(self, postings: pa.Table, size: int):
        postings = postings.sort_by("bucket")
        width = (size // _PEAKS + 1) * _PEAKS
        rows, members = flatten_lists(postings["members"])
        self.members = members.to_numpy()
        self.weights = pc.list_flatten(postings["weights"]).to_numpy()
        self.width, self.cells = (
            width,
            postings["bucket"].to_numpy().astype(np.int64)[rows] * width + self.members,
        )
        self.starts = np.searchsorted(self.cells, np.arange(VECTOR_WIDTH + 1) * width)
        self.scale = _BYTE_LENGTH / (
            math.sqrt(np.bincount(self.members, self.weights**2, width).max()) or 1
        )
        self.coarse, self.excess = np.zeros((2, VECTOR_WIDTH, width), np.uint8)
        scaled = self.weights * self.scale
        self.coarse.ravel()[self.cells] = np.ceil(scaled)
        self.excess.ravel()[self.cells] = (np.ceil(scaled) - scaled) * _MAX_EXCESS_STEPS

    def _list(self, bucket: int) -> slice:
        return slice(self.starts[bucket], self.starts[bucket + 1])

    def excess_at(self, buckets: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return a tight lower bound on the quantization error of the weights at these positions."""
        return self.excess.take(buckets.astype(np.int64) * self.width + columns) / (
            _MAX_EXCESS_STEPS * self.scale
        )

    def weights_at(self, buckets: np.ndarray, columns: np.ndarray) -> np.ndarray:
        cells = buckets.astype(np.int64) * self.width + columns
        weights = np.zeros(len(columns))
        nonzero = np.flatnonzero(self.coarse.take(cells))
        nonzero = nonzero[np.argsort(cells[nonzero])]
        weights[nonzero] = self.weights[np.searchsorted(self.cells, cells[nonzero])]
        return weights

    def products(
        self, buckets: Sequence[int], query_weights: Sequence[float]
    ) -> np.ndarray:
        """Compute the exact dot product of one query vector with every chunk in the shard."""
        scores = np.zeros(self.width)
        for bucket, query_weight in zip(buckets, query_weights):
            posting_slice = self._list(bucket)
            scores[self.members[posting_slice]] += (
                query_weight * self.weights[posting_slice]
            )
        return scores

    def ceilings(
        self, queries: Sequence[QuantizedQuery]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield upper bounds on the chunk scores times `scale / unit`, one batch of queries at a time.

        Either all queries must have a `path` or none may. The output buffer is reused, so a batch's bounds are valid
        only until the next batch is requested.
        """
        dtype, make_accumulator = (
            (np.uint8, self._path_adder)
            if queries[0].path
            else (np.float32, self._bundle_adder)
        )
        batch_size = max(_STRIP_BYTES // (self.width * np.dtype(dtype).itemsize), 1)
        upper_bounds = np.empty((min(batch_size, len(queries)), self.width), dtype)
        accumulate = make_accumulator()
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            for query, row in zip(batch, upper_bounds):
                accumulate(query, row)
            yield slice(start, start + len(batch)), upper_bounds[: len(batch)]

    def _path_adder(self) -> Callable[[QuantizedQuery, np.ndarray], None]:
        rows, prefix_sums, previous_prefix = (
            list(self.coarse),
            list(np.zeros((_SQUARES_PER_BYTE, self.width), np.uint8)),
            (),
        )

        def accumulate(query: QuantizedQuery, out: np.ndarray) -> None:
            nonlocal previous_prefix
            prefix, common_length = query.path[:-1], 0
            for bucket, previous_bucket in zip(prefix, previous_prefix):
                if bucket != previous_bucket:
                    break
                common_length += 1
            for i in range(common_length, len(prefix)):
                np.add(prefix_sums[i], rows[prefix[i]], prefix_sums[i + 1])
            np.add(prefix_sums[len(prefix)], rows[query.path[-1]], out)
            previous_prefix = prefix

        return accumulate

    def _bundle_adder(self) -> Callable[[QuantizedQuery, np.ndarray], None]:
        rows = list(self.coarse)
        get_float_row = lru_cache(_UNROUNDED_ROWS)(
            lambda bucket: self.products([bucket], [self.scale]).astype(np.float32)
        )

        def accumulate(query: QuantizedQuery, out: np.ndarray) -> None:
            out.fill(0)
            for count, buckets in query.bundles:
                partial_sum = rows[buckets[0]].copy()
                for bucket in buckets[1:]:
                    partial_sum += rows[bucket]
                out += partial_sum * np.float32(count)
            for count, bucket in query.high:
                posting_slice = self._list(bucket)
                if posting_slice.stop - posting_slice.start > self.width * _WORTH_A_ROW:
                    out += get_float_row(bucket) * count
                else:
                    out[self.members[posting_slice]] += self.weights[posting_slice] * (
                        count * self.scale
                    )
            out *= 1 + _FLOAT_TOLERANCE

        return accumulate


def select_top_k_candidates(
    upper_bounds: np.ndarray, thresholds: np.ndarray, slacks: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the positive upper bounds that meet their row's threshold.

    Candidates guaranteed to score below `k` others may be pruned.
    """

    def to_cutoffs(min_scores: np.ndarray) -> np.ndarray:
        if upper_bounds.dtype == np.uint8:
            return np.minimum(np.maximum(np.ceil(min_scores), 1), 255).astype(np.uint8)[
                :, None
            ]
        return np.maximum(min_scores, np.finfo(np.float32).tiny).astype(np.float32)[
            :, None
        ]

    blocked_bounds = upper_bounds.reshape(len(upper_bounds), -1, _PEAKS)
    block_max = blocked_bounds.max(axis=1)
    cutoffs = to_cutoffs(thresholds)
    if k <= _PEAKS and np.count_nonzero(
        block_max >= cutoffs
    ) > _FEW_PEAKS_PER_PLACE * k * len(block_max):
        cutoffs = to_cutoffs(
            np.maximum(thresholds, np.sort(block_max, kind="stable")[:, -k] - slacks)
        )
    rows, block_ids = np.divmod(np.flatnonzero(block_max >= cutoffs), _PEAKS)
    hits, offsets = np.divmod(
        np.flatnonzero(blocked_bounds[rows, :, block_ids] >= cutoffs[rows]),
        blocked_bounds.shape[1],
    )
    return rows[hits], offsets * _PEAKS + block_ids[hits]

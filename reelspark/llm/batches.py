"""Helpers for processing Arrow batches in bounded slices and aggregating results across tasks."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from reelspark.operators.scale.runs import find_run_offsets
from reelspark.session import task_slots

Batches = Iterable[pa.RecordBatch]

_MAX_SLICE_BYTES = 1 << 19
_MAX_SLICE_ROWS = 512
_STRIPE_VALUES = 1 << 14
_TASK_WAVES = 16
_MAX_PARTITIONS_PER_TASK = 8


def compute_num_partitions(df: DataFrame, max_rows: int, max_bytes: int) -> int:
    """Return the number of equal-sized partitions (at least 1) needed to meet the row and `text` byte limits."""
    num_rows, total_bytes = df.agg(count("*"), F.sum(octet_length("text"))).first()
    return max(
        math.ceil(num_rows / max_rows), math.ceil((total_bytes or 0) / max_bytes), 1
    )


def compute_num_tasks(num_partitions: int, slots: int) -> int:
    """Return the task count, preferring one task per partition to balance load and keep retries cheap.

    If that would take many waves on the available `slots`, each task handles up to eight partitions so that shuffle
    blocks stay large.
    """
    return min(
        num_partitions,
        max(_TASK_WAVES * slots, math.ceil(num_partitions / _MAX_PARTITIONS_PER_TASK)),
    )


def text_ranges(
    texts: pa.Array, max_bytes: int = _MAX_SLICE_BYTES, max_rows: int = _MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within `max_rows` and `max_bytes`. An oversized text is kept whole in its own slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        byte_limit_stop = int(
            np.searchsorted(
                ends, (ends[start - 1] if start else 0) + max_bytes, "right"
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Batches, max_bytes: int = _MAX_SLICE_BYTES, max_rows: int = _MAX_SLICE_ROWS
) -> Batches:
    """Split each batch into slices by applying `text_ranges` to its `text` column."""
    for batch in batches:
        for row_slice in text_ranges(batch["text"], max_bytes, max_rows):
            yield batch[row_slice]


def to_utf8_list(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[tuple[object, Batches]]:
    """Yield each value of `key` with its rows, without buffering groups. The input must be sorted by `key`."""

    def iter_runs():
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            for start, stop in pairwise(find_run_offsets(keys)):
                yield keys[start], batch[start:stop]

    for value, group in groupby(iter_runs(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def sum_over_tasks(
    df: DataFrame, shape: tuple[int, ...], update: Callable[[np.ndarray, Batches], None]
) -> np.ndarray:
    """Sum per-task arrays, each initialized to zeros and filled in place by `update(array, batches)`.

    The arrays are reduced on the executors in fixed-size stripes, so the driver collects only one array of `shape`.
    """
    total = np.zeros(int(np.prod(shape)))
    offsets = range(0, len(total), _STRIPE_VALUES)
    schema = "stripe int, values binary"

    def serialize_stripe(stripe: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"stripe": pa.array([stripe], pa.int32()), "values": [values.tobytes()]}
        )

    def deserialize_stripes(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for stripe, values in zip(batch["stripe"].to_pylist(), batch["values"]):
                yield stripe, np.frombuffer(values.as_buffer())

    def accumulate(batches: Batches) -> Batches:
        partial = np.zeros(shape)
        update(partial, batches)
        for stripe, offset in enumerate(offsets):
            if (values := partial.ravel()[offset : offset + _STRIPE_VALUES]).any():
                yield serialize_stripe(stripe, values)

    def merge(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for stripe, values in deserialize_stripes(batches):
            sums[stripe] = sums.get(stripe, 0) + values
        for stripe, values in sums.items():
            yield serialize_stripe(stripe, values)

    num_reducers = max(min(len(offsets), task_slots(df.sparkSession)), 1)
    merged = (
        df.mapInArrow(accumulate, schema)
        .repartitionById(num_reducers, col("stripe"))
        .mapInArrow(merge, schema)
    )
    for stripe, values in deserialize_stripes(merged.toArrow().to_batches()):
        total[offsets[stripe] : offsets[stripe] + len(values)] = values
    return total.reshape(shape)

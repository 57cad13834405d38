"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024. A document is split only when it exceeds the
context window, into full-length chunks and one remainder. Remainders are assigned longest first to the open sequence
with the smallest sufficient capacity, which a segment tree over the remaining capacities finds in logarithmic time.

Documents are hash-partitioned by id into pools, and each pool is packed independently. This is the only shuffle. It
mixes all sources evenly, bounds task memory, and leaves about one partially filled sequence per pool.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    when,
    xxhash64,
)

from reelspark.llm.batches import (
    Batches,
    compute_num_partitions,
    iter_sorted_groups,
    compute_num_tasks,
)
from reelspark.llm.tokenizing import ID_TYPE, serialize_ids, make_encoder_factory
from reelspark.operators.scale.ranking import collect_ordered_list
from reelspark.operators.scale.runs import ragged_range
from reelspark.session import task_slots

_CHUNK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_SEQUENCES_PER_POOL = 1 << 32


class CapacitySegmentTree:
    """Index of open sequences by remaining capacity. Leaf `c` is `c` if any sequence has that exact capacity, else 0.

    Each internal node stores the max of its children, so a single descent finds the leftmost leaf that is large enough.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def _set(self, capacity: int, value: int) -> None:
        tree, node = self.tree, self.leaves + capacity
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])

    def put(self, sequence_id: int, capacity: int) -> None:
        if capacity:
            self.by_room[capacity].append(sequence_id)
            self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence for `length` tokens and return its id and capacity, or None if none fits."""
        tree, node = self.tree, 1
        if tree[node] < length:
            return None
        while node < self.leaves:
            node = 2 * node + (tree[2 * node] < length)
        capacity = node - self.leaves
        sequence_id = self.by_room[capacity].pop()
        if not self.by_room[capacity]:
            self._set(capacity, 0)
        return sequence_id, capacity


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence id and offset for each chunk of 1 to `window` tokens. Ties keep input order."""
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    capacity_tree = CapacitySegmentTree(window)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_idx, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, capacity = capacity_tree.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences += sequence_id == num_sequences
        sequence_ids[chunk_idx], offsets[chunk_idx] = sequence_id, window - capacity
        capacity_tree.put(sequence_id, capacity - length)
    return sequence_ids, offsets


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, window: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_tokens // window)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = ragged_range(0, chunk_counts) * window
    lengths = np.minimum(doc_tokens[doc_idx] - starts, window)
    columns = [
        doc_ids.take(doc_idx),
        starts,
        lengths,
        serialize_ids(token_ids, lengths),
        doc_tokens[doc_idx],
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])


def _with_placement(
    chunks: pa.RecordBatch, sequence_ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    return chunks.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )


def _pack_pool(
    chunks: Iterable[pa.RecordBatch], next_sequence_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Pack one pool, streaming full-length chunks and buffering only the remainders (at most one per document)."""
    remainders = []
    for batch in chunks:
        is_full = batch["length"].to_numpy() == window
        full = batch.filter(is_full)
        yield _with_placement(
            full, next_sequence_id + np.arange(len(full)), np.zeros(len(full), np.int64)
        )
        next_sequence_id += len(full)
        remainders.append(batch.filter(~is_full))
    sequence_ids, offsets = best_fit_decreasing(
        np.concatenate([batch["length"] for batch in remainders]), window
    )
    for batch in remainders:
        yield _with_placement(
            batch, next_sequence_id + sequence_ids[: len(batch)], offsets[: len(batch)]
        )
        sequence_ids = sequence_ids[len(batch) :]
        offsets = offsets[len(batch) :]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    documents_per_pool: int = 8192,
    bytes_per_pool: int = 32 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning `(doc_id, start, length, ids, doc_tokens, sequence_id, offset)` per chunk.

    `ids` holds `length` of the document's `doc_tokens` tokens, beginning at `start`, as little-endian uint32. `offset`
    is the chunk's position in its sequence. Sequence ids are unique but not consecutive, and are independent of the
    cluster and the file layout. The pool count satisfies both per-pool limits on average, so a corpus of a few long
    documents is also well distributed.

    Null or empty text is encoded as just `end_id`. Every row is packed, including those with null or duplicate ids.
    Chunks of equal length are placed in order of id and text. Other columns are ignored.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Batches) -> Batches:
        for pool, pool_batches in iter_sorted_groups(batches, "pool"):
            chunks = (
                _split_into_chunks(*encoded, window)
                for encoded in get_encoder().encode_batches(pool_batches)
            )
            yield from _pack_pool(chunks, int(pool) * _SEQUENCES_PER_POOL, window)

    texts = docs.select(col("doc_id").cast("long"), "text")
    num_pools = compute_num_partitions(texts, documents_per_pool, bytes_per_pool)
    num_tasks = compute_num_tasks(num_pools, task_slots(docs.sparkSession))
    pooled = texts.withColumn(
        "pool", pmod(xxhash64(coalesce("doc_id", xxhash64("text"))), lit(num_pools))
    )
    pooled = pooled.repartitionById(
        num_tasks, col("pool").cast("int")
    ).sortWithinPartitions("pool", "doc_id", "text")
    return pooled.mapInArrow(pack_partition, _CHUNK_SCHEMA)


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate each sequence's chunks into `(sequence_id, n_tokens, offsets, ids)`, with one start offset per chunk.

    `ids` is padded to `window` unless `n_tokens` is a power of two, which already fits a batch of shorter sequences.
    """
    token_ids = aggregate(
        collect_ordered_list("ids", "offset"),
        lit(b""),
        lambda acc, chunk: concat(acc, chunk),
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        token_ids.alias("ids"),
    )
    padded = rpad(
        "ids", window * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )

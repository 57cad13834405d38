"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance `r` if and only if some variant is within half of `r` of both. Each
distinct fingerprint therefore emits its Hamming ball of that radius (2,081 variants for `r = 4`), and matching variants
identify the edges.

Variants are partitioned by *cell*, the XOR of their `b`-bit blocks. Flipping two bits of a fingerprint flips at most
two bits of its cell, so a ball spans few cells (79 for `b = 12`), and one shuffled row represents all of a
fingerprint's variants in a cell. The receiving task expands and sorts them. Every bit contributes to the cell, which
limits skew even for very large near-duplicate clusters, and `b` grows with the corpus to keep cells small.
"""

import math
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, shiftrightunsigned
from xxhash import xxh64_intdigest

from reelspark.llm.batches import (
    Batches,
    iter_sorted_groups,
    slice_text_batches,
    to_utf8_list,
)
from reelspark.llm.words import TokenizedTexts
from reelspark.operators.scale.components import connected_components
from reelspark.operators.scale.joins import lookup_join
from reelspark.operators.scale.runs import ragged_range, find_run_offsets
from reelspark.session import task_slots
from reelspark.sources.scratch import materialize

_SEED = 42
_VARIANTS_PER_CELL = 1 << 20
_ROWS_PER_TASK = 1 << 21
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_simhashes(texts: list[bytes], shingle_size: int) -> np.ndarray:
    words = TokenizedTexts([b" ".join(text.lower().split()) for text in texts])
    num_shingles = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    doc_idx = np.repeat(np.arange(len(texts)), num_shingles)
    first_word = ragged_range(words.bounds[:-1], num_shingles)
    last_word = np.minimum(first_word + shingle_size, words.bounds[1:][doc_idx]) - 1
    data = words.data
    spans = zip(memoryview(words.starts[first_word]), memoryview(words.ends[last_word]))
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], _SEED) for start, end in spans),
        "<u8",
        len(first_word),
    )
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > num_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def simhash_fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return `(doc_id, fingerprint)` per row. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text shorter than `shingle_size` words is treated as a single shingle, and null
    or blank text has fingerprint 0.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            fingerprints = _compute_simhashes(to_utf8_list(batch["text"]), shingle_size)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        compute_fingerprints, "doc_id long, fingerprint long"
    )


class _HammingBalls:
    """Bit-flip masks that generate a fingerprint's variants, grouped by the XOR shift they apply to its cell."""

    def __init__(self, max_distance: int, num_fingerprints: int):
        self.max_distance = max_distance
        radii = range(math.ceil(max_distance / 2) + 1)
        flips = np.array(
            [
                sum(1 << bit for bit in bits)
                for radius in radii
                for bits in combinations(range(64), radius)
            ],
            "u8",
        )
        self.cell_bits = max(
            len(flips), num_fingerprints * len(flips) // _VARIANTS_PER_CELL
        ).bit_length()
        self.flips = flips[np.argsort(self.cells(flips), kind="stable")]
        self.shifts, self.first_flip, self.flip_counts = np.unique(
            self.cells(self.flips), return_index=True, return_counts=True
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        blocks = (values >> shift for shift in range(0, 64, self.cell_bits))
        return reduce(np.bitwise_xor, blocks) & ((1 << self.cell_bits) - 1)

    def cell_column(self, col_name: str) -> Column:
        blocks = (
            shiftrightunsigned(col_name, shift)
            for shift in range(0, 64, self.cell_bits)
        )
        return reduce(lambda acc, block: acc.bitwiseXOR(block), blocks).bitwiseAND(
            (1 << self.cell_bits) - 1
        )

    def collisions(
        self, cell: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted variants in `cell` shared by multiple fingerprints, and the source fingerprint of each.

        Within a cell, a variant's high bits determine its low bits, so the sort key can store the flip index there.
        """
        low_mask = np.uint64((1 << self.cell_bits) - 1)
        shift_idx = np.searchsorted(self.shifts, self.cells(fingerprints) ^ cell)
        flip_idx = ragged_range(self.first_flip[shift_idx], self.flip_counts[shift_idx])
        variants = (
            np.repeat(fingerprints, self.flip_counts[shift_idx]) ^ self.flips[flip_idx]
        )
        keys = np.sort(variants & ~low_mask | flip_idx.view(np.uint64))
        collision_idx = np.flatnonzero(keys[1:] ^ keys[:-1] <= low_mask)
        keys = keys[np.union1d(collision_idx, collision_idx + 1)]
        shared_variants = keys & ~low_mask | self.cells(keys & ~low_mask) ^ cell
        return shared_variants, shared_variants ^ self.flips[keys & low_mask]

    def links(
        self, variants: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unique, verified edges `a < b` for these collisions without enumerating all pairs per variant.

        Fingerprints sharing a variant are paired only with its hub, the smallest one within `max_distance // 2` bits of
        the variant. Each edge is emitted only at its canonical variant, found by flipping the bits of `b` that differ
        from `a`, lowest first, until the result is within that radius of `a`. This preserves connectivity: if `a` is
        not that variant's hub, both `a` and `b` are within `max_distance` of a smaller fingerprint.
        """
        inner_radius = self.max_distance // 2
        offsets = find_run_offsets(variants)
        candidates = np.where(
            np.bitwise_count(variants ^ fingerprints) <= inner_radius,
            fingerprints,
            ~np.uint64(0),
        )
        hubs = np.repeat(
            np.minimum.reduceat(candidates, offsets[:-1]), np.diff(offsets)
        )
        diff_bits = hubs ^ fingerprints
        is_verified = (hubs < fingerprints) & (
            np.bitwise_count(diff_bits) <= self.max_distance
        )
        for _ in range(self.max_distance - inner_radius):
            diff_bits = np.where(
                np.bitwise_count(diff_bits) > inner_radius,
                diff_bits & (diff_bits - 1),
                diff_bits,
            )
        should_emit = is_verified & (hubs ^ diff_bits == variants)
        return hubs[should_emit], fingerprints[should_emit]


def find_hamming_edges(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Return edges `(a, b)` between distinct `fingerprint` values that connect all those within `max_distance` bits."""
    num_fingerprints = fingerprints.count()
    balls = _HammingBalls(max_distance, num_fingerprints)

    def find_partition_edges(batches: Batches) -> Batches:
        for cell, cell_batches in iter_sorted_groups(batches, "cell"):
            members = np.concatenate(
                [batch["fingerprint"].to_numpy() for batch in cell_batches]
            ).view(np.uint64)
            a, b = balls.links(*balls.collisions(int(cell), members))
            if len(a):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    base_cells = fingerprints.select(
        "fingerprint", balls.cell_column("fingerprint").alias("home")
    )
    exploded = base_cells.withColumn(
        "shift", explode(lit(balls.shifts.astype(np.int64)))
    )
    exploded = exploded.select(
        "fingerprint", col("home").bitwiseXOR(col("shift")).alias("cell")
    )
    num_tasks = max(
        task_slots(fingerprints.sparkSession),
        num_fingerprints * len(balls.shifts) // _ROWS_PER_TASK,
    )
    return (
        exploded.repartition(num_tasks, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_partition_edges, "a long, b long")
    )


def simhash_components(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` per row, labelling each connected component by its minimum `doc_id`.

    Texts with no words have fingerprint 0 and are matched like any other. Duplicate rows each produce an output row.
    Rows with a null id are also matched but never supply a component id. Columns other than `doc_id` and `text` are
    ignored.
    """
    fingerprints = materialize(simhash_fingerprints(docs, shingle_size), "fingerprints")
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    edges = materialize(find_hamming_edges(vertices, max_distance), "links")
    connected = lookup_join(
        connected_components(edges).toDF("fingerprint", "leader"),
        vertices,
        ["fingerprint"],
    )
    connected = materialize(connected, "linked")
    min_doc_ids = connected.groupBy("leader").agg(F.min("first_id").alias("reached_id"))
    component_ids = lookup_join(connected, min_doc_ids, ["leader"]).select(
        "fingerprint", "reached_id"
    )
    components = vertices.join(component_ids, "fingerprint", "left")
    components = components.select(
        "fingerprint", coalesce("reached_id", "first_id").alias("component_id")
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )

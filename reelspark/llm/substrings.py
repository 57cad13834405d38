"""Substring deduplication with relative Lempel-Ziv parsing: remove passages that occur earlier in the corpus.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes", SPIRE 2010. The reference is the whole
corpus, split into blocks. Each document is greedily factorized against the preceding blocks, and factors at least one
window long become duplicate spans. Only a block that shares a window with the document can produce such a factor, so an
index over all blocks is used to find the few candidates:

1. Each window is anchored at its minimum word n-gram hash (winnowing; Schleimer et al., SIGMOD 2003). Adjacent windows
   with the same anchor form a run, so only one row per six words is shuffled. A run whose anchor occurs once is
   unique. A run that duplicates an earlier one requests the block containing the earlier run.
2. The few runs that share an anchor but differ in content are indexed per window, and each window requests the block
   containing its previous occurrence.
3. The blocks are joined to the requesting documents, which are then parsed word by word.

Tasks resolve duplicates map-side before both shuffles, and each duplicate references the previous occurrence rather
than the first. As a result, even a passage that makes up a third of the corpus causes no hot key at any step. Hashes
only generate candidates: nothing is removed unless the words match exactly.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lag,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reelspark.llm.batches import Batches, slice_text_batches, to_utf8_list
from reelspark.llm.words import TokenizedTexts, hash_ngrams, splitmix64_finalize
from reelspark.operators.scale.runs import ragged_range

_POOL_ROWS = 1 << 19
_FACTOR_ARRAY_DDL = (
    "array<struct<start: int, length: int, source_id: long, source_start: int>>"
)
_FACTOR_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
    }
)

Columns = dict[str, np.ndarray]


class Factor(NamedTuple):
    """A span of `length` words at word offset `start` that duplicates the one at `source_start` in `source_id`."""

    start: int
    length: int
    source_id: int
    source_start: int


def _pool_batches(batches: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate batches into pools of about half a million rows for map-side deduplication.

    Documents must arrive in a deterministic order so that a retried task builds the same pools.
    """
    batches = iter(batches)
    for first_batch in batches:
        pool, num_rows = [first_batch], max(map(len, first_batch.values()))
        while num_rows < _POOL_ROWS and (batch := next(batches, None)):
            pool.append(batch)
            num_rows += max(map(len, batch.values()))
        yield {
            name: np.concatenate([batch[name] for batch in pool])
            for name in first_batch
        }


def _find_previous_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a duplicate mask and each row's previous occurrence by key in corpus order (its own index if none)."""
    order = np.lexsort((positions, doc_ids, keys))
    source_rows = np.arange(len(keys))
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    source_rows[order[duplicates + 1]] = order[duplicates]
    return source_rows != np.arange(len(keys)), source_rows


def _find_anchored_runs(batch: pa.RecordBatch, window: int) -> Columns:
    """Find runs of adjacent windows that share an anchor occurrence, encoded as `start * window + num_windows - 1`."""
    words = TokenizedTexts(to_utf8_list(batch["text"]))
    ngram_size = max(window * 2 // 5, 1)
    ngram_hashes = hash_ngrams(word_hashes := words.hashes(), ngram_size)
    min_hashes = ngram_hashes[window - ngram_size :].copy()
    for offset in range(window - ngram_size):
        np.minimum(
            min_hashes, ngram_hashes[offset : offset + len(min_hashes)], out=min_hashes
        )
    doc_indices, positions = words.windows(window)
    anchors = min_hashes[positions]
    starts = positions - words.bounds[doc_indices]
    is_run_start = (
        (starts == 0)
        | (anchors != np.roll(anchors, 1))
        | (anchors == ngram_hashes[positions + window - ngram_size])
    )
    run_offsets = np.flatnonzero(is_run_start)
    return {
        "anchor": anchors[run_offsets].view(np.int64),
        "digest": np.add.reduceat(
            splitmix64_finalize(hash_ngrams(word_hashes, window)[positions]),
            run_offsets,
        ).view(np.int64),
        "doc_id": batch["doc_id"].to_numpy()[doc_indices[run_offsets]],
        "run": starts[run_offsets] * window
        + np.diff(run_offsets, append=len(positions))
        - 1,
    }


def _find_repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """Return, per document, the earlier runs it duplicates (`copies`) and its anchor-only matches (`suspects`)."""

    def index_runs(batches: Batches) -> Batches:
        for pool in _pool_batches(
            _find_anchored_runs(batch, window) for batch in slice_text_batches(batches)
        ):
            anchors, digests, doc_ids, runs = pool.values()
            is_resolved, source_rows = _find_previous_occurrences(
                digests, doc_ids, runs
            )
            distinct_rows = np.flatnonzero(~is_resolved)
            _, first_indices, counts = np.unique(
                anchors[distinct_rows], return_index=True, return_counts=True
            )
            # One representative run per anchor is keyed by anchor for comparison across pools. A duplicate references
            # its source and is keyed by its own doc_id. The rest are known candidates and are distributed by digest.
            keys = np.where(is_resolved, doc_ids, digests)
            has_variants = ~is_resolved
            representatives = distinct_rows[first_indices]
            keys[representatives], has_variants[representatives] = (
                anchors[representatives],
                counts > 1,
            )
            columns = [
                keys,
                digests * ~is_resolved,
                doc_ids[source_rows],
                runs[source_rows],
                pa.array(doc_ids, mask=~is_resolved),
                has_variants,
            ]
            yield pa.record_batch(
                columns, ["key", "digest", "doc_id", "run", "asker", "varied"]
            )

    schema = "key long, digest long, doc_id long, run long, asker long, varied boolean"
    key_window = Window.partitionBy("key", "asker").orderBy("digest", "doc_id", "run")
    full_frame = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = struct("doc_id", "run")
    is_duplicate = lag("digest").over(key_window) == col("digest")
    source = when(col("asker").isNotNull(), position).when(
        is_duplicate, lag(position).over(key_window)
    )
    has_variants = bool_or("varied").over(full_frame) | (
        F.min("digest").over(full_frame) != F.max("digest").over(full_frame)
    )
    runs_df = (
        docs.select("doc_id", "text")
        .sortWithinPartitions("doc_id")
        .mapInArrow(index_runs, schema)
    )
    classified_df = runs_df.select(
        coalesce("asker", "doc_id").alias("doc_id"),
        "run",
        source.alias("source"),
        has_variants.alias("varied"),
    )
    candidate_runs = sort_array(
        collect_list(when(col("source").isNull(), col("run")))
    ).alias("suspects")
    return (
        classified_df.filter("source IS NOT NULL OR varied")
        .groupBy("doc_id")
        .agg(collect_list("source").alias("copies"), candidate_runs)
    )


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _fingerprint_candidate_windows(batch: pa.RecordBatch, window: int) -> Columns:
    """Return the fingerprint and position of each window in the candidate runs, passing duplicate runs through."""
    words = TokenizedTexts(to_utf8_list(batch["text"]))
    doc_ids = batch["doc_id"].to_numpy()
    run_starts, extra_windows = np.divmod(
        batch["suspects"].flatten().to_numpy(), window
    )
    doc_indices = np.repeat(_list_parent_indices(batch["suspects"]), extra_windows + 1)
    starts = ragged_range(run_starts, extra_windows + 1)
    # Rows with the same doc_id receive each other's runs, which may be out of bounds.
    in_bounds = starts + window <= words.counts[doc_indices]
    doc_indices = doc_indices[in_bounds]
    starts = starts[in_bounds]
    source_ids, source_runs = batch["copies"].flatten().flatten()
    return {
        "key": hash_ngrams(words.hashes(), window)[
            words.bounds[doc_indices] + starts
        ].view(np.int64),
        "doc_id": doc_ids[doc_indices],
        "start": starts,
        "copies": np.column_stack(
            [doc_ids[_list_parent_indices(batch["copies"])], source_ids, source_runs]
        ),
    }


def _build_block_requests(
    candidates_df: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Return `(doc_id, requests)`: the requests for each document's blocks, trimmed to the required windows."""
    column_names = ["key", "doc_id", "run", "asker"]

    def index_windows(batches: Batches) -> Batches:
        for pool in _pool_batches(
            _fingerprint_candidate_windows(batch, window)
            for batch in slice_text_batches(batches)
        ):
            keys, doc_ids, starts, duplicate_runs = pool.values()
            is_resolved, source_rows = _find_previous_occurrences(keys, doc_ids, starts)
            columns = [
                np.where(is_resolved, doc_ids, keys),
                doc_ids[source_rows],
                starts[source_rows] * window,
            ]
            yield pa.record_batch(
                [*columns, pa.array(doc_ids, mask=~is_resolved)], column_names
            )
            yield pa.record_batch(
                [*duplicate_runs.T, duplicate_runs[:, 0]], column_names
            )

    entries_df = candidates_df.sortWithinPartitions("doc_id").mapInArrow(
        index_windows, "key long, doc_id long, run long, asker long"
    )
    is_resolved = col("asker").isNotNull()
    position = struct("doc_id", "run")
    previous_position = lag(position).over(
        Window.partitionBy("key", "asker").orderBy("doc_id", "run")
    )
    requests_df = entries_df.select(
        coalesce("asker", "doc_id").alias("asker"),
        when(is_resolved, position).otherwise(previous_position).alias("source"),
    )
    source_start = expr(f"source.run DIV {window}")
    blocks_df = (
        requests_df.filter("source IS NOT NULL")
        .groupBy("asker", "source.doc_id", floor(source_start / block_words))
        .agg(
            F.min(source_start).alias("first"),
            F.max(source_start + col("source.run") % window + window).alias("stop"),
        )
    )
    return blocks_df.groupBy("doc_id").agg(
        collect_list(struct("asker", "first", "stop")).alias("requests")
    )


def _extract_requested_blocks(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(to_utf8_list(batch["text"]))
        doc_indices = _list_parent_indices(batch["requests"])
        requester_ids, starts, stops = (
            column.to_numpy() for column in batch["requests"].flatten().flatten()
        )
        stops = np.minimum(stops, words.counts[doc_indices])
        doc_indices, requester_ids, starts, stops = (
            column[starts < stops]
            for column in (doc_indices, requester_ids, starts, stops)
        )
        spans = zip(
            words.starts[words.bounds[doc_indices] + starts],
            words.ends[words.bounds[doc_indices] + stops - 1],
        )
        texts = pa.array([words.data[start:end] for start, end in spans], pa.binary())
        yield pa.record_batch(
            [requester_ids, batch["doc_id"].take(doc_indices), starts, texts],
            ["doc_id", "source", "first", "words"],
        )


class ReferenceIndex:
    """Index of reference blocks by window fingerprint, with source documents and word offsets in corpus order."""

    def __init__(
        self,
        source_ids: np.ndarray,
        block_starts: np.ndarray,
        blocks: list[bytes],
        window: int,
    ):
        self.window = window
        tokenized = TokenizedTexts(blocks)
        self.words = tokenized.data.split()
        block_indices, positions = tokenized.windows(window)
        keys = hash_ngrams(tokenized.hashes(), window)[positions]
        source_starts = (
            block_starts[block_indices] + positions - tokenized.bounds[block_indices]
        )
        order = np.lexsort((source_starts, source_ids[block_indices], keys))
        self.keys = keys[order]
        self.entries = np.stack(
            [
                source_ids[block_indices],
                source_starts,
                positions,
                tokenized.bounds[block_indices + 1],
            ],
            1,
        )[order]

    def _factor_at(
        self, words: list[bytes], doc_id: int, start: int, entries: np.ndarray
    ) -> Factor | None:
        """Find the earliest entry that matches the window at `start` and extend the match as far as possible."""
        for entry in entries:
            source_id, source_start, position, block_end = entry.tolist()
            if (source_id, source_start) >= (doc_id, start):
                break
            doc_words = words[start : start + block_end - position]
            ref_words = self.words[position : position + len(doc_words)]
            length = (
                len(doc_words)
                if doc_words == ref_words
                else next(i for i, word in enumerate(doc_words) if word != ref_words[i])
            )
            if length >= self.window:
                return Factor(start, length, source_id, source_start)
        return None

    def parse(
        self, doc_id: int, words: list[bytes], keys: np.ndarray
    ) -> Iterator[Factor]:
        """Yield greedy factors at least one window long, given a document's words and window fingerprints.

        A duplicate window may straddle the end of a factor, where a plain greedy parse would see two short matches.
        Parsing therefore resumes at the first window that crosses each boundary, so factors may overlap.
        """
        lower = np.searchsorted(self.keys, keys)
        upper = np.searchsorted(self.keys, keys, "right")
        candidate_starts = np.flatnonzero(lower < upper)
        cursor = 0
        while cursor < len(candidate_starts):
            start = int(candidate_starts[cursor])
            if factor := self._factor_at(
                words, doc_id, start, self.entries[lower[start] : upper[start]]
            ):
                yield factor
                cursor = np.searchsorted(
                    candidate_starts, start + factor.length - self.window, "right"
                )
            else:
                cursor += 1


def _remove_covered_words(
    factors: list[Factor], words: TokenizedTexts, row: int
) -> tuple[bytes, int]:
    """Return the row's text with the factors removed, and the removed word count. Keeps whitespace before a span."""
    base = words.bounds[row]
    kept_spans = []
    num_kept = 0
    covered_end, byte_offset = 0, words.offsets[row]
    for factor in factors:
        if factor.start > covered_end:
            kept_spans.append(
                words.data[byte_offset : words.starts[base + factor.start]]
            )
            num_kept += factor.start - covered_end
        covered_end = factor.start + factor.length
        if covered_end == words.counts[row]:
            return b"".join(kept_spans).rstrip(), covered_end - num_kept
        byte_offset = words.starts[base + covered_end]
    return (
        b"".join(kept_spans) + words.data[byte_offset : words.offsets[row + 1] - 1],
        covered_end - num_kept,
    )


def _factorize_batch(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    texts = to_utf8_list(batch["text"])
    doc_ids = batch["doc_id"].to_pylist()
    words = TokenizedTexts(texts)
    keys = hash_ngrams(words.hashes(), window)
    source_ids, block_starts, blocks = batch["blocks"].flatten().flatten()
    source_ids = source_ids.to_numpy()
    block_starts = block_starts.to_numpy()
    blocks = to_utf8_list(blocks)
    factors = [[] for _ in texts]
    removed_counts = np.zeros(len(texts), np.int64)
    for row, (start, stop) in enumerate(
        pairwise(
            [0, *np.cumsum(batch["blocks"].value_lengths().fill_null(0).to_numpy())]
        )
    ):
        if start < stop and words.counts[row] >= window:
            reference = ReferenceIndex(
                source_ids[start:stop],
                block_starts[start:stop],
                blocks[start:stop],
                window,
            )
            doc_keys = keys[words.bounds[row] : words.bounds[row + 1] - window + 1]
            factors[row] = list(
                reference.parse(doc_ids[row], texts[row].split(), doc_keys)
            )
            texts[row], removed_counts[row] = _remove_covered_words(
                factors[row], words, row
            )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(
                texts,
                pa.string(),
                mask=batch["text"].is_null().to_numpy(zero_copy_only=False),
            ),
            "others": batch["others"],
            "n_words": words.counts,
            "n_removed": removed_counts,
            "factors": pa.array(factors, pa.list_(_FACTOR_ARROW_TYPE)),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_words: int = 256
) -> DataFrame:
    """Remove every span of `window` consecutive words that also starts earlier, ordered by `doc_id` then position.

    Returns `(doc_id, text, others, n_words, n_removed, factors)` for each row. `text` is the remaining text with its
    original whitespace, and `factors` records the source of each removed span. Words are split on ASCII whitespace.

    All other input columns are nested in the `others` struct to avoid name collisions. Null, empty and short texts are
    returned unchanged. So are rows with a null id, which are also never used as references. Rows with the same id share
    the same positions, so neither of two duplicate rows counts as earlier than the other.
    """
    extra_columns = [
        col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name not in ("doc_id", "text")
    ]
    input_df = docs.select(
        col("doc_id").cast("long"),
        "text",
        struct("doc_id", *extra_columns).alias("others"),
    )
    added_fields = StructType.fromDDL(
        f"n_words long, n_removed long, factors {_FACTOR_ARRAY_DDL}"
    )

    def factorize_partition(batches: Batches) -> Batches:
        return (
            _factorize_batch(batch, window) for batch in slice_text_batches(batches)
        )

    # All three joins use the same rows and columns, so Spark shuffles the texts once and reuses the exchange.
    keyed_df = input_df.filter("doc_id IS NOT NULL")
    requests_df = _build_block_requests(
        keyed_df.join(_find_repeated_runs(keyed_df, window), "doc_id"),
        window,
        block_words,
    )
    blocks_df = keyed_df.join(requests_df, "doc_id").mapInArrow(
        _extract_requested_blocks, "doc_id long, source long, first long, words binary"
    )
    references_df = blocks_df.groupBy("doc_id").agg(
        collect_list(struct("source", "first", "words")).alias("blocks")
    )
    with_blocks_df = input_df.filter("doc_id IS NULL").unionByName(
        keyed_df.join(references_df, "doc_id", "left"), allowMissingColumns=True
    )
    return with_blocks_df.mapInArrow(
        factorize_partition, StructType([*input_df.schema, *added_fields])
    )

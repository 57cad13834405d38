"""TF-IDF passage vectors and latent semantic analysis using a distributed randomized SVD.

See Deerwester et al., "Indexing by Latent Semantic Analysis", 1990, and Halko, Martinsson and Tropp, "Finding Structure
with Randomness", 2011.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelspark.llm.batches import (
    Batches,
    sum_over_tasks,
    slice_text_batches,
    to_utf8_list,
)
from reelspark.llm.words import ALPHANUMERIC, TokenizedTexts
from reelspark.operators.scale.runs import (
    lengths_to_offsets,
    ragged_range,
    find_run_offsets,
)

_TERM_BITS = 20
_TERMS = 1 << _TERM_BITS
_WIDE_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
_ROWS_PER_GATHER = 768
_OVERSAMPLING = 8
_ROUNDING_NOISE = 1e-6


class SparseRows(NamedTuple):
    """A sparse matrix with `height` rows in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def transposed(self, width: int) -> "SparseRows":
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(
            width, self.columns[order], self.rows[order], self.values[order]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of nonzero entries."""
        product = np.zeros((self.height, dense.shape[1]), dense.dtype)
        row_nnz = np.bincount(self.rows, minlength=self.height)
        offsets = lengths_to_offsets(row_nnz)
        for nnz in np.unique(row_nnz[row_nnz > 0]):
            rows = np.flatnonzero(row_nnz == nnz)
            step = max(_ROWS_PER_GATHER // nnz, 1)
            entries = offsets[rows, None] + np.arange(nnz)
            values = self.values[entries][:, None]
            columns = self.columns[entries]
            for i in range(0, len(rows), step):
                product[rows[i : i + step]] = (
                    values[i : i + step] @ dense.take(columns[i : i + step], 0)
                )[:, 0]
        return product


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens."""
    return TokenizedTexts(
        to_utf8_list(
            pc.utf8_lower(pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " "))
        ),
        ALPHANUMERIC,
    )


class Passages:
    """Texts split into passages of `size` words with 50% overlap, and their hashed term counts.

    Passage `p` is `hashes[firsts[p]:stops[p]]` and belongs to text `owners[p]`. Text `t` starts at offset `bounds[t]`.
    """

    def __init__(self, texts: pa.Array, size: int):
        words, stride = tokenize_words(texts), size // 2
        self.hashes = words.hashes()
        self.bounds = words.bounds
        passage_counts = np.maximum(-(-(words.counts - size) // stride), 0) + (
            words.counts > 0
        )
        self.owners = np.repeat(np.arange(len(texts)), passage_counts)
        self.firsts = (
            self.bounds[self.owners] + ragged_range(0, passage_counts) * stride
        )
        self.stops = np.minimum(self.firsts + size, self.bounds[self.owners + 1])

        term_ids = np.concatenate(
            [self.hashes >> 64 - _TERM_BITS, np.zeros(size, np.uint64)]
        ).astype(np.int32)
        grid = np.full((len(self), size + 1), _TERMS, np.int32)
        windows = np.lib.stride_tricks.sliding_window_view(term_ids, size)[self.firsts]
        np.copyto(
            grid[:, :size],
            windows,
            where=np.arange(size) < (self.stops - self.firsts)[:, None],
        )
        grid[:, :size].sort(axis=1)
        runs = find_run_offsets(grid.ravel())
        valid = np.flatnonzero(grid.ravel()[runs[:-1]] < _TERMS)
        self.counts = SparseRows(
            len(self),
            runs[valid] // (size + 1),
            grid.ravel()[runs[valid]],
            np.diff(runs)[valid],
        )

    def __len__(self) -> int:
        return len(self.firsts)


def compute_idf(docs: DataFrame, passage_words: int) -> np.ndarray:
    """Compute the smoothed IDF of each of the 2 ** 20 hashed terms, treating every passage as a document."""

    def accumulate_frequencies(frequencies: np.ndarray, batches: Batches) -> None:
        for batch in slice_text_batches(batches):
            passages = Passages(batch["text"], passage_words)
            np.add.at(frequencies, passages.counts.columns, 1.0)
            frequencies[_TERMS] += len(passages)

    frequencies = sum_over_tasks(
        docs.select("text"), (_TERMS + 1,), accumulate_frequencies
    )
    return (1 + np.log((1 + frequencies[_TERMS]) / (1 + frequencies[:_TERMS]))).astype(
        np.float32
    )


class TfidfVectorizer:
    """Converts passages to L2-normalized TF-IDF vectors, then drops out-of-vocabulary terms."""

    def __init__(self, idf: np.ndarray, vocabulary: np.ndarray, passage_words: int):
        self.idf = idf
        self.width = len(vocabulary)
        self.passage_words = passage_words
        self.columns = np.full(_TERMS, -1, np.int32)
        self.columns[vocabulary] = np.arange(self.width)

    def vectors(self, passages: Passages) -> SparseRows:
        height, rows, term_ids, counts = passages.counts
        weights = (1 + np.log(counts.astype(np.float32))) * self.idf.take(term_ids)
        norms = np.sqrt(np.bincount(rows, weights**2, height)).astype(np.float32)
        columns = self.columns.take(term_ids)
        in_vocab = np.flatnonzero(columns >= 0)
        return SparseRows(
            height,
            rows[in_vocab],
            columns[in_vocab],
            weights[in_vocab] / norms[rows[in_vocab]],
        )


def fit_latent_basis(
    texts: DataFrame,
    tfidf: TfidfVectorizer,
    rank: int,
    power_iterations: int = 2,
    background: DataFrame | None = None,
) -> np.ndarray:
    """Return the leading right singular vectors, as columns, of the passage matrix `A` of `(text, weight)` rows.

    Each pass multiplies a randomly initialized basis by `AᵀA` on the executors. Only terms-by-rank matrices are
    collected to the driver.

    All `background` rows are also part of `A`. They are expected to be numerous but low-weight, so they are scanned
    only once: the basis fitted on `texts` is multiplied by the full `AᵀA`, and the singular vectors come from the
    resulting Nyström approximation.
    """

    def apply_gram_matrix(basis: np.ndarray, df: DataFrame) -> np.ndarray:
        def accumulate_product(total: np.ndarray, batches: Batches) -> None:
            for batch in slice_text_batches(batches):
                passages = Passages(batch["text"], tfidf.passage_words)
                vectors = tfidf.vectors(passages)
                weights = batch["weight"].to_numpy().astype(np.float32)
                total += vectors.transposed(tfidf.width).times(
                    vectors.times(basis) * weights[passages.owners, None]
                )

        return sum_over_tasks(df, basis.shape, accumulate_product)

    sketch = np.random.default_rng(0).standard_normal(
        (tfidf.width, min(rank + _OVERSAMPLING, tfidf.width))
    )
    for _ in range(power_iterations + 1):
        basis = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)
        sketch = apply_gram_matrix(basis, texts)
    if background is None:
        _, eigenvectors = np.linalg.eigh(basis.T @ sketch)
        return (basis @ eigenvectors[:, ::-1][:, :rank]).astype(np.float32)
    basis = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)
    sketch = apply_gram_matrix(basis, background.unionByName(texts))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > _ROUNDING_NOISE * eigenvalues[-1]
    nystrom_factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(
        np.linalg.svd(nystrom_factor, full_matrices=False).U[:, :rank], np.float32
    )

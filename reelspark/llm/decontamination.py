"""Detect benchmark contamination in a corpus, including paraphrased items.

Corpus and benchmark passages are embedded in a latent semantic space, fitted on all items and documents, and compared
by cosine similarity. A candidate is a leak if its longest common subsequence (LCS) with the nearby text covers most of
the item's words, or covers half of them and the item's answer is also present.

A long verbatim quote from an item is also a leak. Its cosine similarity depends on the surrounding words, so quotes are
looked up in an exact n-gram index and bypass the cosine threshold. The same applies to items too short to distinguish a
paraphrase from a chance match: they must appear in full, with their answer nearby if they have one.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelspark.llm.batches import Batches, slice_text_batches
from reelspark.llm.latent_space import (
    Passages,
    TfidfVectorizer,
    compute_idf,
    fit_latent_basis,
    tokenize_words,
)
from reelspark.llm.words import hash_ngrams
from reelspark.operators.scale.joins import lookup_join
from reelspark.operators.scale.runs import ragged_range
from reelspark.sources.scratch import materialize

log = logging.getLogger(__name__)

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "item_id": "int64",
        "lcs_share": "double",
        "answer_found": "bool",
        "cosine": "double",
    }
)
_SCORES_PER_BATCH = 1 << 22
_BACKGROUND_WEIGHT = 0.25
_FILTER_BITS = 20
# Items this short with no answer match by chance: the item "of the" would flag nearly every document.
_CHANCE_WORDS = 2


@dataclass(frozen=True)
class LeakRules:
    """Leak detection thresholds and search limits.

    passage_words       passage length in words; a longer item is a leak if any of its passages is
    rank                number of latent dimensions
    min_cosine          minimum cosine similarity for a passage pair to be a candidate
    min_lcs             minimum fraction of an item's words that appear in order in a window twice its length
    min_lcs_with_answer replaces `min_lcs` when the answer appears verbatim nearby
    quoted_words        length of an exact n-gram match that is a leak regardless of LCS share and cosine similarity
    closing_words       number of trailing words used as the answer when an item has none
    min_words           shorter items must match verbatim and in full, along with their answer if they have one
    block_characters    approximate size of a benchmark block; each block is searched in its own latent space
    """

    passage_words: int = 64
    rank: int = 256
    min_cosine: float = 0.2
    min_lcs: float = 0.7
    min_lcs_with_answer: float = 0.5
    quoted_words: int = 13
    closing_words: int = 5
    min_words: int = 8
    block_characters: int = 1 << 19


def lcs_length(position_masks: dict[int, int], size: int, words: list[int]) -> int:
    """Return the LCS length of `words` and a sequence of `size` words, encoded as one position bitmask per word.

    Uses the bit-parallel recurrence of Crochemore et al., 2001, which needs one addition per word.
    """
    unmatched = full_mask = (1 << size) - 1
    for word in words:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return size - unmatched.bit_count()


def _hash_ngrams(
    passages: Passages, passage_ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage id and hash of each `size`-word n-gram that starts in one of the given passages.

    An n-gram may extend past the end of its passage, but not past the end of its text.
    """
    starts = passages.firsts[passage_ids]
    text_ends = passages.bounds[passages.owners[passage_ids] + 1]
    counts = np.maximum(
        np.minimum(passages.stops[passage_ids], text_ends - size + 1) - starts, 0
    )
    return (
        np.repeat(passage_ids, counts),
        hash_ngrams(passages.hashes, size)[ragged_range(starts, counts)],
    )


class _NgramIndex:
    """Index of all `size`-word n-grams in the given benchmark passages, sorted by hash."""

    def __init__(self, passages: Passages, passage_ids: np.ndarray, size: int):
        ngram_passage_ids, hashes = _hash_ngrams(passages, passage_ids, size)
        order = np.argsort(hashes)
        self.size = size
        self.holders = ngram_passage_ids[order]
        self.hashes = hashes[order]
        # Prefilter on the leading hash bits so that most corpus n-grams skip the binary search.
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[hashes >> 64 - _FILTER_BITS] = True

    def matches(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(corpus passage id, benchmark passage ids)` for each shared n-gram."""
        passage_ids, hashes = _hash_ngrams(
            passages, np.arange(len(passages)), self.size
        )
        filter_hits = np.flatnonzero(self.filter[hashes >> 64 - _FILTER_BITS])
        lows, highs = (
            np.searchsorted(self.hashes, hashes[filter_hits], side)
            for side in ("left", "right")
        )
        for passage_id, low, high in np.column_stack(
            [passage_ids[filter_hits], lows, highs]
        )[lows < highs].tolist():
            yield passage_id, self.holders[low:high]


class _BenchmarkBlock:
    """A size-bounded block of benchmark items, with the indexes and embeddings that tasks need to search for them."""

    def __init__(
        self,
        items: pa.Table,
        fit_texts: DataFrame,
        background: DataFrame,
        idf: np.ndarray,
        rules: LeakRules,
    ):
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        self.passages = passages = Passages(
            items["text"].combine_chunks(), rules.passage_words
        )
        answers = tokenize_words(items["answer"].combine_chunks())
        sizes = passages.stops - passages.firsts
        self.has_answer = answers.counts > 0
        item_sizes = np.diff(passages.bounds)
        is_long = sizes >= rules.min_words
        is_short = (
            (item_sizes < rules.min_words)
            & (self.has_answer | (item_sizes > _CHANCE_WORDS))
        )[passages.owners]
        self.searched = np.flatnonzero(is_long | is_short)
        self.n_unsearched = len(items) - len(np.unique(passages.owners[self.searched]))
        self.min_cosines = np.where(
            is_long[self.searched], rules.min_cosine, np.inf
        ).astype(np.float32)
        self.indexes = [
            _NgramIndex(passages, np.flatnonzero(is_long), rules.quoted_words)
        ]
        for size in np.unique(sizes[is_short]).tolist():
            self.indexes.append(
                _NgramIndex(passages, np.flatnonzero(is_short & (sizes == size)), size)
            )
        answer_hashes = np.split(answers.hashes(), answers.bounds[1:-1])
        item_hashes = np.split(passages.hashes, passages.bounds[1:-1])
        self.answers = [
            a if len(a) else item[-rules.closing_words :]
            for a, item in zip(answer_hashes, item_hashes)
        ]
        self.terms = TfidfVectorizer(
            idf, np.unique(passages.counts.columns), rules.passage_words
        )
        if len(self.searched):
            self.basis = fit_latent_basis(
                fit_texts, self.terms, rules.rank, background=background
            )
            embeddings = self.terms.vectors(passages).times(self.basis)[self.searched]
            # Divide by the squared norm retained by the projection, so a copy of an item scores its true cosine.
            self.probes = (
                embeddings
                / np.maximum(np.vecdot(embeddings, embeddings), 1e-6)[:, None]
            ).T

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float, bool]]:
        """Yield `(corpus passage id, benchmark passage id, cosine, exact n-gram match flag)` for each candidate."""
        embeddings = self.terms.vectors(passages).times(self.basis)
        batch_size = max(_SCORES_PER_BATCH // len(self.searched), 1)
        matches_by_batch = defaultdict(list)
        for index in self.indexes:
            for passage_id, bench_ids in index.matches(passages):
                matches_by_batch[passage_id // batch_size].append(
                    (passage_id % batch_size, bench_ids)
                )
        for start in range(0, len(embeddings), batch_size):
            cosines = embeddings[start : start + batch_size] @ self.probes
            is_exact = np.zeros(cosines.shape, bool)
            for row, bench_ids in matches_by_batch[start // batch_size]:
                is_exact[row, np.searchsorted(self.searched, bench_ids)] = True
            rows, columns = np.nonzero(is_exact | (cosines >= self.min_cosines))
            candidates = (
                start + rows,
                self.searched[columns],
                cosines[rows, columns],
                is_exact[rows, columns],
            )
            yield from zip(*(values.tolist() for values in candidates))

    def _evidence(
        self, words: np.ndarray, offset: int, bench_id: int, is_exact: bool
    ) -> tuple[float, bool] | None:
        """Return `(lcs_share, answer_found)` if benchmark passage `bench_id` leaks near word `offset`, else None."""
        rules = self.rules
        item_words = self.passages.hashes[
            self.passages.firsts[bench_id] : self.passages.stops[bench_id]
        ].tolist()
        size = len(item_words)
        start = max(offset - len(item_words), 0)
        region = words[start : offset + rules.passage_words + size].tolist()
        if (
            not is_exact
            and sum(map(set(region).__contains__, item_words))
            < rules.min_lcs_with_answer * size
        ):
            return None
        position_masks: dict[int, int] = {}
        for position, word in enumerate(item_words):
            position_masks[word] = position_masks.get(word, 0) | 1 << position
        windows = (
            region[i : i + 2 * size]
            for i in range(0, max(len(region) - size, 1), max(size // 2, 1))
        )
        answer = self.answers[self.passages.owners[bench_id]]
        answer_window = words[
            start : start + len(region) + rules.passage_words + len(answer)
        ]
        lcs_share = (
            max(lcs_length(position_masks, size, window) for window in windows) / size
        )
        answer_found = answer.tobytes() in answer_window.tobytes()
        if (
            size < rules.min_words
            and self.has_answer[self.passages.owners[bench_id]]
            and not answer_found
        ):
            return None
        is_similar = lcs_share >= (
            rules.min_lcs_with_answer if answer_found else rules.min_lcs
        )
        return (lcs_share, answer_found) if is_similar or is_exact else None

    def search(self, batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            passages, leaks = Passages(batch["text"], self.rules.passage_words), {}
            for passage_id, bench_id, cosine, is_exact in self._candidates(passages):
                row = passages.owners[passage_id]
                start, end = passages.bounds[row : row + 2]
                words = passages.hashes[start:end]
                offset = passages.firsts[passage_id] - start
                if evidence := self._evidence(words, offset, bench_id, is_exact):
                    pair = (
                        batch["doc_id"][row].as_py(),
                        self.item_ids[self.passages.owners[bench_id]],
                    )
                    leaks[pair] = max(
                        leaks.get(pair, ()), (*evidence, min(cosine, 1.0))
                    )
            if leaks:
                columns = zip(*(pair + evidence for pair, evidence in leaks.items()))
                yield pa.record_batch(list(columns), schema=_LEAK_SCHEMA)


def _count_characters(texts: DataFrame) -> int:
    return texts.agg(F.sum(length("text"))).first()[0] or 0


def _deduplicate_leaks(leaks: DataFrame) -> DataFrame:
    """Keep the strongest leak per document and item.

    The result is materialized so that each benchmark block can be released before the next one is built.
    """
    evidence = F.max(struct("lcs_share", "answer_found", "cosine")).alias("evidence")
    pairs = leaks.groupBy("doc_id", "item_id").agg(evidence)
    return materialize(pairs.select("doc_id", "item_id", "evidence.*"), "leaks")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `(doc_id, item_id, lcs_share, answer_found, cosine)` for each benchmark item found in each document.

    `benchmark` has `item_id`, `text` and optionally `answer`. Matching ignores case, punctuation and whitespace. Null
    and empty texts never match. Rows that share an id, including null, count as one document or item, and the strongest
    evidence is kept. Items with identical text are all reported. Other columns are ignored.

    Items with no words, or with one or two words and no answer, are skipped. Their count is logged as a warning.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    answer = (
        (col("answer") if "answer" in benchmark.columns else lit(None))
        .cast("string")
        .alias("answer")
    )
    items = benchmark.select(col("item_id").cast("long"), "text", answer)
    idf = compute_idf(docs, rules.passage_words)
    benchmark_chars = _count_characters(items)
    num_blocks = max(math.ceil(benchmark_chars / rules.block_characters), 1)
    weight = _BACKGROUND_WEIGHT * min(
        benchmark_chars / max(num_blocks * _count_characters(docs), 1), 1
    )
    background = docs.select("text", lit(weight).alias("weight"))
    schema = from_arrow_schema(_LEAK_SCHEMA)

    leak_dfs, num_skipped = [], 0
    for block_id in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        fit_texts = block_items.select("text", lit(1.0).alias("weight"))
        block = _BenchmarkBlock(
            block_items.distinct().toArrow(), fit_texts, background, idf, rules
        )
        num_skipped += block.n_unsearched
        if len(block.searched):
            leak_dfs.append(_deduplicate_leaks(docs.mapInArrow(block.search, schema)))
    if num_skipped:
        log.warning(
            "%d benchmark items were not searched for: they have too few words to be evidence",
            num_skipped,
        )
    if not leak_dfs:
        return docs.sparkSession.createDataFrame([], schema)
    return (
        leak_dfs[0]
        if len(leak_dfs) == 1
        else _deduplicate_leaks(reduce(DataFrame.union, leak_dfs))
    )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a `contaminated` flag, the number of leaked items and the strongest leak for each row of `docs`.

    Ties are broken by the smallest `item_id`.
    """
    strongest_leak = min_by(
        struct(*leaks.columns[1:]), struct(-col("lcs_share"), "item_id")
    ).alias("leak")
    summary = leaks.groupBy(struct("doc_id").alias("key")).agg(
        count("*").alias("n_items"), strongest_leak
    )
    df = lookup_join(
        docs.select(struct(col("doc_id").cast("long").alias("doc_id")).alias("key")),
        summary,
        ["key"],
    )
    contaminated = col("n_items").isNotNull()
    n_items = coalesce("n_items", lit(0))
    return df.select(
        "key.doc_id",
        contaminated.alias("contaminated"),
        n_items.alias("n_items"),
        "leak.*",
    )

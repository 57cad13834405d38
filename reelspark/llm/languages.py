"""Language identification by error-correcting output codes.

Each language is assigned a codeword. Each bit is a binary naive Bayes classifier over hashed byte n-grams that
separates two groups of languages (Dietterich and Bakiri, 1995). The large Hamming distance between codewords tolerates
a few bit errors. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): it selects the codeword with the lowest
logistic loss, weighting each bit by its reliability for that language.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, create_map, lit, pmod, xxhash64

from reelspark.llm.batches import (
    Batches,
    sum_over_tasks,
    text_ranges,
    slice_text_batches,
    to_utf8_list,
)
from reelspark.operators.scale.ranking import top_n

UNDETERMINED = "und"

_NGRAM_SIZES = [2, 3, 4]
_BUCKET_BITS = 14
_NUM_BUCKETS = 1 << _BUCKET_BITS
_TEXTS_PER_BATCH = 64
_BYTES_PER_BATCH = 1 << 16
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)
_SMOOTHING = 0.01
_MAX_EXHAUSTIVE_LANGUAGES = 6
_MAX_LANGUAGES = 512


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the hashed byte n-grams over all lowercased words of each text, returning one row per text."""
    counts = np.zeros((len(texts), _NUM_BUCKETS), np.float32)
    for row, text in zip(counts, to_utf8_list(pc.utf8_lower(texts))):
        padded = b" ".join([b"", *text.translate(_LETTERS_ONLY).split(), b""])
        windows = np.ndarray(len(padded), "<u4", padded + bytes(3), strides=(1,))
        for start in range(0, len(padded), _BYTES_PER_BATCH):
            chunk, remaining = (
                windows[start : start + _BYTES_PER_BATCH].copy(),
                len(padded) - start,
            )
            ngrams = np.concatenate(
                [
                    chunk[: max(remaining - size + 1, 0)] & (256**size - 1)
                    for size in _NGRAM_SIZES
                ]
            )
            row += np.bincount(
                ngrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS),
                minlength=_NUM_BUCKETS,
            )
    return counts


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language.

    Uses an exhaustive code for a few languages, otherwise the best separated of 100 random codes.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(2 * (np.arange(num_languages) % 2)[:, None] - 1, num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(candidates, key=lambda code: np.triu(code @ code.T + num_bits, 1).max())


def _compute_margins(texts: pa.Array, log_odds: np.ndarray) -> np.ndarray:
    """Sum each bit's log odds per text, and divide by the square root of the n-gram count to normalize the noise."""
    margins = np.empty((len(texts), log_odds.shape[1]))
    for rows in text_ranges(texts, max_rows=_TEXTS_PER_BATCH):
        counts = count_ngrams(texts[rows])
        margins[rows] = counts @ log_odds / np.sqrt(1 + counts.sum(1))[:, None]
    return margins


def _fit_platt_slopes(signed_margins: np.ndarray) -> np.ndarray:
    """Grid-search each bit's slope to minimize the logistic loss against Platt's smoothed targets."""
    slopes = np.geomspace(0.01, 10, 31)
    epsilon = 1 / (len(signed_margins) + 2)
    losses = [
        (
            np.logaddexp(0, -slope * signed_margins) + epsilon * slope * signed_margins
        ).sum(0)
        for slope in slopes
    ]
    return slopes[np.argmin(losses, axis=0)]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `code` and `reliability` have shape (languages, bits), and `log_odds` (buckets, bits)."""

    languages: list[str]
    code: np.ndarray
    log_odds: np.ndarray
    reliability: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the softmax of the negated loss-weighted codeword distances, with shape (texts, languages)."""
        distances = sum(
            np.logaddexp(0, -bit * margins) @ (self.reliability * (self.code == bit)).T
            for bit in (1, -1)
        )
        exp_scores = np.exp(distances.min(1, keepdims=True) - distances)
        return exp_scores / exp_scores.sum(1, keepdims=True)

    def predict(self, text: Column | str, min_lead: float = 0.5) -> Column:
        """Return a struct of the predicted `lang`, its probability `score`, and an `ambiguous` flag.

        A prediction is ambiguous if the top two probabilities differ by less than `min_lead`. Ties go to the language
        that sorts first. Text that is null or has no letters is labelled `und` with score 0 and flagged as ambiguous.
        """

        @arrow_udf("lang string, score double, ambiguous boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            has_letter = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probs = np.zeros((len(texts), len(self.languages) + 2))
            if self.languages:
                probs[:, 2:] = (
                    self.probabilities(_compute_margins(texts, self.log_odds))
                    * has_letter[:, None]
                )
            second, best = np.sort(probs, axis=1)[:, -2:].T
            labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
                probs.argmax(1)
            )
            return pa.StructArray.from_arrays(
                [labels, best, best - second < min_lead], ["lang", "score", "ambiguous"]
            )

        return predict_language(text)


def fit_language_model(
    labelled_df: DataFrame, calibration_rows: int = 500
) -> LanguageModel:
    """Fit a classifier for up to 512 languages on `(text, lang)` rows.

    Rows missing either value are skipped, and other columns are ignored. N-grams are counted over all rows, including
    duplicates, and languages are weighted equally. Per-bit slopes and reliabilities are estimated from at most
    `calibration_rows` rows per language. A model fitted on empty input always predicts `und`.
    """
    train_df = labelled_df.select("text", "lang").filter(
        "text != '' AND lang IS NOT NULL"
    )
    class_sizes = dict(
        sorted(train_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    )
    if len(class_sizes) > _MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {_MAX_LANGUAGES} values.")
    languages = list(class_sizes)
    code = build_codewords(len(class_sizes))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code,
            np.zeros((_NUM_BUCKETS, 0), np.float32),
            np.zeros(code.shape),
        )

    def accumulate_counts(totals: np.ndarray, batches: Batches) -> None:
        for batch in slice_text_batches(batches, max_rows=_TEXTS_PER_BATCH):
            lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            unique_ids = np.unique(lang_ids)
            totals[unique_ids] += (unique_ids[:, None] == lang_ids).astype(
                np.float32
            ) @ count_ngrams(batch["text"])

    totals = sum_over_tasks(train_df, (len(languages), _NUM_BUCKETS), accumulate_counts)
    ngram_probs = totals / np.maximum(totals.sum(1, keepdims=True), 1)
    ngram_probs += _SMOOTHING * (ngram_probs.mean(0) + 1 / _NUM_BUCKETS)
    positive_probs, negative_probs = (
        ngram_probs.T @ (mask / mask.sum(0)) for mask in (code > 0, code < 0)
    )
    log_odds = np.log(positive_probs / negative_probs).astype(np.float32)

    @arrow_udf("array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(list(_compute_margins(texts, log_odds)), pa.list_(pa.float64()))

    # Downsample by hash first to avoid scoring most texts, then deduplicate and apply the exact per-language limit.
    moduli = create_map(
        *(
            lit(x)
            for lang, size in class_sizes.items()
            for x in (lang, max(size // calibration_rows // 2, 1))
        )
    )
    sampled_df = train_df.withColumn("draw", xxhash64("text")).filter(
        pmod("draw", moduli[col("lang")]) == 0
    )
    scored_df = sampled_df.select(
        "lang", "draw", score_texts("text").alias("margins")
    ).dropDuplicates(["lang", "draw"])
    sample = (
        top_n(scored_df, ["lang"], ["draw"], calibration_rows)
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    lang_ids = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    signed_margins = (
        pc.list_flatten(sample["margins"]).to_numpy().reshape(-1, code.shape[1])
        * code[lang_ids]
    )
    correct_counts = np.ones(code.shape)
    np.add.at(correct_counts, lang_ids, signed_margins > 0)
    # Any two codewords differ in about half their bits, so weights that sum to two count that evidence once.
    reliability = 2 * correct_counts / correct_counts.sum(1, keepdims=True)
    return LanguageModel(
        languages,
        code,
        log_odds * _fit_platt_slopes(signed_margins).astype(np.float32),
        reliability,
    )

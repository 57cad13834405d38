"""A quality classifier learned from trusted documents and unlabelled text alone.

Unlabelled text is a mixture of good and bad, so the loss on bad text can be written as the loss on all text minus the
good share of it. Training minimizes that unbiased risk and keeps the difference from going negative (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", NeurIPS 2017). The good share, or class prior, is
estimated over the whole corpus by the best-bin rule (Garg et al., "Mixture Proportion Estimation and PU Learning",
2021).

The features describe style rather than topic or language: kinds of characters, word lengths and repetition.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from reelspark.llm.batches import text_ranges, to_utf8_list
from reelspark.llm.words import TokenizedTexts, hash_ngrams
from reelspark.operators.scale.runs import find_run_offsets
from reelspark.sources.scratch import materialize

# Byte classes whose frequencies are used as features: letters, digits, whitespace, punctuation and UTF-8 lead bytes.
_PUNCTUATION_CLASSES = [
    " ",
    "\n",
    "\t\r",
    ".",
    ",",
    "!",
    "?",
    ":;",
    "'\"",
    "-_",
    "|",
    "#$%&*",
    "/\\@",
    "()[]{}<>",
    "+=^~`",
]
_ASCII_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *_PUNCTUATION_CLASSES,
]
_BYTE_CLASSES = [
    *(chars.encode() for chars in _ASCII_CLASSES),
    range(0xC2, 0xE0),
    range(0xE0, 0x100),
    range(9),
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_WORD_LENGTH_THRESHOLDS = [2, 4, 7, 13, 25]
_REPETITION_NGRAM_SIZES = [1, 2, 5]
_NUM_FEATURES = (
    len(_BYTE_CLASSES)
    + len(_WORD_LENGTH_THRESHOLDS)
    + 2 * len(_REPETITION_NGRAM_SIZES)
    + 3
)

# Minimum scale of the ratio and length features: good documents can vary this much even if the trusted set is uniform.
_MIN_FEATURE_SCALE = np.r_[np.full(_NUM_FEATURES - 1, 0.02), 0.75]
_TYPICAL_Z_SCORE = 2
_SCORE_BINS = 1000
_STEPS, _LEARNING_RATE = 300, 0.05


def _compute_style_batch(texts: list[bytes]) -> np.ndarray:
    """Compute `_NUM_FEATURES` features per text: square roots of its byte and word ratios, and its log word count."""
    words = TokenizedTexts(texts)
    num_docs = len(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts],
        float,
    )
    byte_ratios = (
        histograms @ _BYTE_CLASS_MATRIX / np.maximum(histograms.sum(1), 1)[:, None]
    )

    doc_idx = words.owners()
    hashes = words.hashes()
    num_buckets = len(_WORD_LENGTH_THRESHOLDS) + 1
    length_to_bucket = np.searchsorted(
        _WORD_LENGTH_THRESHOLDS, np.arange(_WORD_LENGTH_THRESHOLDS[-1] + 1), "right"
    )
    bucket_keys = doc_idx * num_buckets + length_to_bucket.take(
        words.ends - words.starts, mode="clip"
    )
    feature_counts = [
        *np.bincount(bucket_keys, minlength=num_docs * num_buckets)
        .reshape(num_docs, num_buckets)
        .T
    ]
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    feature_counts.append(
        np.bincount(doc_idx[1:][is_adjacent_repeat], minlength=num_docs)
    )
    for size in _REPETITION_NGRAM_SIZES:
        ngram_doc_idx, starts = words.windows(size)
        offsets = find_run_offsets(
            np.sort(
                ngram_doc_idx.view(np.uint64) << 48
                | hash_ngrams(hashes, size)[starts] >> 16
            )
        )
        repeated_runs = np.flatnonzero(np.diff(offsets) > 1)
        repeat_counts = np.diff(offsets)[repeated_runs] - 1
        max_repeats = np.zeros(num_docs, np.int64)
        np.maximum.at(max_repeats, ngram_doc_idx[offsets[repeated_runs]], repeat_counts)
        feature_counts += [
            np.bincount(ngram_doc_idx[offsets[repeated_runs]], repeat_counts, num_docs),
            max_repeats,
        ]
    word_ratios = np.column_stack(feature_counts) / np.maximum(words.counts, 1)[:, None]
    return np.column_stack(
        [np.sqrt(byte_ratios), np.sqrt(word_ratios), np.log1p(words.counts)]
    )


def extract_style_features(texts: pa.Array) -> np.ndarray:
    feature_batches = (
        _compute_style_batch(to_utf8_list(texts[row_range]))
        for row_range in text_ranges(texts)
    )
    return np.concatenate(
        [np.empty((0, _NUM_FEATURES)), *feature_batches], dtype=np.float32
    )


def _as_matrix(features: pa.Array) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, _NUM_FEATURES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_nnpu_weights(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None
) -> np.ndarray:
    """Fit logistic regression weights (bias first) with Adam to minimize `prior R_p(+) + max(0, R_u(-) - prior R_p(-))`.

    A negative `R_u(-) - prior R_p(-)` indicates overfitting, so the step performs gradient ascent on that term instead.
    If `prior` is None, all unlabelled rows are treated as negatives and both sets are weighted equally.
    """
    weights, moment1, moment2 = np.zeros((3, positives.shape[1]))
    weight_decay = np.r_[0, np.full(len(weights) - 1, 1e-3 + 1 / len(positives))]
    for step in range(1, _STEPS + 1):
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        grad_p_neg = _sigmoid(positive_logits) @ positives / len(positive_logits)
        grad_p_pos = grad_p_neg - positives.mean(0)
        grad_u_neg = _sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled_logits)
        if prior is None:
            gradient = (grad_p_pos + grad_u_neg) / 2
        elif (
            np.logaddexp(0, unlabelled_logits).mean()
            >= prior * np.logaddexp(0, positive_logits).mean()
        ):
            gradient = prior * grad_p_pos + grad_u_neg - prior * grad_p_neg
        else:
            gradient = prior * grad_p_neg - grad_u_neg
        gradient = gradient + weight_decay * weights
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / (_STEPS + 1)) * direction
    return weights


def estimate_best_bin_prior(
    positive_hist: np.ndarray, unlabelled_hist: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled set from the score histograms of both sets.

    At any score threshold, the ratio of the unlabelled to the positive upper-tail fraction is at least the prior. The
    estimate uses the threshold that minimizes the upper confidence bound of this ratio.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(hist[::-1]) / hist.sum() for hist in (positive_hist, unlabelled_hist)
    )
    confidence_margin = sum(
        math.sqrt(math.log(40) / (2 * hist.sum()))
        for hist in (positive_hist, unlabelled_hist)
    )
    best_idx = np.argmin(
        (unlabelled_tail + confidence_margin) / np.maximum(positive_tail, 1e-12)
    )
    return float(
        np.clip(unlabelled_tail[best_idx] / positive_tail[best_idx], 0.01, 0.99)
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier over each feature's deviation above and below its typical range in trusted documents."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float | None

    @staticmethod
    def _inputs(
        features: np.ndarray, center: np.ndarray, spread: np.ndarray
    ) -> np.ndarray:
        z_scores = (features - center) / spread
        # Ratios are noisy for very short texts, so downweight them. The last feature is the log word count.
        word_counts = np.expm1(features[:, -1:])
        z_scores[:, :-1] *= np.sqrt((word_counts + 1) / (word_counts + 16))
        excess = (np.hstack([z_scores, -z_scores]) - _TYPICAL_Z_SCORE).clip(min=0)
        return np.column_stack([np.ones(len(features)), np.arcsinh(excess)])

    @classmethod
    def trained(
        cls, positives: np.ndarray, unlabelled: np.ndarray, prior: float | None
    ) -> "QualityModel":
        center = np.median(positives, 0)
        spread = positives.std(0) + _MIN_FEATURE_SCALE
        inputs = (
            cls._inputs(features, center, spread)
            for features in (positives, unlabelled)
        )
        return cls(center, spread, fit_nnpu_weights(*inputs, prior), prior)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._inputs(features, self.center, self.spread) @ self.weights)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as an empty string."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(extract_style_features(texts)))

        return quality_score(text)


def _estimate_prior(
    features_df: DataFrame, positives: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the class prior by training a ranker on half the positives and scoring the rest and the full corpus."""
    ranker = QualityModel.trained(positives[::2], unlabelled, None)

    def compute_score_bins(features: np.ndarray) -> np.ndarray:
        return (ranker.probabilities(features) * (_SCORE_BINS - 1)).astype(np.int64)

    @arrow_udf("long")
    def score_bin_udf(features: pa.Array) -> pa.Array:
        return pa.array(compute_score_bins(_as_matrix(features)))

    bins, counts = zip(
        *features_df.select(score_bin_udf("features").alias("bin"))
        .groupBy("bin")
        .count()
        .collect()
    )
    held_out_hist = np.bincount(
        compute_score_bins(positives[1::2]), minlength=_SCORE_BINS
    )
    return estimate_best_bin_prior(
        held_out_hist, np.bincount(bins, counts, _SCORE_BINS)
    )


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_size: int = 20_000,
) -> QualityModel:
    """Fit a quality model using all `docs` as unlabelled data and those whose `doc_id` is in `trusted` as positives.

    Weights are fitted on at most `sample_size` rows from each set, sampled by id hash. If `prior` is not given, it is
    estimated from all documents. Scores depend only on `text`. Null, duplicate and unmatched trusted ids are ignored.
    Fewer than two trusted documents are not enough to train on, in which case every text scores 0.99.
    """

    @arrow_udf("array<float>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            extract_style_features(texts).ravel(), _NUM_FEATURES
        ).cast(pa.list_(pa.float32()))

    def sample_features(df: DataFrame) -> np.ndarray:
        sampled = df.orderBy(xxhash64("doc_id"), "features").limit(sample_size)
        return _as_matrix(sampled.select("features").toArrow()["features"])

    features_df = materialize(
        docs.select("doc_id", features_udf("text").alias("features")), "features"
    )
    positives = sample_features(
        features_df.join(trusted.select("doc_id"), "doc_id", "left_semi")
    )
    if len(positives) < 2:
        return QualityModel(
            np.zeros(_NUM_FEATURES),
            np.ones(_NUM_FEATURES),
            np.r_[math.log(99), np.zeros(2 * _NUM_FEATURES)],
            0.99,
        )
    unlabelled = sample_features(features_df)
    return QualityModel.trained(
        positives,
        unlabelled,
        prior or _estimate_prior(features_df, positives, unlabelled),
    )

"""Quality rules: fixed length and repetition thresholds, then a calibrated n-gram classifier.

The classifier is a logistic regression on hashed word and character n-grams. Text metrics and
scores are computed in a single pass over Arrow batches, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.arrays import (
    owners,
    factorize_rows,
    is_duplicate_row,
    to_struct_array,
    segment_sum,
)
from forgepulse.llm.corpus import read_table, unique_column_name
from forgepulse.llm.texts import (
    NON_WHITESPACE,
    STARTS_CODE_POINT,
    Spans,
    Texts,
    byte_class,
    uint64_windows,
    iter_text_chunks,
    map_texts,
)
from forgepulse.llm.training import Calibration, Sample, draw_sample, sigmoid

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = byte_class(b"#*$%&|<>")
_CHARACTER_ORDERS = (2, 4)
_BUCKET_BITS = 18
_BATCH_TEXTS = 32
_MIN_STEPS = 100
_LEARNING_RATE = 1.0

# Features for one n-gram type: the hash bucket of each n-gram, and per-text offsets.
FeatureGroup = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression with one weight per hash bucket.

    Each feature is a bucket's relative frequency among the text's n-grams of the same type.
    """

    weights: np.ndarray
    calibration: Calibration

    def probabilities(self, texts: Texts, words: Spans) -> np.ndarray:
        return self.calibration(
            _compute_margins(self.weights, _extract_ngrams(texts, words))
        )


def fit_ngram_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 32 << 20,
    epochs: int = 3,
) -> NgramModel:
    """Fit a model to ``labels.quality`` on a sample capped at ``max_rows`` texts and ``max_bytes``.

    Probabilities are calibrated on a held-out split of the sample. With no labels, every text
    scores 0.5.
    """
    train_sample, calibration_sample = draw_sample(
        documents, labels, "quality", max_rows, max_bytes
    ).split()
    if not len(train_sample):
        return NgramModel(
            np.zeros(1 << _BUCKET_BITS, np.float32), Calibration(0.0, 0.0)
        )
    weights = _fit_adagrad(train_sample, epochs)
    margins = [
        _compute_margins(weights, _extract_ngrams(texts, texts.words()))
        for texts in iter_text_chunks(calibration_sample.texts)
    ]
    return NgramModel(
        weights, Calibration.fit(np.concatenate(margins), calibration_sample)
    )


def apply_quality_rules(
    documents: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text metrics, ``base_failed``, ``kept`` and the model's ``probability`` to each row.

    Words are split on ASCII whitespace. The metrics are ``n_words``; ``word_chars``, the code points
    in words; ``n_symbols``, the occurrences of ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines
    that duplicate an earlier line; and ``n_repeat_words``, the words in trigrams that occur more
    than once. Texts that are too short or too repetitive are flagged ``base_failed`` and never
    kept. Other texts are kept if their probability meets the threshold.

    Null and empty texts have all-zero metrics and fail. Long texts are not truncated. Rows are
    evaluated independently, so duplicate rows and null ids are preserved, and empty input gives
    empty output. Columns with the same name as an output column are overwritten; all others pass
    through.
    """

    def assess_batch(texts: Texts) -> pa.Array:
        words = texts.words()
        return to_struct_array(
            **_compute_text_measures(texts, words),
            probability=model.probabilities(texts, words),
        )

    return_schema = (
        ", ".join(f"{name} long" for name in MEASURES) + ", probability double"
    )
    temp_col = unique_column_name(documents, "assessment")
    metrics = F.col(temp_col)
    base_failed = (metrics.n_words < thresholds.min_words) | (
        100 * metrics.n_repeat_words > thresholds.max_repeat_percent * metrics.n_words
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics.probability >= thresholds.min_probability),
        "probability": metrics.probability,
    }
    return (
        documents.withColumn(
            temp_col, map_texts(assess_batch, F.col("text"), return_schema)
        )
        .withColumns({name: metrics[name] for name in MEASURES} | result_cols)
        .drop(temp_col)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its quality filter result."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_ngram_model(documents, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(documents, model).drop("text")


def _compute_text_measures(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.lines()
    has_word = (
        np.diff(np.searchsorted(words.starts, lines.starts), append=len(words)) > 0
    )
    is_duplicate_line = has_word & is_duplicate_row(
        owners(lines.offsets), lines.codes()
    )

    text_ids = owners(words.offsets)
    word_codes = words.codes()
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_ids = factorize_rows(
        text_ids[starts],
        word_codes[starts],
        word_codes[starts + 1],
        word_codes[starts + 2],
    )
    in_repeated_trigram = np.zeros(len(words), bool)
    in_repeated_trigram[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return {
        "n_words": words.counts(),
        "word_chars": segment_sum(
            texts.among(NON_WHITESPACE & STARTS_CODE_POINT), texts.offsets
        ),
        "n_symbols": segment_sum(texts.among(_SYMBOLS), texts.offsets),
        "n_dup_lines": segment_sum(is_duplicate_line, lines.offsets),
        "n_repeat_words": segment_sum(in_repeated_trigram, words.offsets),
    }


def _extract_ngrams(texts: Texts, words: Spans) -> list[FeatureGroup]:
    """Hash word unigrams, word bigrams and UTF-8 byte n-grams, zero-padding at each text's end."""
    word_hashes = words.hashes()
    next_hashes = np.roll(word_hashes, -1)
    next_hashes[words.offsets[1:][words.counts() > 0] - 1] = 0
    # Subtracting the hashes maps every repeated-word bigram, such as "buy buy", to the same bucket.
    feature_groups = [
        (_hash_to_buckets(word_hashes), words.offsets),
        (_hash_to_buckets(next_hashes - word_hashes), words.offsets),
    ]

    byte_windows = uint64_windows(texts.data).copy()
    for bytes_left in range(1, max(_CHARACTER_ORDERS)):
        byte_windows[
            texts.offsets[1:][np.diff(texts.offsets) >= bytes_left] - bytes_left
        ] &= _low_bytes_mask(bytes_left)
    for order in _CHARACTER_ORDERS:
        feature_groups.append(
            (_hash_to_buckets(byte_windows & _low_bytes_mask(order)), texts.offsets)
        )
    return feature_groups


def _low_bytes_mask(num_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * num_bytes) - 1)


def _hash_to_buckets(keys: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing: multiply by 2**64 / golden ratio and keep the top bits."""
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BUCKET_BITS)).view(
        np.int64
    )


def _compute_margins(
    weights: np.ndarray, feature_groups: list[FeatureGroup]
) -> np.ndarray:
    return sum(
        segment_sum(weights[buckets], offsets) / np.maximum(np.diff(offsets), 1)
        for buckets, offsets in feature_groups
    )


def _fit_adagrad(sample: Sample, epochs: int) -> np.ndarray:
    """Minimise logistic loss with mini-batch AdaGrad. Calibration later replaces the intercept."""
    weights, squared_grad_sum = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    intercept = 0.0
    batch_size = min(_BATCH_TEXTS, len(sample))
    for step in range(max(_MIN_STEPS, epochs * len(sample) // batch_size)):
        batch = sample.take((step * batch_size + np.arange(batch_size)) % len(sample))
        texts = Texts.of(batch.texts)
        feature_groups = _extract_ngrams(texts, texts.words())
        errors = (
            sigmoid(_compute_margins(weights, feature_groups) + intercept)
            - batch.labels
        )
        gradient = np.zeros_like(weights)
        for buckets, offsets in feature_groups:
            ngram_counts = np.diff(offsets)
            scaled_errors = (errors / np.maximum(ngram_counts, 1)).astype(np.float32)
            np.add.at(gradient, buckets, np.repeat(scaled_errors, ngram_counts))
        squared_grad_sum += gradient**2
        # The epsilon in the denominator limits overfitting to rare n-grams.
        weights -= _LEARNING_RATE * gradient / (np.sqrt(squared_grad_sum) + 0.01)
        intercept -= errors.mean() / np.sqrt(step + 1)
    return weights

"""Quality classifier: a linear-chain conditional random field (CRF) over the lines of a document.

Each line is labelled good or bad. The CRF uses the line's own features and the features and labels
of the adjacent lines. Forward-backward computes the probability that each line is good, and the
document's quality score is the mean of these probabilities, weighted by line length.
"""

from dataclasses import dataclass
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    owners,
    concat_ranges,
    is_duplicate_row,
    segment_sum,
)
from forgepulse.llm.corpus import read_table
from forgepulse.llm.texts import (
    STARTS_CODE_POINT,
    Texts,
    byte_class,
    iter_text_chunks,
    map_texts,
)
from forgepulse.llm.training import draw_sample, in_fold, minimise, build_predictions

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = [
    byte_class(chars.encode())
    for chars in (
        ascii_lowercase,
        ascii_uppercase,
        digits,
        _PROSE_PUNCTUATION,
        "".join(char for char in punctuation if char not in _PROSE_PUNCTUATION),
    )
]
_SENTENCE_ENDS = byte_class(b'.?"')
_MAX_EVIDENCE = 60.0
_REG_PARAM = 0.01


@dataclass(frozen=True)
class LineCRF:
    """CRF model weights. Label 0 is bad and 1 is good.

    ``emission`` has one row per feature and three columns, for the previous, current and next
    line. ``transition`` is indexed by the labels of two consecutive lines.
    """

    emission: np.ndarray
    transition: np.ndarray

    def score(self, text: Column) -> Column:
        """Score each text from 0 to 1 as the expected fraction of its length in good lines.

        Lines are weighted by their length in code points, including the line feed. Null is treated
        as empty text, which counts as one empty line. Long texts are not truncated. The score
        depends only on the text, so duplicate rows, null ids, other columns and empty tables need
        no special handling.
        """

        def score_batch(texts: Texts) -> np.ndarray:
            features, line_lengths, chain_offsets = _extract_line_features(texts)
            good_probs = self.infer(features, chain_offsets).good
            return segment_sum(good_probs * line_lengths, chain_offsets) / segment_sum(
                line_lengths, chain_offsets
            )

        return map_texts(score_batch, text, "double")

    def line_scores(self, text: Column) -> Column:
        """Return an array per text with the probability that each line is good."""

        def compute_marginals(texts: Texts) -> pa.Array:
            features, _, chain_offsets = _extract_line_features(texts)
            return to_list_array(
                self.infer(features, chain_offsets).good, chain_offsets
            )

        return map_texts(compute_marginals, text, "array<double>")

    def evidence(self, features: np.ndarray, chain_offsets: np.ndarray) -> np.ndarray:
        """Compute each line's emission score (good vs. bad) from its own and adjacent features."""
        prev_scores, current_scores, next_scores = np.einsum(
            "lf,fn->nl", features, self.emission
        )
        return (
            _lag(prev_scores, chain_offsets)
            + current_scores
            + _lead(next_scores, chain_offsets)
        )

    def infer(self, features: np.ndarray, chain_offsets: np.ndarray) -> "Marginals":
        return forward_backward(
            self.evidence(features, chain_offsets), self.transition, chain_offsets
        )


@dataclass(frozen=True)
class Marginals:
    """P(good) for each line, plus expected transition counts and log Z summed over all chains."""

    good: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    emission_scores: np.ndarray, transition: np.ndarray, chain_offsets: np.ndarray
) -> Marginals:
    """Run exact inference on a batch of binary-label chains delimited by ``chain_offsets``."""
    clipped_scores = np.clip(emission_scores, -_MAX_EVIDENCE, _MAX_EVIDENCE)
    node_potentials = np.exp(np.minimum([-clipped_scores, clipped_scores], 0))
    edge_potentials = np.exp(transition)
    forward = _compute_forward_messages(node_potentials, edge_potentials, chain_offsets)
    backward = _compute_forward_messages(
        node_potentials[:, ::-1],
        edge_potentials.T,
        chain_offsets[-1] - chain_offsets[::-1],
    )[:, ::-1]

    prev_forward = np.roll(forward, 1, axis=1)
    incoming = edge_potentials.T @ prev_forward
    incoming[:, chain_offsets[:-1]] = 1
    beliefs = incoming * backward
    pair_marginals = (
        prev_forward[:, None]
        * edge_potentials[:, :, None]
        * backward
        / beliefs.sum(axis=0)
    )
    pair_marginals[:, :, chain_offsets[:-1]] = 0
    log_partition = (
        np.log((incoming * node_potentials).sum(axis=0)).sum()
        + np.maximum(emission_scores, 0).sum()
    )
    return Marginals(
        beliefs[1] / beliefs.sum(axis=0), pair_marginals.sum(axis=2), log_partition
    )


def fit_line_crf(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
) -> LineCRF:
    """Fit a CRF to ``labels.quality`` on a sample capped at ``max_rows`` texts and ``max_bytes``.

    Each line inherits its text's label. Texts are concatenated in pairs so that the training data
    includes transitions between good and bad lines. With no labels, every text scores 0.5.
    """
    sample = draw_sample(documents, labels, "quality", max_rows, max_bytes)
    num_features = _extract_line_features(Texts.of(pa.array([""])))[0].shape[1]
    initial_weights = np.zeros(3 * num_features + 4)

    def build_model(weights: np.ndarray) -> LineCRF:
        return LineCRF(
            weights[:-4].reshape(num_features, 3), weights[-4:].reshape(2, 2)
        )

    if not len(sample):
        return build_model(initial_weights)
    chunks = list(map(_extract_line_features, iter_text_chunks(sample.texts)))
    features = np.vstack([chunk_features for chunk_features, _, _ in chunks])
    line_counts = np.concatenate([np.diff(offsets) for _, _, offsets in chunks])
    line_labels = np.repeat(sample.labels, line_counts).astype(np.int64)
    chain_offsets = np.append(counts_to_offsets(line_counts)[:-1:2], len(line_labels))
    transition_ids = np.delete(
        2 * np.roll(line_labels, 1) + line_labels, chain_offsets[:-1]
    )
    observed_transitions = np.bincount(transition_ids, minlength=4)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(weights)
        if np.abs(model.transition).max() > _MAX_EVIDENCE:
            return np.inf, weights
        emission_scores = model.evidence(features, chain_offsets)
        marginals = forward_backward(emission_scores, model.transition, chain_offsets)
        loss = (
            marginals.log_partition
            - emission_scores @ line_labels
            - weights[-4:] @ observed_transitions
        )
        errors = marginals.good - line_labels
        window_errors = np.stack(
            [_lead(errors, chain_offsets), errors, _lag(errors, chain_offsets)]
        )
        gradient = np.append(
            (window_errors @ features).T,
            marginals.transitions.ravel() - observed_transitions,
        )
        return (
            loss + _REG_PARAM * weights @ weights / 2,
            gradient + _REG_PARAM * weights,
        )

    return build_model(minimise(compute_loss_and_gradient, initial_weights, steps=60))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    model = fit_line_crf(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return build_predictions(documents, model.score(F.col("text")), is_held_out)


def _extract_line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix (one row per line), line lengths and per-text line offsets."""
    lines, words = texts.lines(), texts.words()
    byte_offsets = np.append(lines.starts, len(texts.data))
    word_offsets = np.searchsorted(words.starts, byte_offsets)
    line_lengths = segment_sum(texts.among(STARTS_CODE_POINT), byte_offsets)
    word_counts = np.diff(word_offsets)
    word_codes = words.codes()
    is_repeat = is_duplicate_row(owners(word_offsets), word_codes)
    is_consecutive_repeat = is_repeat & (word_codes == np.roll(word_codes, 1))
    is_short = words.ends - words.starts < 4
    word_masks = (is_repeat, is_consecutive_repeat, is_short)
    ratios = chain(
        (
            segment_sum(texts.among(char_class), byte_offsets) / line_lengths
            for char_class in _CHARACTER_CLASSES
        ),
        (
            segment_sum(mask, word_offsets) / np.maximum(word_counts, 1)
            for mask in word_masks
        ),
    )
    log_word_counts = np.log1p(word_counts) / 4
    base_features = (
        np.ones(len(lines), bool),
        log_word_counts,
        word_counts == 0,
        _SENTENCE_ENDS[texts.data[lines.ends - 1]],
        (word_counts > 0) & is_duplicate_row(owners(lines.offsets), lines.codes()),
    )
    # Ratios are more informative on longer lines, so each is also weighted by log word count.
    columns = chain(
        base_features,
        (
            feature
            for ratio in ratios
            for feature in (np.sqrt(ratio), ratio * log_word_counts)
        ),
    )
    features = np.stack([column.astype(np.float32) for column in columns], axis=1)
    return features, line_lengths, lines.offsets


def _compute_forward_messages(
    node_potentials: np.ndarray, edge_potentials: np.ndarray, chain_offsets: np.ndarray
) -> np.ndarray:
    """Compute normalised forward messages as prefix products of the per-line 2x2 matrices.

    The prefix scan doubles its stride on each pass, so a million lines take twenty passes.
    """
    products = edge_potentials[:, :, None] * node_potentials
    products[:, :, chain_offsets[:-1]] = node_potentials[:, chain_offsets[:-1]]
    positions = concat_ranges(
        np.zeros(len(chain_offsets) - 1, np.int64), np.diff(chain_offsets)
    )
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products[0] / products[0].sum(axis=0)


def _lag(values: np.ndarray, chain_offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[chain_offsets[:-1]] = 0
    return shifted


def _lead(values: np.ndarray, chain_offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, -1)
    shifted[chain_offsets[1:] - 1] = 0
    return shifted

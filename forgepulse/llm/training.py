"""Shared training utilities for text classifiers: bounded sampling, optimisation and calibration."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.plans.lineage import materialize, materialize_with_metrics, release

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_CALIBRATION_STRIDE = 5
_MIN_ROWS_FOR_HOLDOUT = 25


@dataclass(frozen=True)
class Sample:
    """Untruncated labelled texts, deterministically shuffled and weighted by inverse sampling rate."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)

    def take(self, indices: np.ndarray) -> "Sample":
        return Sample(
            self.texts.take(indices), self.labels[indices], self.weights[indices]
        )

    def split(self) -> tuple["Sample", "Sample"]:
        """Split 80/20 for training and calibration; use all rows for both if a class is too small."""
        class_indices = [
            np.flatnonzero(self.labels == label) for label in (False, True)
        ]
        if min(map(len, class_indices)) < _MIN_ROWS_FOR_HOLDOUT:
            return self, self
        holdout = np.concatenate(
            [indices[::_CALIBRATION_STRIDE] for indices in class_indices]
        )
        return self.take(np.setdiff1d(np.arange(len(self)), holdout)), self.take(
            holdout
        )


def draw_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> Sample:
    """Draw a stratified sample of up to ``max_rows // 2`` rows per class and ``max_bytes`` in total.

    Documents are sampled by a hash of their id, so the result is independent of partitioning. Null
    ids and labels are ignored. Duplicate ids resolve to the highest label and the last text in code
    point order. Only ids are shuffled, and only the sampled ones are broadcast.
    """
    doc_labels, class_counts = materialize_with_metrics(
        labels.groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int") > 0).alias("label"))
        .filter(F.col("label").isNotNull())
        .join(documents.select("doc_id"), "doc_id", "semi")
        .withColumn("draw", F.xxhash64("doc_id")),
        negatives=F.count_if(~F.col("label")),
        positives=F.count_if("label"),
    )
    negatives, positives = (
        doc_labels.filter(F.col("label") == value).orderBy("draw").limit(max_rows // 2)
        for value in (False, True)
    )
    sampled = materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("draw", "label")
        .agg(F.coalesce(F.max(F.make_valid_utf8("text")), F.lit("")).alias("text"))
    )
    oversized, remaining_bytes = [], max_bytes
    for id_hash, size in sorted(
        sampled.select("draw", F.octet_length("text")).collect()
    ):
        if size > remaining_bytes:
            oversized.append(id_hash)
        else:
            remaining_bytes -= size
    within_budget = (
        sampled.filter(f"draw NOT IN ({str(oversized)[1:-1]})")
        if oversized
        else sampled
    )
    table = within_budget.toArrow().sort_by("draw")
    release(doc_labels, sampled)
    classes = table["label"].to_numpy().astype(np.intp)
    totals = np.array([class_counts["negatives"], class_counts["positives"]])
    weights = totals[classes] / np.bincount(classes, minlength=2)[classes]
    return Sample(table["text"].combine_chunks(), classes == 1, weights)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the decimal ``doc_id`` mod ``num_folds`` is ``fold``; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def build_predictions(
    documents: DataFrame, score: Column, held_out: Column
) -> DataFrame:
    """Return each document's ``score``, predicted label at a 0.5 threshold, and held-out flag."""
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimise(
    objective: Objective, initial_params: np.ndarray, steps: int = 100
) -> np.ndarray:
    """Run L-BFGS with backtracking on a smooth, convex ``objective`` returning (loss, gradient)."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not loss - new_loss > 1e-7 * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


@dataclass(frozen=True)
class Calibration:
    """Platt scaling, which converts a model's margins into probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, sample: Sample) -> "Calibration":
        """Fit to smoothed labels, reweighted to the class distribution of all labelled rows."""
        positives = np.sum(sample.labels)
        negatives = np.sum(~sample.labels)
        targets = np.where(
            sample.labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        weights = sample.weights / sample.weights.sum()
        features = np.stack([margins, np.ones(len(margins))], axis=1)

        def cross_entropy(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ params
            loss = weights @ (np.logaddexp(0, logits) - targets * logits)
            return loss, (weights * (sigmoid(logits) - targets)) @ features

        return cls(*minimise(cross_entropy, np.zeros(2)))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over recent steps and their gradient differences."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction

"""Tests for training data sampling, the optimiser and calibration."""

import numpy as np
import pyarrow as pa
import pytest

from forgepulse.llm.training import Calibration, Sample, draw_sample, minimise, sigmoid
from tests.llm.support import documents, table


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [f"{doc_id:010}" for doc_id in range(100)])
    labels_df = table(
        spark, "labels", [(n, int(n < 20)) for n in range(150)] + [(None, 1), (5, None)]
    )
    sample = draw_sample(docs_df, labels_df, "quality", max_rows=20, max_bytes=10_000)
    assert (
        sorted(zip(sample.labels, sample.weights))
        == [(False, 8)] * 10 + [(True, 2)] * 10
    )
    assert [
        int(text) < 20 for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()
    capped_sample = draw_sample(
        docs_df.repartition(5), labels_df.repartition(3), "quality", 20, max_bytes=75
    )
    assert capped_sample.texts == sample.texts[:7]


def test_optimiser_converges_on_ill_conditioned_problem():
    scales = np.array([1.0, 50.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimise(
        lambda x: (1 + scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(3),
    )
    assert solution == pytest.approx(optimum, abs=1e-2)


def test_calibration_recovers_the_true_sigmoid_from_a_rebalanced_sample():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=60_000)
    labels = rng.random(len(margins)) < sigmoid(2 * margins - 3)
    mask = labels | (rng.random(len(margins)) < 0.2)
    sample = Sample(
        pa.nulls(mask.sum()), labels[mask], np.where(labels[mask], 1.0, 5.0)
    )
    calibration = Calibration.fit(margins[mask], sample)
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -3), abs=0.1)

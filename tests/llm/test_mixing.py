"""Tests for source mixing: per-source targets, unbiased rounding and the resampled corpus."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.llm.mixing import (
    STANDARD_MIXTURE,
    Mixture,
    mix_sources,
    pivot,
    plan_mix,
    source_mix,
)
from tests.llm.support import table, with_conflicting_columns, write_corpus
from tests.support import to_multiset, rows


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    sources = ["hot"] * 600 + ["b"] * 200 + [None] * 200
    return table(
        spark,
        "documents",
        [(n, "w " * rng.randrange(40), name) for n, name in enumerate(sources)],
    )


def test_targets_redistribute_excess_until_all_sources_are_within_cap():
    sizes = {None: 860, "b": 110, "a": 10, "c": 1020}
    assert STANDARD_MIXTURE.targets(sizes) == pytest.approx(
        {"a": 30, "b": 330, "c": 1640 / 6, None: 1640 * 5 / 6}
    )
    assert Mixture({"a": 1}, budget=0.5).targets({"a": 30, "b": 10}) == {
        "a": 20,
        "b": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1}).targets({"a": 1})


def test_rounding_is_unbiased_and_preserves_weighted_sum():
    probs = np.array([0.1, 0.5, 0.9, 0.3, 0.0])
    sizes = np.array([7.0, 1.0, 3.0, 20.0, 2.0])
    outcomes = []
    for draws in np.random.default_rng(0).integers(-(2**62), 2**62, (4000, len(sizes))):
        rounded, residual_idx = pivot(probs, sizes, draws)
        assert set(np.delete(rounded, residual_idx)) <= {0, 1}
        assert rounded @ sizes == pytest.approx(probs @ sizes)
        outcomes.append(rounded)
    assert np.mean(outcomes, axis=0) == pytest.approx(probs, abs=0.025)


def test_residual_document_is_among_the_smallest():
    rng = np.random.default_rng(1)
    sizes = rng.lognormal(5, 1, 2000)
    _, residual_idx = pivot(np.full(2000, 0.4), sizes, rng.integers(2**62, size=2000))
    assert sizes[residual_idx] < np.quantile(sizes, 0.05)


@pytest.mark.parametrize("fan_in", [8, 4096])
def test_each_source_is_within_half_a_document_of_its_target(corpus, fan_in):
    plan_df = plan_mix(corpus, Mixture({"hot": 1, "b": 4, None: 2}, fan_in=fan_in))
    assert plan_df.count() == 1000
    assert plan_df.filter("abs(copies - target / source_size) >= 1").isEmpty()
    totals_df = plan_df.groupBy("source", "target").agg(
        F.expr("sum(copies * size)"), F.max("size")
    )
    for _, target, sampled_words, max_doc_size in rows(totals_df):
        assert abs(sampled_words - target) <= max_doc_size / 2 + 0.1


def test_plan_depends_on_seed_but_not_partitioning(corpus):
    def get_copy_counts(df, seed):
        return to_multiset(
            plan_mix(df, Mixture({"hot": 1, "b": 1}, seed=seed)), "key.doc_id", "copies"
        )

    assert (
        get_copy_counts(corpus, 1)
        == get_copy_counts(corpus.repartition(7), 1)
        != get_copy_counts(corpus, 2)
    )


def test_upsampling_preserves_nulls_and_conflicting_columns(spark):
    doc_rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, None, "x"),
        (3, "", "blank"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", doc_rows), "key", "Copies", "size"
    )
    mixed_df = mix_sources(docs_df, Mixture({"x": 8, None: 2, "blank": 1}, budget=2))
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df) == Counter(
        (*row, "mine", "mine", "mine") for row in doc_rows[:4] * 2
    )


def test_report_has_one_row_per_input_row(spark, tmp_path):
    assert rows(source_mix(spark, write_corpus(tmp_path))) == []
    doc_rows = [(1, "w " * 300_000, "a"), (2, "x", "b"), (2, "x", "b"), (3, None, None)]
    report_df = source_mix(spark, write_corpus(tmp_path, documents=doc_rows))
    assert sorted(
        rows(report_df, "doc_id", "size", "source_size", "target", "taken")
    ) == [
        (1, 300_000, 300_000, 299_996.0, 300_000),
        (2, 1, 2, 6.0, 3),
        (2, 1, 2, 6.0, 3),
        (3, 0, 0, 0.0, 0),
    ]


def test_large_groups_of_duplicate_rows_are_partially_sampled(spark, tmp_path):
    doc_rows = [(1, "x y", "a")] * 3500 + [(2, "x y", "b")] * 3500
    report_df = source_mix(spark, write_corpus(tmp_path, documents=doc_rows))
    row_counts = to_multiset(report_df, "doc_id", "taken")
    assert row_counts == {(1, 2): 2000, (1, 4): 1500, (2, 2): 2000, (2, 0): 1500}
    docs_df = with_conflicting_columns(
        table(spark, "documents", doc_rows), "first", "extra"
    )
    assert to_multiset(mix_sources(docs_df, STANDARD_MIXTURE)) == {
        (1, "x y", "a", "mine", "mine"): 5000,
        (2, "x y", "b", "mine", "mine"): 2000,
    }


def test_rejects_too_many_sources(corpus, monkeypatch):
    monkeypatch.setattr("forgepulse.llm.mixing.MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        plan_mix(corpus, STANDARD_MIXTURE)

"""Tests for quality metrics against brute force, and for classifier accuracy on held-out data."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from forgepulse.llm.corpus import read_table
from forgepulse.llm.quality_rules import (
    MEASURES,
    QualityThresholds,
    apply_quality_rules,
    fit_ngram_model,
    quality_verdicts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, get_executed_plan, rows


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    docs_df = documents(spark, [(prose if n % 3 else junk)(rng) for n in range(240)])
    return fit_ngram_model(
        docs_df, table(spark, "labels", [(n, min(n % 3, 1)) for n in range(240)])
    )


def test_metrics_match_brute_force(spark, model):
    rng = Random(2)
    fragments = ["a", "b", "A", "é<", "#", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a b c", "a b c", "a a a a", prose(rng, 20_000)]
    result_df = apply_quality_rules(documents(spark, texts), model)
    assert sorted(rows(result_df, "doc_id", *MEASURES)) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_fixed_thresholds_at_boundary_values(spark, model):
    vocab = [f"w{i}" for i in range(100)]
    word_lists = [
        vocab[:49],
        vocab[:50],
        vocab[:75] + vocab[:25],
        vocab[:74] + vocab[:26],
    ]
    lenient_thresholds = QualityThresholds(min_probability=0)
    result_df = apply_quality_rules(
        documents(spark, list(map(" ".join, word_lists))), model, lenient_thresholds
    )
    assert rows(result_df, "base_failed", "kept") == [
        (x, not x) for x in (True, False, False, True)
    ]


def test_classifier_rejects_low_quality_text_that_passes_fixed_thresholds(spark, model):
    rng = Random(3)
    docs_df = documents(
        spark, [(prose if doc_id % 2 else junk)(rng) for doc_id in range(100)]
    )
    result_df = apply_quality_rules(docs_df, model).withColumn(
        "good", F.col("doc_id") % 2 == 1
    )
    assert to_multiset(result_df, "base_failed", "good", "kept") == {
        (0, 1, 1): 50,
        (0, 0, 0): 50,
    }


def test_score_is_independent_of_adjacent_rows(spark, model):
    text = "Bala me"
    docs_df = documents(spark, [text, "$$$ |", text, None, text, "A", text]).coalesce(1)
    result_df = apply_quality_rules(docs_df, model).filter(F.col("text") == text)
    assert len(to_multiset(result_df, "probability")) == 1


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark, model):
    docs_df = table(spark, "documents", [(1, "a b"), (1, "a b"), (None, None)])
    result_df = apply_quality_rules(
        with_conflicting_columns(docs_df, "assessment", "kept", "n_words"), model
    )
    assert to_multiset(result_df, "doc_id", "assessment", "kept", "n_words") == {
        (1, "mine", False, 2): 2,
        (None, "mine", False, 0): 1,
    }


def test_empty_tables(spark, tmp_path):
    assert rows(quality_verdicts(spark, write_corpus(tmp_path))) == []
    unlabelled_df = quality_verdicts(
        spark, write_corpus(tmp_path, documents=[(1, prose(Random(4)))])
    )
    assert rows(unlabelled_df, "kept", "probability") == [(True, 0.5)]


def test_held_out_probabilities_are_accurate_and_calibrated(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_ngram_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    result_df = apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), fitted_model
    )
    error = F.col("probability") - F.col("quality")
    [(brier_score, bias)] = rows(result_df.agg(F.avg(error**2), F.avg(error)))
    assert brier_score < 0.01 and abs(bias) < 0.01

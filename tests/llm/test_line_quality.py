"""Tests for the line-quality CRF: inference against brute force, and held-out accuracy."""

import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from forgepulse.llm.corpus import read_table
from forgepulse.llm.line_quality import fit_line_crf, forward_backward, quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, rows


def make_labelled_documents(count: int) -> tuple[list[tuple], list[tuple]]:
    rng = Random(1)
    texts = [
        (prose if doc_id % 3 else junk)(rng, rng.randint(1, 8))
        for doc_id in range(count)
    ]
    return list(enumerate(texts)), [
        (doc_id, min(doc_id % 3, 1)) for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def field(spark):
    doc_rows, labels = make_labelled_documents(200)
    train_dfs = table(spark, "documents", doc_rows), table(spark, "labels", labels)
    return fit_line_crf(
        *(with_conflicting_columns(df, "label", "draw") for df in train_dfs)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    chain_offsets = np.array([0, 1, 10, 12, 17])
    emissions = 4 * rng.normal(size=17)
    transition = 2 * rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for start, end in pairwise(chain_offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        weights = np.exp(
            paths @ emissions[start:end]
            + transition[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
        log_partition += np.log(weights.sum())
    posterior = forward_backward(emissions, transition, chain_offsets)
    assert posterior.good == pytest.approx(marginals)
    assert posterior.transitions == pytest.approx(transition_counts)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_long_chain_with_extreme_emissions_is_numerically_stable():
    emissions = np.tile([900.0, -900.0], 100_000)
    posterior = forward_backward(
        emissions, np.array([[5.0, -5], [-5, 5]]), np.array([0, 200_000])
    )
    assert np.allclose(posterior.good, emissions > 0)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, field):
    rng = Random(2)
    text = "\n".join([prose(rng, 5), junk(rng, 3), prose(rng, 4)])
    df = documents(spark, [text])
    [(score, line_scores)] = rows(
        df.select(field.score(df.text), field.line_scores(df.text))
    )
    assert np.round(line_scores).tolist() == [1] * 5 + [0] * 3 + [1] * 4
    lengths = [len(line) + 1 for line in text.split("\n")]
    assert score == pytest.approx(np.average(line_scores, weights=lengths))


def test_ambiguous_line_score_depends_on_adjacent_lines(spark, field):
    rng = Random(3)
    texts = [
        f"{make_text(rng, 2)}\nbala me\n{make_text(rng, 2)}"
        for make_text in (prose, junk)
    ]
    df = documents(spark, texts)
    prose_row, junk_row = rows(df.select(field.line_scores(df.text)[2]))
    assert junk_row[0] < 0.5 < prose_row[0]


def test_edge_case_and_duplicate_texts_are_scored_independently(spark, field):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n" * 200_000,
        junk(Random(4)),
        *reversed(EDGE_CASE_TEXTS),
    ]
    df = documents(spark, texts).coalesce(1)
    scores = [score for (score,) in rows(df.select(field.score(df.text)))]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[::-1][: len(EDGE_CASE_TEXTS)]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    doc_rows, labels = make_labelled_documents(60)
    held_out_ids = {n for n, _ in doc_rows if zlib.crc32(str(n).encode()) % 3 == 1}
    flipped_labels = [(n, label ^ (n in held_out_ids)) for n, label in labels]
    corpus_dirs = (
        write_corpus(
            tmp_path_factory.mktemp("lines"),
            documents=[*doc_rows, (None, "")],
            labels=label_rows,
        )
        for label_rows in (labels, flipped_labels)
    )
    original_scores, flipped_scores = (
        to_multiset(quality_scores(spark, path)) for path in corpus_dirs
    )
    assert original_scores == flipped_scores
    assert {row[0] for row in original_scores if row[1]} == held_out_ids


def test_empty_tables(spark, tmp_path):
    assert rows(quality_scores(spark, write_corpus(tmp_path))) == []
    unlabelled_df = quality_scores(
        spark, write_corpus(tmp_path, documents=[(1, "a\nb")])
    )
    assert rows(unlabelled_df, "score", "predicted") == [(0.5, 1)]


def test_held_out_accuracy_per_class(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    held_out_df = (
        quality_scores(spark, large_dir).filter("held_out").join(labels_df, "doc_id")
    )
    confusion = to_multiset(held_out_df, "quality", "predicted")
    assert (
        confusion[0, 1] <= 0.02 * confusion[0, 0]
        and confusion[1, 0] <= 0.02 * confusion[1, 1]
    )

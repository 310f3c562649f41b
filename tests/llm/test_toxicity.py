"""Tests that the string kernel matches its definition and the model detects unseen insult spellings.

The toxic sentences in these tests are synthetic.
"""

import math
import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.llm.corpus import read_table
from forgepulse.llm.string_kernel import KernelMachine, Landmarks
from forgepulse.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import to_multiset, rows

INSULTS = ["dimwit", "numbskull", "fool", "blockhead"]


def subsequence_kernel(first: str, second: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), 3):
            weights["".join(padded[i] for i in indices)] += 0.6 ** (
                indices[-1] - indices[0]
            )
        return weights

    a = compute_subsequence_weights(first)
    b = compute_subsequence_weights(second)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def make_toxic_text(rng: Random, insult: str, num_lines: int = 1) -> str:
    parts = prose(rng, num_lines).split(" ")
    parts.insert(rng.randrange(1, len(parts)), insult)
    return " ".join(parts)


def make_labelled_sentences(count: int) -> tuple[list[tuple], list[tuple]]:
    rng = Random(1)
    texts = [
        prose(rng, 1) if n % 4 else make_toxic_text(rng, rng.choice(INSULTS))
        for n in range(count)
    ]
    return list(enumerate(texts)), [(n, None, int(n % 4 == 0)) for n in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_sentences(600)
    training_dfs = table(spark, "documents", texts), table(spark, "labels", labels)
    return fit_toxicity(*training_dfs, landmarks=128)


def scores(spark, model, texts: list) -> list[float]:
    docs_df = documents(spark, texts)
    return [score for (score,) in rows(docs_df.select(model.score(docs_df)))]


def test_kernel_matches_definition_and_is_exact_on_landmarks():
    landmark_words = ["fool", "banana", "a", "größe", "abcdefghijklmnop"]
    other_words = ["foool", "nana", "😀z"]
    landmarks = Landmarks.of(landmark_words)
    expected = np.array(
        [
            [subsequence_kernel(a, b) for b in landmark_words]
            for a in landmark_words + other_words
        ]
    )
    assert landmarks.similarities(landmark_words + other_words) == pytest.approx(
        expected, abs=1e-3
    )
    approximated = (
        landmarks.embed(landmark_words + other_words)
        @ landmarks.embed(landmark_words).T
    )
    assert approximated == pytest.approx(expected, abs=1e-3)


def test_fit_achieves_unit_margin_on_separable_data():
    train_words = ["fool", "dimwit", "food", "dim", "wit"]
    signs = np.array([1, 1, -1, -1, -1])
    landmarks = Landmarks.of(train_words)
    classifier = KernelMachine.fit(
        landmarks, landmarks.embed(train_words), signs, np.full(5, 1000.0)
    )
    assert min(signs * classifier.margins(train_words)) == pytest.approx(1, abs=0.01)


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    rng = Random(2)
    obfuscated = [
        "DIMWIT",
        "d i m w i t",
        "f.o.o.l",
        "numb*skull",
        "dimmwit",
        "blockxhead",
        "foool",
    ]
    assert (
        min(
            scores(spark, model, [make_toxic_text(rng, form, 3) for form in obfuscated])
        )
        >= 0.5
    )
    assert (
        max(scores(spark, model, [prose(rng) for _ in range(100)] + EDGE_CASE_TEXTS))
        < 0.5
    )


def test_insult_at_end_of_long_text_or_word_raises_score(spark, model):
    texts = [
        prose(Random(3), 20) * 1000 + " dimwit",
        "x" * 40_000 + "numbskull",
        "dimwit",
    ]
    long_text_score, long_word_score, insult_score = scores(spark, model, texts)
    assert long_text_score == insult_score >= 0.5
    assert long_word_score > scores(spark, model, ["x" * 40_000])[0]


def test_learns_from_small_templated_training_set(spark):
    templates = ["You are a {}.", "What a {} that is!", "Only a {} would say so."]
    nouns = [*INSULTS, "friend", "genius", "cook", "poet", "blacksmith", "number"]
    texts = [template.format(noun) for noun in nouns for template in templates]
    labels_df = table(
        spark, "labels", [(n, None, int(n < 12)) for n in range(len(texts))]
    )
    small_model = fit_toxicity(documents(spark, texts), labels_df)
    eval_texts = [
        "Go away, dimmwit.",
        "Such a f o o l",
        "block-head",
        "You are a dear.",
        "Say that!",
    ]
    assert [score >= 0.5 for score in scores(spark, small_model, eval_texts)] == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_generalises_from_insult_stem_to_unseen_suffixes(spark):
    rng = Random(4)
    forms = [f"ravito{suffix}" for suffix in dict.fromkeys(words(rng, 90))]
    texts = [make_toxic_text(rng, form, 6) for form in forms[:40]] + [
        prose(rng) for _ in range(300)
    ]
    labels_df = table(
        spark, "labels", [(n, None, int(n < 40)) for n in range(len(texts))]
    )
    stem_model = fit_toxicity(documents(spark, texts), labels_df, landmarks=128)
    unseen_scores = scores(
        spark, stem_model, [make_toxic_text(rng, form, 6) for form in forms[40:]]
    )
    assert np.mean(np.array(unseen_scores) >= 0.5) >= 0.9
    assert max(scores(spark, stem_model, [prose(rng) for _ in range(50)])) < 0.5


def test_common_word_resembling_an_insult_is_not_flagged(spark):
    rng = Random(5)
    terms = ["as", "as", "as", "ass"] * 150
    docs_df = documents(spark, [make_toxic_text(rng, term, 6) for term in terms])
    labels_df = table(
        spark, "labels", [(n, None, int(term == "ass")) for n, term in enumerate(terms)]
    )
    common_score, insult_score = scores(
        spark, fit_toxicity(docs_df, labels_df, landmarks=128), ["as", "ass"]
    )
    assert common_score < 0.1 and insult_score > 0.9


def test_distinct_insults_raise_score_but_repeats_do_not(spark, model):
    texts = ["foool", "foool foool", "dimwt", "foool dimwt"]
    first_score, repeated_score, second_score, combined_score = scores(
        spark, model, texts
    )
    assert first_score == repeated_score and combined_score > max(
        first_score, second_score
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    input_rows = [(1, "Bala me."), (1, "Bala me."), (None, None), (2, "Bala fool.")]
    docs_df = with_conflicting_columns(
        table(spark, "documents", input_rows), "score", "label"
    )
    assert to_multiset(drop_toxic(docs_df, model)) == Counter(rows(docs_df)[:3])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    texts, labels = make_labelled_sentences(100)
    held_out = {n for n, _ in texts if zlib.crc32(str(n).encode()) % 5 == 0}
    flipped_labels = [(n, None, toxic ^ (n in held_out)) for n, _, toxic in labels]
    data_dirs = (
        write_corpus(
            tmp_path_factory.mktemp("toxic"), documents=texts, labels=label_rows
        )
        for label_rows in (labels, flipped_labels)
    )
    original_scores, flipped_scores = (
        sorted(rows(toxicity_scores(spark, data_dir))) for data_dir in data_dirs
    )
    assert original_scores == flipped_scores
    assert {row[0] for row in original_scores if row[1]} == held_out


@pytest.mark.parametrize(
    "labels", [[], [(1, None, None)], [(1, None, 0)], [(2, None, 0)]]
)
def test_flags_nothing_without_toxic_training_examples(spark, tmp_path, labels):
    data_dir = write_corpus(tmp_path, documents=[(1, "fool"), (2, None)], labels=labels)
    assert rows(toxicity_scores(spark, data_dir), "predicted") == [(0,), (0,)]


def test_empty_corpus_returns_no_scores(spark, tmp_path):
    assert (
        rows(toxicity_scores(spark, write_corpus(tmp_path, labels=[(1, 1, 1)]))) == []
    )


def test_held_out_precision_and_recall(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, large_dir)
        .filter(F.col("held_out"))
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(held_out_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )

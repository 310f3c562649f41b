"""Tests for compact windows and passage deduplication: full exact-match recall, no false positives."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from forgepulse.llm import substrings
from forgepulse.llm.compact_windows import (
    are_passages_similar,
    compact_windows,
    find_first_similar,
    passage_starts,
    compute_signature_intervals,
)
from forgepulse.llm.substrings import (
    PassageSearch,
    remove_duplicate_passages,
    find_duplicate_passages,
    repeated_passages,
)
from forgepulse.plans.lineage import materialize
from forgepulse.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import to_multiset, rows

OFFSETS = np.array([0, 6, 150, 400])


def tree_nodes(values: list[int], left: int, right: int, min_width: int) -> list[tuple]:
    if right - left + 1 < min_width:
        return []
    centre = values.index(min(values[left : right + 1]), left)
    left_nodes = tree_nodes(values, left, centre - 1, min_width)
    return [
        *left_nodes,
        (left, centre, right),
        *tree_nodes(values, centre + 1, right, min_width),
    ]


def brute_force_repeated_words(
    texts: list[list[str]], size: int, threshold: float | None
) -> set[tuple]:
    """Return word positions in windows matching an earlier text exactly or by bigram Jaccard."""
    duplicates = set()
    windows_by_bigram = defaultdict(set)
    for doc_id, text in enumerate(texts):
        windows = [
            tuple(text[start : start + size]) for start in range(len(text) - size + 1)
        ]
        for start, window in enumerate(windows):
            bigrams = set(pairwise(window))
            for candidate in set().union(
                *(windows_by_bigram[bigram] for bigram in bigrams)
            ):
                jaccard = len(bigrams & set(pairwise(candidate))) / len(
                    bigrams | set(pairwise(candidate))
                )
                if candidate == window or threshold and jaccard >= threshold:
                    duplicates.update(
                        (doc_id, pos) for pos in range(start, start + size)
                    )
        for window in windows:
            for bigram in pairwise(window):
                windows_by_bigram[bigram].add(window)
    return duplicates


def detect_repeated_words(
    spark, texts: list[list[str]], search: PassageSearch
) -> set[tuple]:
    duplicates_df = find_duplicate_passages(
        documents(spark, list(map(" ".join, texts))), search
    )
    return {
        (doc_id, pos)
        for doc_id, _, start, end, _ in rows(duplicates_df)
        for pos in range(start, end)
    }


def brute_force_near_duplicate_words(texts: list[list[str]]) -> set[tuple]:
    """Return the word positions the default search should remove, comparing all passage pairs."""
    duplicates, seen = set(), set()
    for doc_id, text in enumerate(texts):
        shingles = [" ".join(text[start : start + 5]) for start in range(len(text) - 4)]
        passages = [
            frozenset(shingles[start : start + 46]) for start in range(len(text) - 49)
        ]
        for start, passage in enumerate(passages):
            endpoints = {shingles[start], shingles[start + 45]}
            if any(
                endpoints <= prev and len(passage & prev) / len(passage | prev) >= 0.8
                for prev in seen
            ):
                duplicates.update((doc_id, pos) for pos in range(start, start + 50))
        seen.update(passages)
    return duplicates


def changed(text: list[str], *positions: int) -> list[str]:
    return [
        f"{word}-edit" if pos in positions else word for pos, word in enumerate(text)
    ]


def max_output_rows(plan) -> int:
    """Return the maximum output row count of any operator in an executed plan."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_counts = [max_output_rows(children.apply(i)) for i in range(children.size())]
    return max([metric.get().value() if metric.isDefined() else 0, *child_counts])


@pytest.mark.parametrize("alphabet", [3, 1000])
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(alphabet):
    values = np.random.default_rng(1).integers(alphabet, size=400, dtype=np.uint32)
    expected = [
        x
        for a, b in pairwise(OFFSETS)
        for x in tree_nodes(values.tolist(), a, b - 1, 6)
    ]
    assert list(zip(*compact_windows(values, OFFSETS, 6))) == expected


def test_intervals_cover_each_passage_once_and_equal_sets_share_a_signature():
    tokens = np.random.default_rng(2).integers(1, 12, size=400, dtype=np.uint32)
    signatures, covered = defaultdict(set), []
    for signature, first, last, _ in zip(
        *compute_signature_intervals(tokens, OFFSETS, 6, [0, 1])
    ):
        for start in range(first, last + 1):
            covered.append(start)
            signatures[frozenset(tokens[start : start + 6])].add(signature)
    assert covered == [start for a, b in pairwise(OFFSETS) for start in range(a, b - 5)]
    assert all(len(signature_set) == 1 for signature_set in signatures.values())


def test_verification_uses_exact_jaccard_similarity():
    left, right = np.random.default_rng(3).integers(7, size=(2, 600), dtype=np.uint32)
    expected = []
    for start in range(593):
        a = set(left[start : start + 8])
        b = set(right[start : start + 8])
        expected.append(
            len(a & b) / len(a | b) >= 0.6 and {left[start], left[start + 7]} <= b
        )
    assert (
        are_passages_similar(left, right, np.arange(593), 8, 0.6).tolist() == expected
    )


def test_finds_all_exact_duplicates_and_nothing_below_threshold(spark):
    rng = Random(4)
    phrases = [words(rng, rng.randint(3, 25)) for _ in range(25)] + [
        ["la"] * 15,
        ["a", "b"] * 9,
    ]
    texts = []
    for _ in range(120):
        parts = [
            rng.choice(phrases)[rng.randrange(3) :] for _ in range(rng.randint(1, 4))
        ]
        text = [word for part in parts for word in part + words(rng, rng.randrange(2))]
        texts.append([word if rng.random() > 0.02 else "edit" for word in text])
    actual = detect_repeated_words(
        spark, texts, PassageSearch(12, shingle_words=2, similarity=0.65)
    )
    exact = brute_force_repeated_words(texts, 12, None)
    similar = brute_force_repeated_words(texts, 12, 0.65)
    assert exact < actual <= similar


def test_detects_edited_passages_in_full_and_ignores_short_ones(spark):
    rng = Random(5)
    sources = [words(rng, 400) for _ in range(30)]
    edited = [
        [*text[100:170], "edit", *text[171:240], "more", *text[240:310]]
        for text in sources
    ]
    padded = [
        ["start", *part, "end"] for part in (sources[0][:50], sources[1][:49], *edited)
    ]
    duplicates = detect_repeated_words(spark, sources + padded, PassageSearch())
    assert {pos for doc_id, pos in duplicates if doc_id == 30} == set(range(1, 51))
    assert {doc_id for doc_id, _ in duplicates} == {30, *range(32, 62)}
    assert sum((doc_id, 71) in duplicates for doc_id in range(32, 62)) >= 29


@pytest.mark.parametrize("alphabet", [2, 12, 1000])
def test_find_first_similar_matches_brute_force(alphabet):
    tokens = np.random.default_rng(9).integers(alphabet, size=400, dtype=np.uint32)
    offsets = np.arange(0, 401, 20)
    starts, expected = passage_starts(offsets, 8), []
    for pos in starts:
        a, endpoints = set(tokens[pos : pos + 8]), {tokens[pos], tokens[pos + 7]}
        candidates = {
            x: set(tokens[x : x + 8])
            for x in starts
            if pos // 200 * 200 <= x < pos // 40 * 40
        }
        matches = [
            x
            for x, b in candidates.items()
            if len(a & b) / len(a | b) >= 0.7 and endpoints <= b
        ]
        expected.append(min(matches, default=-1))
    search_ranges = (offsets[:-1] // 200 * 200, offsets[:-1] // 40 * 40)
    assert (
        find_first_similar(tokens, offsets, search_ranges, starts, 8, 0.7).tolist()
        == expected
    )


@pytest.mark.parametrize("block_holders", [8192, 7])
def test_finds_near_duplicates_of_later_bucket_members(
    spark, monkeypatch, block_holders
):
    monkeypatch.setattr(substrings, "_BLOCK_HOLDERS", block_holders, raising=False)
    rng = Random(10)
    template = words(rng, 50)
    edit_positions = range(5, 45, 5)
    texts = [
        changed(template, *rng.sample(edit_positions, rng.randint(1, 4)))
        for _ in range(80)
    ]
    # Use enough bands that every pair at the threshold shares a signature.
    assert detect_repeated_words(
        spark, texts, PassageSearch(bands=12)
    ) == brute_force_near_duplicate_words(texts)


def test_finds_edited_copies_of_repeated_lines(spark):
    rng, texts = Random(11), []
    for _ in range(30):
        repetitive_text = (words(rng, rng.randint(21, 26)) * 5)[:90]
        texts += [repetitive_text, changed(repetitive_text, 45)]
    assert detect_repeated_words(
        spark, texts, PassageSearch()
    ) == brute_force_near_duplicate_words(texts)


def test_repetitive_document_does_not_mask_other_duplicates(spark):
    rng, texts, repetitive = Random(12), [], []
    for _ in range(30):
        passage = words(rng, 50)
        texts += [passage, changed(passage, 42)]
        repetitive.append(passage[:36] * 4)
    combined_duplicates = detect_repeated_words(
        spark, texts + repetitive, PassageSearch()
    )
    assert (
        combined_duplicates
        >= detect_repeated_words(spark, texts, PassageSearch())
        > set()
    )


def test_recall_is_high_for_single_passages_at_threshold(spark):
    rng = Random(13)
    sources = [words(rng, 50) for _ in range(3000)]
    texts = sources + [changed(text, rng.randrange(5, 45)) for text in sources]
    duplicate_ids = {
        doc_id for doc_id, _ in detect_repeated_words(spark, texts, PassageSearch())
    }
    assert min(duplicate_ids) >= 3000 and len(duplicate_ids) >= 0.995 * 3000


def test_finds_duplicates_across_page_boundaries_in_long_texts(spark):
    rng = Random(6)
    long_text = words(rng, 200_000)
    texts = [
        long_text,
        words(rng, 4070) + long_text[8150:30_000],
        long_text[-60:] + ["end"] * 9,
    ]
    expected = {(1, pos) for pos in range(4070, len(texts[1]))} | {
        (2, pos) for pos in range(60)
    }
    assert detect_repeated_words(spark, texts, PassageSearch()) == expected


def test_passage_shared_by_all_documents_yields_linear_match_count(spark):
    rng = Random(7)
    passage = words(rng, 60)
    texts = [" ".join([f"before{n}", *passage, f"after{n}"]) for n in range(3000)]
    duplicates = to_multiset(
        find_duplicate_passages(documents(spark, texts)), "start", "end", "source_id"
    )
    assert set(duplicates) == {(1, 61, 0)} and 2999 <= duplicates.total() <= 3 * 2999


def test_no_operator_emits_a_row_per_duplicate_passage_or_unique_interval(
    spark, monkeypatch
):
    def materialize_spy(df):
        df.collect()
        row_counts.append(max_output_rows(df._jdf.queryExecution().executedPlan()))
        return materialize(df)

    monkeypatch.setattr(substrings, "materialize", materialize_spy)
    rng, row_counts = Random(14), []
    texts = ["tra la li " * 300] * 40 + [" ".join(words(rng, 1000)) for _ in range(100)]
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        duplicates_df = find_duplicate_passages(documents(spark, texts).coalesce(2))
    assert sorted(rows(duplicates_df, "doc_id", "start", "end")) == [
        (n, 0, 900) for n in range(1, 40)
    ]
    assert 0 < max(row_counts) < 1000


def test_duplicates_after_a_false_candidate_are_attributed_to_the_first_copy(spark):
    passage = words(Random(15), 60)
    texts = [changed(passage, 20, 40), *([f"before{n}", *passage] for n in range(300))]
    duplicates_df = find_duplicate_passages(
        documents(spark, list(map(" ".join, texts))).repartition(3)
    )
    actual = rows(duplicates_df, "doc_id", "start", "end", "source_id")
    assert {(n, pos) for n, start, end, _ in actual for pos in range(start, end)} == {
        (n, pos) for n in range(2, 301) for pos in range(1, 61)
    }
    assert {source_id for *_, source_id in actual} == {1}


def test_removal_handles_edge_cases_and_preserves_other_columns(spark):
    passage = " ".join(f"é{i}" for i in range(50))
    duplicate = f"😀 a\n{passage.replace(' ', '  ')} z"
    input_rows = [
        (1, passage),
        (2, duplicate),
        (2, duplicate),
        (2, "other"),
        (None, duplicate),
        (3, "la " * 200),
    ]
    input_rows += list(enumerate(EDGE_CASE_TEXTS, start=10))
    docs_df = with_conflicting_columns(
        table(spark, "documents", input_rows), "key", "found", "cut", "source_ids"
    )
    result_df = remove_duplicate_passages(docs_df)
    deduplicated_row = (2, "😀 a\n z", 50, [(4, len(duplicate) - 2)], [1])
    expected = [
        deduplicated_row if row == (2, duplicate) else (*row, 0, [], [])
        for row in input_rows
    ]
    actual = rows(
        result_df, "doc_id", "text", "removed_words", "removed_spans", "source_ids"
    )
    assert sorted(actual, key=lambda x: str(x[:2])) == sorted(
        expected, key=lambda x: str(x[:2])
    )
    assert set(rows(result_df, "key", "found", "cut")) == {("mine",) * 3}
    assert rows(result_df.filter("is_source"), "doc_id") == [(1,)]


def test_different_texts_with_the_same_id_are_deduplicated_independently(spark):
    source = words(Random(8), 300)
    input_rows = [
        (1, source),
        (1, source[::-1]),
        (2, source),
        (2, source[:60]),
        (2, source[:99:-1]),
    ]
    result_df = remove_duplicate_passages(
        table(spark, "documents", [(n, " ".join(text)) for n, text in input_rows])
    )
    assert sorted(rows(result_df, "removed_words")) == [
        (0,),
        (0,),
        (60,),
        (200,),
        (300,),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(repeated_passages(spark, write_corpus(tmp_path))) == []

"""Tests for automaton-based decontamination against brute-force word n-gram matching."""

import hashlib
import re
from collections import Counter
from random import Random

import pytest

from forgepulse.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
    index_benchmark,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import to_multiset, get_executed_plan, rows


def normalise_words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    doc_words = normalise_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = normalise_words(item)
        width = min(len(item), 10)
        ngrams = {
            item[start : start + width] for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(doc_words)):
            if doc_words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    matched_ids.discard("None")
    digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
    return (
        len(doc_words),
        len(hit_positions),
        len(matched_ids),
        digest,
        bool(hit_positions),
    )


def test_contamination_matches_brute_force(spark, tmp_path):
    rng = Random(1)
    passages = [words(rng, count) for count in (30, 25, 10, 9, 3)]
    items = [(n * 4, " ".join(passage)) for n, passage in enumerate(passages)]
    items += [
        (100, items[0][1]),
        (4, "Solo!"),
        (None, "no id"),
        (7, None),
        (8, "?!"),
        (9, "é é"),
    ]

    def make_random_text() -> str:
        doc_words = []
        for _ in range(rng.randrange(4)):
            passage = rng.choice([*passages, ["SOLO"], ["solos"], ["no", "id"]])
            doc_words += words(rng, rng.randrange(3)) + passage[rng.randrange(2) :][:22]
        return "".join(
            word + rng.choice([" ", " ", ",\n", "_", "--"]) for word in doc_words
        )

    # An n-gram split across two adjacent rows must not count as a match.
    halves = [" ".join(passages[2][:5]), " ".join(passages[2][5:])]
    texts = [
        *halves,
        *EDGE_CASE_TEXTS,
        *(make_random_text() for _ in range(200)),
        "z " * 600_000 + items[2][1],
    ]
    doc_rows = [*enumerate(texts), (None, "solo"), (None, "solo")]
    corpus_dir = write_corpus(tmp_path, documents=doc_rows, benchmark=items)
    result_df = benchmark_contamination(spark, corpus_dir)
    assert to_multiset(result_df.drop("spans")) == Counter(
        (n, *brute_force_contamination(text, items)) for n, text in doc_rows
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = table(spark, "benchmark", [(1, "What is für sale?", "A red car")])
    text = "😀é — WHAT,  is\nfür sale; ñ a RED-car."
    index = index_benchmark(benchmark_df, ["text", "answer"], window=3)
    [(spans,)] = rows(find_contamination(documents(spark, [text]), index), "spans")
    assert [text[start:end] for start, end in spans] == [
        "WHAT,  is\nfür sale",
        "a RED-car",
    ]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    index = index_benchmark(table(spark, "benchmark", [(1, "the answer")]))
    docs_df = with_conflicting_columns(
        documents(spark, ["The answer.", "the answers", None]), "found", "n_hit"
    )
    clean_df = drop_contaminated(docs_df, index)
    assert rows(clean_df) == rows(docs_df)[1:]
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert rows(find_contamination(docs_df, index), "n_hit") == [(2,), (0,), (0,)]


def test_empty_tables(spark, tmp_path):
    assert (
        rows(
            benchmark_contamination(spark, write_corpus(tmp_path, benchmark=[(1, "a")]))
        )
        == []
    )
    result_df = benchmark_contamination(
        spark, write_corpus(tmp_path, documents=[(1, "a b")])
    )
    assert rows(result_df, "n_words", "contaminated") == [(2, False)]


def test_index_split_by_max_bytes_matches_single_index(spark):
    passage = words(Random(2), 60)
    benchmark_df = table(
        spark, "benchmark", [(n, " ".join(passage[n : n + 14])) for n in (0, 8, 40)]
    )
    texts = [
        " ".join(passage),
        " ".join(passage),
        " ".join(passage[8:30]),
        "clean",
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "found", "found__key")
    single_index = index_benchmark(benchmark_df)
    split_index = index_benchmark(benchmark_df, max_bytes=120)
    assert (len(single_index.parts), len(split_index.parts)) == (1, 3)
    for operator in (find_contamination, drop_contaminated):
        assert sorted(rows(operator(docs_df, split_index))) == rows(
            operator(docs_df, single_index)
        )
    with pytest.raises(ValueError, match="max_bytes"):
        index_benchmark(benchmark_df, max_bytes=10)


def test_item_exceeding_max_bytes_is_fully_indexed(spark):
    passage = [*words(Random(3), 1032), "É😀"]
    items = [(1, ", ".join(passage).upper())]
    item_words = items[0][1].split(", ")
    texts = [
        " ".join(item_words[i : i + size])
        for i in range(len(item_words))
        for size in (9, 10)
    ]
    index = index_benchmark(table(spark, "benchmark", items), max_bytes=4000)
    assert len(index.parts) > 1
    result_df = find_contamination(documents(spark, texts), index)
    expected = [(n, 10 * (len(text.split()) == 10)) for n, text in enumerate(texts)]
    assert sorted(rows(result_df, "doc_id", "n_hit")) == expected

"""Tests for SimHash fingerprints and components against brute force, including skewed buckets."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forgepulse.llm.covering import BlockCode, build_block_codes, find_spanning_edges
from forgepulse.llm.simhash import drop_near_duplicates, simhash_components
from forgepulse.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import to_multiset, make_df, get_executed_plan, rows


def reference_simhash(text: str | None) -> int:
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingle_starts = range(max(len(tokens) - 3, bool(tokens)))
    hashes = Counter(
        xxh64_intdigest(b" ".join(tokens[i : i + 4]), 42) for i in shingle_starts
    )
    bit_counts = (
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit
        for bit, ones in enumerate(bit_counts)
        if 2 * ones > len(shingle_starts)
    )


def brute_force_near_pairs(values, distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def flip_random_bits(rng: Random, value: int, n_bits: int) -> int:
    return (
        value + 2**63 ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    ) - 2**63


def test_block_code_covers_all_words_and_probes_neighbouring_codewords(spark):
    code = BlockCode(range(2, 11), tolerance=1)
    probes_df = (
        spark.range(512)
        .select(code.reach(F.col("id") * 4).alias("reach"))
        .select("reach.*")
    )
    codewords_by_word = {
        word: [word ^ mask for mask in masks] for word, masks in rows(probes_df)
    }
    assert len({codewords[0] for codewords in codewords_by_word.values()}) == 512 // 8
    for word, codewords in codewords_by_word.items():
        assert (word ^ codewords[0]).bit_count() <= code.radius
        assert all(
            codewords_by_word[word ^ 1 << bit][0] in codewords for bit in code.bits
        )


@pytest.mark.parametrize("distance", range(9))
def test_blocks_cover_all_bits_and_satisfy_pigeonhole_bound(distance):
    codes = build_block_codes(distance)
    assert [bit for code in codes for bit in code.bits] == list(range(64))
    assert sum(code.tolerance + 1 for code in codes) == distance + 1


@pytest.mark.parametrize(
    ("distance", "tolerance", "lane_rows"),
    [(4, 1, 4096), (4, 1, 32), (4, 2, 4096), (3, 0, 4096)],
)
def test_spanning_edges_yield_same_components_as_all_near_pairs(
    spark, distance, tolerance, lane_rows
):
    rng = Random(distance)
    values = [rng.randrange(-(2**63), 2**63) for _ in range(200)]
    for _ in range(800):
        values.append(
            flip_random_bits(rng, rng.choice(values), distance + rng.randrange(2))
        )
    values = set(values) | {
        flip_random_bits(rng, 0, rng.randrange(6)) for _ in range(300)
    }
    fingerprints_df = make_df(spark, [(value,) for value in values], "fingerprint")
    edges = rows(find_spanning_edges(fingerprints_df, distance, tolerance, lane_rows))
    assert groups(values, edges) == groups(
        values, brute_force_near_pairs(values, distance)
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    values = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges_df = find_spanning_edges(make_df(spark, values, "fingerprint"), 4)
    assert len(values) - 1 <= edges_df.count() < 20 * len(values)


def test_components_match_brute_force(spark, tmp_path):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, "TWO\twords ", "a b c d e", "la la ma " * 200_000]
    for _ in range(10):
        edited_words = words(rng, 400)
        for _ in range(8):
            edited_words[rng.randrange(400)] = "edit"
            texts.append(" ".join(edited_words))
    rng.shuffle(texts)
    doc_rows = [
        *enumerate(texts, start=-5),
        (7, texts[12]),
        (None, "one"),
        (None, "without an id"),
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in doc_rows]
    values = {value for _, value in fingerprints}
    components = groups(values, brute_force_near_pairs(values, 4))
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (n for n, x in fingerprints if x in components[value] and n is not None),
            default=None,
        )

    result_df = simhash_components(spark, write_corpus(tmp_path, documents=doc_rows))
    assert to_multiset(result_df) == Counter(
        (n, f"{value:016x}", get_min_doc_id(value)) for n, value in fingerprints
    )


def test_deduplication_keeps_one_full_row_per_component(spark):
    doc_rows = [
        (2, "a b"),
        (2, "a b"),
        (2, "c"),
        (None, "d"),
        (4, None),
        (3, "A  b"),
        (None, "c"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", doc_rows + [(5, "")]), "key", "fingerprint"
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == Counter(rows(docs_df)[1:5])


def test_deduplication_shuffles_documents_once(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(
            table(spark, "documents", [(1, "a"), (2, "b")])
        )
        assert get_executed_plan(deduped_df).count("Exchange") == 2


def test_empty_corpus_returns_no_components(spark, tmp_path):
    assert rows(simhash_components(spark, write_corpus(tmp_path))) == []

"""Tests that vectorised text operations match Python's built-in string methods."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm.arrays import merge_overlaps, iter_batch_slices
from forgepulse.llm.texts import Texts, get_or_compute

TEXTS = st.lists(
    st.none() | st.text("aAb  \n\té😀\x00", max_size=40), min_size=1, max_size=6
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_words_lines_and_offsets(column):
    texts = Texts.of(pa.array(["skipped", *column])[1:])
    strings = [text or "" for text in column]
    matches = [list(re.finditer(r"[^ \t-\r]+", text)) for text in strings]
    expected = [match[0].encode() for text_matches in matches for match in text_matches]
    words = texts.words()
    assert words.strings().to_pylist() == expected
    assert words.counts().tolist() == list(map(len, matches))
    assert words.joined()[0] == b"".join(word + b" " for word in expected)
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(words.hashes()))
        == len(set(expected))
    )
    ends = [match.end() for text_matches in matches for match in text_matches]
    assert texts.code_points_before(words.ends).tolist() == ends
    lines = [line.encode() for text in strings for line in text.split("\n")]
    assert texts.lines().strings().to_pylist() == lines


def test_batches_respect_size_limit_without_splitting_items():
    batches = iter_batch_slices(np.array([3, 4, 20, 1, 1, 6]), 7)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_merges_only_overlapping_intervals():
    starts, ends = merge_overlaps(np.array([9, 0, 2, 8]), np.array([10, 8, 3, 12]))
    assert (starts.tolist(), ends.tolist()) == ([0, 8], [8, 12])


def test_cache_stays_bounded_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr("forgepulse.llm.texts._MEMO_ENTRIES", 3)
    cache = {}
    for keys in (["a", "bb"], ["bb", "c" * 99], ["a", "dd", "e"], ["a"]):
        assert get_or_compute(
            cache, keys, lambda misses: list(map(len, misses))
        ) == list(map(len, keys))
        assert len(cache) <= 3 and "c" * 99 not in cache

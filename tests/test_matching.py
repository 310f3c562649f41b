"""Tests that the generated keyword patterns agree with plain substring search."""

import re
from itertools import product

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgepulse import BUILTIN_RULES, Dataset
from forgepulse.dataset import MATCHER_SETTING
from forgepulse.functions.matching import (
    contains_any,
    contains_any_word,
    find_keywords,
    scan_for_any,
)
from forgepulse.session import temporary_settings
from forgepulse.sources.rule_tables import rules_to_rows
from tests.support import event, make_df, get_executed_plan, rows, write_dataset

ALPHABET = "aaabb1.-^]\\[&(| \né😀"


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    keywords=st.lists(st.text(ALPHABET, min_size=1, max_size=5), max_size=8),
    fillers=st.lists(st.text(ALPHABET, max_size=6), min_size=1, max_size=8),
)
@example(keywords=["ab", "abab", "bab", "b"], fillers=["a", "ab"])
@example(keywords=["😀a\n", "a😀😀b"], fillers=["😀", ""])
def test_matchers_agree_with_substring_search(spark, keywords, fillers):
    texts = set(map("".join, product(fillers, ["", *keywords], fillers)))
    text_col = F.col("text")
    result = make_df(spark, [(text,) for text in texts], "text").select(
        text_col,
        contains_any(text_col, keywords),
        find_keywords(text_col, keywords),
        contains_any_word(text_col, keywords),
    )
    for text, has_match, matched_keywords, has_whole_word_match in rows(result):
        assert matched_keywords == sorted({word for word in keywords if word in text})
        assert has_match == bool(matched_keywords)
        assert has_whole_word_match == any(
            re.search(f"(?<![a-z]){re.escape(word)}(?![a-z])", text)
            for word in keywords
        )


def test_arrow_matcher_agrees_with_substring_search_on_large_vocabulary(spark):
    keywords = [
        *BUILTIN_RULES.vocabulary.keywords,
        "c++ (new)",
        "übung",
        "a\\b",
        "tab\t#&~",
    ]
    texts = [
        variant for word in keywords for variant in (f"x/{word}y", word[:-1], word[1:])
    ]
    result = make_df(
        spark, [(text,) for text in [*texts, "llamaxcpp", "", None]], "text"
    ).select("text", scan_for_any(F.col("text"), keywords, "arrow"))
    assert "ArrowEvalPython" in get_executed_plan(result)
    for text, has_match in rows(result):
        assert has_match == (
            None if text is None else any(word in text for word in keywords)
        )


def test_matcher_is_selected_by_config_not_vocabulary_size(spark, tmp_path):
    events = [event(repo="x/vllm"), event(repo="web/shop")]
    data_dir = write_dataset(
        tmp_path, archive_events=events, **rules_to_rows(BUILTIN_RULES)
    )
    jvm_df = Dataset(spark, data_dir).scored()
    with temporary_settings(spark, {MATCHER_SETTING: "arrow"}):
        arrow_df = Dataset(spark, data_dir).scored()
    assert "Python" not in get_executed_plan(
        jvm_df
    ) and "ArrowEvalPython" in get_executed_plan(arrow_df)
    assert rows(jvm_df) == rows(arrow_df) != []

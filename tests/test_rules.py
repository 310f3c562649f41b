"""Tests for rule definitions, rule tables and month ranges."""

from dataclasses import replace
from datetime import date

import pytest

from forgepulse import BUILTIN_RULES, STUDY_PERIOD, Dataset, MonthRange
from forgepulse.rules import Tier, Topic, Vocabulary
from forgepulse.sources.rule_tables import MAX_RULE_ROWS, load_vocabulary
from tests.support import RULES, table


def test_builtin_rules_have_their_documented_size():
    assert len(BUILTIN_RULES.vocabulary.topics) == 17
    assert len(BUILTIN_RULES.vocabulary.keywords) == 177
    sizes = [(tier.name, len(tier.keywords)) for tier in BUILTIN_RULES.ladder.ranked]
    assert sizes == [
        ("BASE", 0),
        ("VIBE/USER", 9),
        ("BUILDER", 10),
        ("AGENTIC", 11),
        ("ELITE", 14),
    ]


def test_all_builtin_tier_keywords_are_in_vocabulary():
    tier_keywords = {
        keyword for tier in BUILTIN_RULES.ladder.tiers for keyword in tier.keywords
    }
    assert tier_keywords <= set(BUILTIN_RULES.vocabulary.keywords)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Topic(1, "Agents", ("agent", "")),
        lambda: Topic(1, "Agents", "agent"),
        lambda: Tier("ELITE", 5.0, ("",)),
        lambda: Tier("ELITE", 0.0, ("agent",)),
        lambda: Tier("ELITE", float("nan"), ("agent",)),
        lambda: Vocabulary((Topic(1, "A", ("a",)), Topic(1, "B", ("b",)))),
        lambda: Vocabulary((Topic(1, "A", ("a",)), Topic(2, "A", ("b",)))),
    ],
)
def test_invalid_rules_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_rules_load_from_rule_tables(spark, empty_dir):
    loaded_rules = Dataset(spark, empty_dir).rules
    assert loaded_rules.fingerprint == RULES.fingerprint
    assert loaded_rules.vocabulary.topic_names == RULES.vocabulary.topic_names


def test_fingerprint_changes_when_weight_changes():
    modified_rules = replace(RULES, weights={**RULES.weights, "PushEvent": 11})
    assert modified_rules.fingerprint != RULES.fingerprint


@pytest.mark.parametrize("keyword", ["", None])
def test_table_with_empty_keyword_is_rejected(spark, keyword):
    keywords_df = table(
        spark, "topic_keywords", [{"keyword": keyword, "topic_id": 1, "topic": "A"}]
    )
    with pytest.raises(ValueError, match="empty keyword"):
        load_vocabulary(keywords_df)


def test_oversized_table_is_rejected_not_truncated(spark):
    keywords_df = spark.range(MAX_RULE_ROWS + 1).selectExpr(
        "string(id) AS keyword", "1 AS topic_id", "'A' AS topic"
    )
    with pytest.raises(ValueError, match="at most"):
        load_vocabulary(keywords_df)


def test_month_ranges_cross_year_boundaries():
    assert len(STUDY_PERIOD.shards) == 63
    assert STUDY_PERIOD.end == date(2026, 4, 1)
    assert STUDY_PERIOD.latest(3).shifted(-1).labels == [
        "2025-12",
        "2026-01",
        "2026-02",
    ]


@pytest.mark.parametrize(
    "ends",
    [
        ("202602", "202601"),
        ("202100", "202101"),
        ("2021-01", "202102"),
        (202101, 202102),
    ],
)
def test_invalid_month_ranges_are_rejected(ends):
    with pytest.raises(ValueError):
        MonthRange(*ends)

"""Column expressions that apply the scoring rules to an event's type and repository name."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.functions.literals import constant, constant_map
from forgepulse.functions.matching import contains_any, find_keywords, find_labels
from forgepulse.rules import DEFAULT_WEIGHT, NO_TIER, TierLadder, Vocabulary


def type_weight(event_type: Column | str, weights: Mapping[str, int]) -> Column:
    """Look up the weight of ``event_type`` by exact match, defaulting to 1 for unknown types."""
    weight = F.try_element_at(constant_map(weights, "string", "int"), event_type)
    return F.coalesce(weight, F.lit(DEFAULT_WEIGHT))


def tier_rank(repo_name: Column | str, ladder: TierLadder) -> Column:
    """Return the highest tier rank with a keyword in the name, or 0. Tiers are not cumulative."""
    name = F.lower(repo_name)
    matches = [
        F.when(contains_any(name, tier.keywords), rank)
        for rank, tier in enumerate(ladder.ranked)
        if tier.keywords
    ]
    return F.coalesce(*reversed(matches), F.lit(0))


def tier_multiplier(rank: Column | str, ladder: TierLadder) -> Column:
    """Return the multiplier of the tier at ``rank``."""
    return F.get(
        constant([tier.multiplier for tier in ladder.ranked], "array<double>"), rank
    )


def tier_name(rank: Column | str, ladder: TierLadder) -> Column:
    """Return the name of the tier at ``rank``, or ``NONE`` if the rank is null."""
    names = constant([tier.name for tier in ladder.ranked], "array<string>")
    return F.coalesce(F.get(names, rank), F.lit(NO_TIER))


def in_vocabulary(repo_name: Column | str, vocabulary: Vocabulary) -> Column:
    """Return whether the repository name contains a keyword, ignoring case."""
    return contains_any(F.lower(repo_name), vocabulary.keywords)


def keywords_of(repo_name: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the keywords found in the repository name, in code point order."""
    return find_keywords(F.lower(repo_name), vocabulary.keywords)


def match_topic_ids(repo_name: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the ids of topics with a keyword in the repository name, in ascending order."""
    pairs = [
        (keyword, topic.topic_id)
        for topic in vocabulary.topics
        for keyword in topic.keywords
    ]
    return find_labels(F.lower(repo_name), pairs, "bigint")


def topic_name(topic_id: Column, vocabulary: Vocabulary) -> Column:
    """Look up the topic name for ``topic_id``."""
    return constant_map(vocabulary.topic_names, "bigint", "string")[topic_id]

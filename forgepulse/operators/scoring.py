"""Transform archive rows into scored events. Scoring runs in the scan stage without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.calendar import shard_in_months
from forgepulse.functions.matching import scan_for_any
from forgepulse.functions.scoring import (
    tier_multiplier,
    tier_rank,
    match_topic_ids,
    type_weight,
)
from forgepulse.months import STUDY_PERIOD, MonthRange
from forgepulse.plans.ranking import sort_globally
from forgepulse.rules import ScoringRules, TierLadder, Vocabulary

EVENT_COLUMNS = ("username", "event_type", "repo_name", "created_at")
SCORED_COLUMNS = (*EVENT_COLUMNS, "event_score")
TIME_ORDER = ("created_at", "username", "repo_name", "event_type")


def flatten(archive: DataFrame) -> DataFrame:
    """Flatten nested archive fields into columns; unused columns are pruned from the scan."""
    return archive.selectExpr(
        "event_id",
        "actor.id AS account_id",
        "actor.login AS username",
        "type AS event_type",
        "repo.id AS repo_id",
        "repo.name AS repo_name",
        "payload",
        "created_at",
        "shard",
    )


def read_events(archive: DataFrame, months: MonthRange = STUDY_PERIOD) -> DataFrame:
    """Return flattened events for ``months``, filtering by shard rather than event time."""
    return flatten(archive.filter(shard_in_months(months)))


def filter_by_keywords(events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Keep rows whose lower-cased ``repo_name``, including the owner, contains a keyword."""
    return events.filter(
        scan_for_any(F.lower("repo_name"), vocabulary.keywords, vocabulary.matcher)
    )


def with_tier(df: DataFrame, ladder: TierLadder) -> DataFrame:
    """Add the ``tier_rank`` and ``multiplier`` of each row's ``repo_name``."""
    ranked = df.withColumn("tier_rank", tier_rank("repo_name", ladder))
    return ranked.withColumn("multiplier", tier_multiplier("tier_rank", ladder))


def with_scores(events: DataFrame, rules: ScoringRules) -> DataFrame:
    """Add ``event_score`` and its components: ``weight``, ``tier_rank`` and ``multiplier``."""
    return (
        with_tier(events, rules.ladder)
        .withColumn("weight", type_weight("event_type", rules.weights))
        .withColumn("event_score", F.expr("weight * multiplier"))
    )


def score_events(events: DataFrame, rules: ScoringRules) -> DataFrame:
    """Filter flattened events to AI repositories and score them, retaining duplicates and bots."""
    return with_scores(filter_by_keywords(events, rules.vocabulary), rules)


def score_archive(
    archive: DataFrame, rules: ScoringRules, months: MonthRange = STUDY_PERIOD
) -> DataFrame:
    """Return unsorted scored events from the shards in ``months``; ``archive`` may be a stream."""
    return score_events(read_events(archive, months), rules)


def explode_topics(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode each row into one row per topic matching its ``repo_name``, adding ``topic_id``."""
    return df.withColumn(
        "topic_id", F.explode(match_topic_ids("repo_name", vocabulary))
    )


def sort_by_time(scored_events: DataFrame) -> DataFrame:
    """Select the five output columns and sort by ascending event time, nulls first."""
    return sort_globally(scored_events.select(*SCORED_COLUMNS), TIME_ORDER)

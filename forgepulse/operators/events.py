"""Event-level reports: scored events, plus each intermediate step for auditing a score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import is_bot
from forgepulse.functions.aggregates import score_totals, sum_if
from forgepulse.functions.scoring import tier_name, type_weight
from forgepulse.months import MonthRange
from forgepulse.operators.scoring import (
    EVENT_COLUMNS,
    SCORED_COLUMNS,
    TIME_ORDER,
    flatten,
    sort_by_time,
    score_archive,
    with_tier,
)
from forgepulse.plans.lineage import materialize_with_metrics
from forgepulse.plans.ranking import number_rows
from forgepulse.rules import BUILTIN_RULES, ScoringRules, TierLadder

UNKNOWN_EVENT_TYPE = "(none)"


def scored_events(
    spark: SparkSession,
    data_dir: str,
    *,
    months: MonthRange | None = None,
    rules: ScoringRules | None = None,
) -> DataFrame:
    """Return one scored row per event on an AI repository, in chronological order.

    ``months`` defaults to the study period and ``rules`` to the rule tables in ``data_dir``,
    so the same job can score any vocabulary.
    """
    dataset = Dataset(spark, data_dir)
    return sort_by_time(
        score_archive(
            dataset.archive(), rules or dataset.rules, months or dataset.months
        )
    )


def scored_events_builtin(
    spark: SparkSession, data_dir: str, *, months: MonthRange | None = None
) -> DataFrame:
    """Score events with the built-in rules, for a directory that contains only the archive."""
    return scored_events(spark, data_dir, months=months, rules=BUILTIN_RULES)


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored event a global row number in chronological order, for pagination."""
    scored = Dataset(spark, data_dir).scored()
    return number_rows(scored.select(*SCORED_COLUMNS), TIME_ORDER, "position")


def summarise_score_sources(scored: DataFrame, ladder: TierLadder) -> DataFrame:
    """Aggregate event count, score, bot score and share of overall score by event type and tier."""
    event_type = F.coalesce("event_type", F.lit(UNKNOWN_EVENT_TYPE)).alias("event_type")
    group_totals, metrics = materialize_with_metrics(
        scored.groupBy(event_type, "tier_rank").agg(
            F.max("weight").alias("weight"),
            *score_totals(),
            sum_if(is_bot(), "event_score").alias("bot_score"),
        ),
        score=F.sum("total_score"),
    )
    return group_totals.select(
        "event_type",
        tier_name("tier_rank", ladder).alias("tier"),
        "weight",
        "event_count",
        "total_score",
        "bot_score",
        F.try_divide("total_score", F.lit(metrics["score"])).alias("score_share"),
    )


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the total score by event type and repository tier."""
    dataset = Dataset(spark, data_dir)
    return summarise_score_sources(dataset.scored(), dataset.rules.ladder)


def event_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user, event type, repository and timestamp of every archive row."""
    return flatten(Dataset(spark, data_dir).archive()).select(*EVENT_COLUMNS)


def month_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events in the study period's shards, each with its source shard."""
    return Dataset(spark, data_dir).events().select("event_id", "shard", *EVENT_COLUMNS)


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study period's events on repositories that match the vocabulary, unscored."""
    return Dataset(spark, data_dir).kept().select("event_id", *EVENT_COLUMNS)


def event_type_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event type weight of each event in the study period."""
    dataset = Dataset(spark, data_dir)
    weight = type_weight("event_type", dataset.rules.weights)
    return dataset.events().select("event_id", "event_type", weight.alias("weight"))


def repo_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository tier and multiplier of each event that matches the vocabulary."""
    dataset = Dataset(spark, data_dir)
    tier = tier_name("tier_rank", dataset.ladder).alias("tier")
    return with_tier(dataset.kept(), dataset.ladder).select(
        "event_id", "repo_name", tier, "multiplier"
    )


def event_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched event's score, weight and multiplier, without the cost of a sort."""
    scored = Dataset(spark, data_dir).scored()
    return scored.select(
        "event_id", *EVENT_COLUMNS, "weight", "multiplier", "event_score"
    )

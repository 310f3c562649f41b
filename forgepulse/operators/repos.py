"""Repository-level reports. Names are case-sensitive, so case variants are reported separately."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import (
    FORK,
    PULL_REQUEST,
    STAR,
    by_person,
    has_username,
    is_code_contribution,
    has_event_type,
)
from forgepulse.functions.calendar import seconds_between
from forgepulse.functions.scoring import (
    in_vocabulary,
    keywords_of,
    tier_name,
    type_weight,
)
from forgepulse.operators.scoring import flatten, with_tier
from forgepulse.plans.lineage import materialize
from forgepulse.plans.periods import build_validity_periods
from forgepulse.plans.ranking import standings, top_per_group
from forgepulse.plans.timelines import funnel_times
from forgepulse.rules import ScoringRules, TierLadder, Vocabulary

_SECONDS_PER_DAY = 86_400


def describe_repos(ai_events: DataFrame, rules: ScoringRules) -> DataFrame:
    """Return keywords, tier and activity per repository, classifying each name only once."""
    activity = ai_events.groupBy("repo_name").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("username").alias("user_count"),
        F.sum(type_weight("event_type", rules.weights)).alias("weight"),
    )
    return with_tier(activity, rules.ladder).select(
        "repo_name",
        keywords_of("repo_name", rules.vocabulary).alias("keywords"),
        tier_name("tier_rank", rules.ladder).alias("tier"),
        "multiplier",
        "event_count",
        "user_count",
        F.expr("weight * multiplier").alias("total_score"),
    )


def repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every matching repository with its matched keywords, tier and activity."""
    data = Dataset(spark, data_dir)
    return describe_repos(data.scored(), data.rules)


def compute_contributor_concentration(scored_events: DataFrame) -> DataFrame:
    """Return each repository's top code contributor and the fewest users covering half its score."""
    contributor_scores = materialize(
        scored_events.filter(by_person() & is_code_contribution())
        .groupBy("repo_name", "username")
        .agg(F.sum("event_score").alias("score"))
    )
    gap_to_half = F.col("group_sum") / 2 - F.col("sum_above")
    users_needed = F.least("holders", F.ceil(F.try_divide(gap_to_half, "score")))
    return (
        standings(
            contributor_scores,
            ["repo_name"],
            "score",
            F.min("username").alias("username"),
        )
        .groupBy("repo_name")
        .agg(
            F.sum("holders").alias("people_count"),
            F.max("group_sum").alias("total_score"),
            F.max_by("username", "score").alias("top_username"),
            F.try_divide(F.max("score"), F.max("group_sum")).alias("top_share"),
            F.sum(F.greatest(users_needed, F.lit(0))).alias("half_count"),
        )
    )


def repo_key_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each AI repository's top contributor and how many users account for half its work."""
    return compute_contributor_concentration(Dataset(spark, data_dir).scored())


def star_to_pull_funnel(ai_events: DataFrame) -> DataFrame:
    """Count users reaching each step of the star, fork, pull request funnel per repository."""
    steps = (STAR, FORK, PULL_REQUEST)
    events = ai_events.filter(
        by_person() & has_event_type(*steps) & F.col("created_at").isNotNull()
    )
    step_times = funnel_times(
        events.withColumnsRenamed({"event_type": "step", "created_at": "at"}),
        ["repo_name", "username"],
        steps,
    )
    return step_times.groupBy("repo_name").agg(
        F.count(STAR).alias("starred"),
        F.count(FORK).alias("forked"),
        F.count(PULL_REQUEST).alias("contributed"),
        (F.avg(seconds_between(STAR, PULL_REQUEST)) / _SECONDS_PER_DAY).alias(
            "mean_days"
        ),
    )


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users convert from star to fork to pull request in each repository."""
    return star_to_pull_funnel(Dataset(spark, data_dir).kept())


def find_star_spikes(
    ai_events: DataFrame,
    min_stars: int = 8,
    min_ratio: int = 5,
    baseline_days: int = 28,
) -> DataFrame:
    """Find days with at least ``min_stars`` stargazers and ``min_ratio`` times the trailing mean."""
    baseline_window = (
        Window.partitionBy("repo_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    stars = F.col("stars")
    return (
        ai_events.filter(
            has_username() & has_event_type(STAR) & F.col("created_at").isNotNull()
        )
        .groupBy("repo_name", F.to_date("created_at").alias("day"))
        .agg(F.count_distinct("username").alias("stars"))
        .withColumn(
            "prior_stars", F.coalesce(F.sum(stars).over(baseline_window), F.lit(0))
        )
        .filter(
            (stars >= min_stars)
            & (stars * baseline_days >= F.col("prior_stars") * min_ratio)
        )
    )


def star_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily star spikes on AI repositories, which may be organic or purchased."""
    return find_star_spikes(Dataset(spark, data_dir).kept())


def sample_unlabelled(
    ai_events: DataFrame, labels: DataFrame, ladder: TierLadder, per_tier: int = 20
) -> DataFrame:
    """Sample ``per_tier`` unlabelled repositories from each tier, ordered by name hash.

    The sample is deterministic and independent of activity. ``stands_for`` is the sampling weight
    used to extrapolate from the sample to its tier.
    """
    repos = ai_events.groupBy("repo_name").agg(F.count("*").alias("event_count"))
    candidates = materialize(
        with_tier(repos.join(labels, "repo_name", "left_anti"), ladder).select(
            "repo_name", tier_name("tier_rank", ladder).alias("tier"), "event_count"
        )
    )
    weights = candidates.groupBy("tier").agg(
        F.greatest(F.count("*") / per_tier, F.lit(1.0)).alias("stands_for")
    )
    sample = top_per_group(candidates, ["tier"], [F.sha2("repo_name", 256)], per_tier)
    return sample.join(weights, "tier").select(
        "repo_name", "tier", "event_count", "stands_for"
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of unlabelled repositories per tier for manual rule review."""
    data = Dataset(spark, data_dir)
    return sample_unlabelled(data.kept(), data.table("repo_labels"), data.ladder)


def build_name_history(
    events: DataFrame, vocabulary: Vocabulary, ladder: TierLadder
) -> DataFrame:
    """Build each repository id's name history, with a multiplier for names matching a keyword."""
    periods = build_validity_periods(
        events, "repo_id", "repo_name", "created_at", "event_id"
    )
    multiplier = F.when(in_vocabulary("repo_name", vocabulary), F.col("multiplier"))
    return with_tier(periods, ladder).select(
        *periods.columns, multiplier.alias("multiplier")
    )


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each repository's name history, since a rename can change whether and how it scores."""
    data = Dataset(spark, data_dir)
    return build_name_history(flatten(data.archive()), data.vocabulary, data.ladder)

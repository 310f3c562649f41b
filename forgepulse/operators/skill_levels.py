"""Classify users into the six skill levels that underlie the tier names.

Tiers map to levels: VIBE/USER is L1 to L2, BUILDER is L3, AGENTIC is L4 and ELITE is L5 to L6.
Levels are based on *contributions* (pushes, pull requests, reviews and releases), because starring
an advanced repository shows interest rather than skill:

* L1 follows or discusses AI projects.
* L2 has contributed to one at least once.
* L3, L4 and L5 have contributed repeatedly to repositories of that level's tier or higher.
* L6 also maintains L5 repositories, by reviewing or releasing, and has sustained activity on them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import (
    CODE_CONTRIBUTION_TYPES,
    RELEASE,
    REVIEW,
    has_username,
    has_event_type,
)
from forgepulse.functions.calendar import month_index
from forgepulse.functions.literals import constant
from forgepulse.rules import TierLadder

BAND_BY_LEVEL = ("VIBE/USER", "VIBE/USER", "BUILDER", "AGENTIC", "ELITE", "ELITE")

_FOLLOWER, _WORKER, _EXPERT, _STEWARD = 1, 2, 5, 6
_LEVEL_BY_TIER = {"BUILDER": 3, "AGENTIC": 4, "ELITE": _EXPERT}


def assign_levels(
    scored_events: DataFrame,
    ladder: TierLadder,
    min_events: int = 3,
    min_months: int = 3,
) -> DataFrame:
    """Assign each user a skill level and return it with the supporting metrics.

    L3 and above require ``min_events`` contributions. L6 also requires contributions to L5
    repositories in ``min_months`` distinct months. ``level_band`` is the band that contains the
    user's level, not the tier of their repositories.
    """
    levels = [_LEVEL_BY_TIER.get(tier.name, _WORKER) for tier in ladder.ranked]
    event_level = F.get(constant(levels, "array<int>"), "tier_rank")
    work_level = F.col("work_level")
    qualifying_levels = [
        F.when(F.count_if(work_level >= level) >= min_events, level)
        for level in _LEVEL_BY_TIER.values()
    ]
    user_metrics = (
        scored_events.filter(has_username())
        .withColumn(
            "work_level",
            F.when(has_event_type(*CODE_CONTRIBUTION_TYPES, RELEASE), event_level),
        )
        .groupBy("username")
        .agg(
            F.greatest(
                *qualifying_levels,
                F.when(F.count(work_level) > 0, _WORKER),
                F.lit(_FOLLOWER)
            ).alias("step"),
            F.count(work_level).alias("work_events"),
            F.count_distinct(
                F.when(work_level == _EXPERT, month_index("created_at"))
            ).alias("elite_months"),
            F.count_if((work_level == _EXPERT) & has_event_type(REVIEW, RELEASE)).alias(
                "steward_events"
            ),
            F.sum("event_score").alias("total_score"),
        )
    )
    is_maintainer = (
        (F.col("step") == _EXPERT)
        & (F.col("steward_events") > 0)
        & (F.col("elite_months") >= min_months)
    )
    user_level = F.when(is_maintainer, _STEWARD).otherwise(F.col("step"))
    return user_metrics.select(
        "username",
        F.concat(F.lit("L"), user_level.cast("string")).alias("level"),
        F.element_at(constant(list(BAND_BY_LEVEL), "array<string>"), user_level).alias(
            "level_band"
        ),
        "work_events",
        "elite_months",
        "steward_events",
        "total_score",
    )


def user_skill_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's skill level (L1 to L6) with the supporting contribution metrics."""
    data = Dataset(spark, data_dir)
    return assign_levels(data.scored(), data.rules.ladder)

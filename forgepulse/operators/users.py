"""Lifetime scores, tiers and ranks of users.

All aggregates use map-side partial aggregation, and distinct counts are partitioned by the counted
value, so a skewed key (e.g. a bot with a third of all events) does not cause a straggler task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person, has_username
from forgepulse.functions.aggregates import sum_if
from forgepulse.functions.calendar import month_index
from forgepulse.functions.scoring import tier_name
from forgepulse.plans.lineage import materialize
from forgepulse.plans.ranking import standings
from forgepulse.rules import TierLadder

_OVERALL_GROUP = -1


def total_by_user(scored_events: DataFrame) -> DataFrame:
    """Compute each user's total score and counts of events, repositories and active months."""
    return (
        scored_events.filter(has_username())
        .groupBy("username")
        .agg(
            F.sum("event_score").alias("total_score"),
            F.count("*").alias("event_count"),
            F.count_distinct("repo_name").alias("repo_count"),
            F.count_distinct(month_index("created_at")).alias("active_months"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's total engagement score and activity."""
    return total_by_user(Dataset(spark, data_dir).scored())


def assign_tiers(
    scored_events: DataFrame,
    ladder: TierLadder,
    min_events: int = 3,
    cuts: Sequence[float] = (10, 100, 1000),
) -> DataFrame:
    """Assign each user a score band and their highest tier with at least ``min_events`` events.

    An event counts only towards its own tier. ``score_band`` is the number of thresholds in
    ``cuts`` at or below the user's total score.
    """
    qualifying_ranks = [
        F.when(F.count_if(F.col("tier_rank") == rank) >= min_events, rank)
        for rank in range(len(ladder.tiers), 0, -1)
    ]
    score_band = sum(
        ((F.col("total_score") >= cutoff).cast("int") for cutoff in cuts), F.lit(0)
    )
    return (
        scored_events.filter(has_username())
        .groupBy("username")
        .agg(
            F.sum("event_score").alias("total_score"),
            tier_name(F.coalesce(*qualifying_ranks, F.lit(0)), ladder).alias("tier"),
        )
        .withColumn("score_band", score_band)
    )


def user_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's tier, based on the repositories they engage with, and score band."""
    data = Dataset(spark, data_dir)
    return assign_tiers(data.scored(), data.rules.ladder)


def total_by_account(scored_events: DataFrame) -> DataFrame:
    """Return the scores and latest login for each account id, deduplicating by event id.

    A duplicated event counts once, at its highest score; ``raw_score`` includes the duplicates for
    comparison. Grouping sets aggregate by event and by login in a single pass.
    """
    account_id, event_id, login = map(F.col, ("account_id", "event_id", "username"))
    subtotals = (
        scored_events.filter(account_id.isNotNull())
        .groupingSets(
            [[account_id, event_id], [account_id, login]], account_id, event_id, login
        )
        .agg(
            F.max("event_score").alias("best_score"),
            F.sum("event_score").alias("all_scores"),
            F.max("event_id").alias("newest_event"),
        )
    )
    is_event_row = event_id.isNotNull()
    recency_key = F.when(has_username(), F.struct(F.bitwise_not("newest_event"), login))
    return subtotals.groupBy("account_id").agg(
        F.min(recency_key)["username"].alias("username"),
        F.count(login).alias("login_count"),
        F.count(event_id).alias("event_count"),
        sum_if(is_event_row, "best_score").alias("total_score"),
        sum_if(is_event_row, "all_scores").alias("raw_score"),
    )


def account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scores per account, merging renamed logins and deduplicating events."""
    return total_by_account(Dataset(spark, data_dir).scored())


def rank_people(scored_events: DataFrame, ladder: TierLadder) -> DataFrame:
    """Rank each user overall and within their highest tier; equal totals share a rank."""
    user_totals = materialize(
        scored_events.filter(by_person())
        .groupBy("username")
        .agg(
            F.sum("event_score").alias("total_score"),
            F.max("tier_rank").alias("tier_rank"),
        )
    )
    ranking_groups = user_totals.withColumn(
        "pool", F.explode(F.array("tier_rank", F.lit(_OVERALL_GROUP)))
    )
    ranks = materialize(standings(ranking_groups, ["pool"], "total_score"))
    overall_ranks = ranks.filter(F.col("pool") == _OVERALL_GROUP).selectExpr(
        "total_score",
        "rows_above + 1 AS overall_rank",
        "100 * (group_rows - rows_above) / group_rows AS percentile",
    )
    ranks_in_tier = ranks.selectExpr(
        "pool AS tier_rank", "total_score", "rows_above + 1 AS tier_place"
    )
    return (
        user_totals.join(overall_ranks, "total_score")
        .join(ranks_in_tier, ["tier_rank", "total_score"])
        .select(
            "username",
            "total_score",
            tier_name("tier_rank", ladder).alias("tier"),
            "overall_rank",
            F.col("tier_place").alias("tier_rank"),
            "percentile",
        )
    )


def user_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's overall rank and percentile, and their rank within their tier."""
    data = Dataset(spark, data_dir)
    return rank_people(data.scored(), data.rules.ladder)

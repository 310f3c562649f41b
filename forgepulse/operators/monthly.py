"""Monthly user engagement metrics.

Months are based on event time, so late-arriving rows count towards the month they occurred in.
Events are first aggregated by user and month, so even the most active user has at most one row
per calendar month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person, has_username
from forgepulse.functions.aggregates import sum_if
from forgepulse.functions.calendar import (
    created_before,
    created_in_months,
    month_index,
    month_label,
)
from forgepulse.months import MonthRange
from forgepulse.plans.ranking import top_per_group


def total_by_user_month(scored_events: DataFrame) -> DataFrame:
    """Aggregate score, event and repository counts per user and month, skipping undated events."""
    return (
        scored_events.filter(has_username() & F.col("created_at").isNotNull())
        .groupBy("username", month_index("created_at").alias("month"))
        .agg(
            F.sum("event_score").alias("total_score"),
            F.count("*").alias("event_count"),
            F.count_distinct("repo_name").alias("repo_count"),
        )
        .withColumn("month", month_label(F.col("month")))
    )


def user_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's AI engagement for every month in which they were active."""
    return total_by_user_month(Dataset(spark, data_dir).scored())


def monthly_leaders(
    totals: DataFrame, count: int = 10, more: Sequence[str] = ()
) -> DataFrame:
    """The ``count`` best rows of each month of :func:`total_by_user_month`, ties by login.

    Beside the score they keep the columns in ``more``.
    """
    top_users = top_per_group(
        totals, ["month"], [F.desc("total_score"), "username"], count
    )
    return top_users.select("month", "rank", "username", "total_score", *more)


def user_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring users of each month."""
    return monthly_leaders(user_monthly_scores(spark, data_dir))


def trailing_scores(scored_events: DataFrame, months: MonthRange) -> DataFrame:
    """Compute rolling 1-, 3- and 12-month scores for each month within a year after activity."""
    active = F.col("active")
    months_elapsed = F.col("month") - active
    return (
        scored_events.filter(has_username() & created_in_months(months))
        .groupBy("username", month_index("created_at").alias("active"))
        .agg(F.sum("event_score").alias("score"))
        # Repartition by user before the explode to avoid shuffling up to 12x as many rows.
        .repartition("username")
        .withColumn(
            "month",
            F.explode(
                F.sequence(active, F.least(active + 11, F.lit(months.last_index)))
            ),
        )
        .groupBy("username", "month")
        .agg(
            sum_if(months_elapsed == 0, "score").alias("month_score"),
            sum_if(months_elapsed < 3, "score").alias("score_3m"),
            F.sum("score").alias("score_12m"),
        )
        .withColumn("month", month_label(F.col("month")))
    )


def user_rolling_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rolling 3-month and 12-month scores, including inactive months."""
    data = Dataset(spark, data_dir)
    return trailing_scores(data.scored(), data.months)


def activity_streaks(events: DataFrame, months: MonthRange) -> DataFrame:
    """Summarise each user's streaks of consecutive active months: count, longest and current."""
    # Gaps and islands: the month index minus the row number is constant within a streak.
    run_id = F.col("month") - F.row_number().over(
        Window.partitionBy("username").orderBy("month")
    )
    streaks = (
        events.filter(has_username() & created_in_months(months))
        .select("username", month_index("created_at").alias("month"))
        .distinct()
        .withColumn("run", run_id)
        .groupBy("username", "run")
        .agg(F.min("month").alias("start"), F.count("*").cast("int").alias("length"))
    )
    start, length = F.col("start"), F.col("length")
    is_current = start + length - 1 == months.last_index
    return streaks.groupBy("username").agg(
        F.count("*").cast("int").alias("streak_count"),
        F.max(length).alias("longest_streak"),
        month_label(F.min_by(start, F.struct(-length, start))).alias("longest_start"),
        F.max(F.when(is_current, length).otherwise(0)).alias("current_streak"),
    )


def user_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's monthly streaks, to distinguish sustained from one-off activity."""
    data = Dataset(spark, data_dir)
    return activity_streaks(data.kept(), data.months)


def top_score_gains(
    scored_events: DataFrame, period: MonthRange, count: int = 100
) -> DataFrame:
    """Return the top ``count`` people by score gain in ``period`` over the previous period."""
    previous_period = period.shifted(-len(period.shards))
    order_by = [F.desc("gain"), F.asc("username")]
    top_users = (
        scored_events.filter(by_person() & created_before(period.end))
        .groupBy("username")
        .agg(
            sum_if(created_in_months(period), "event_score").alias("recent_score"),
            sum_if(created_in_months(previous_period), "event_score").alias(
                "earlier_score"
            ),
            F.bool_and(created_in_months(period)).alias("is_new"),
        )
        .withColumn("gain", F.expr("recent_score - earlier_score"))
        .filter("gain > 0")
        .orderBy(*order_by)
        .limit(count)
    )
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("rank")
    return top_users.select(
        rank, "username", "recent_score", "earlier_score", "gain", "is_new"
    )


def rising_talent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 people whose engagement grew most in the latest three months."""
    data = Dataset(spark, data_dir)
    return top_score_gains(data.scored(), data.months.latest(3))

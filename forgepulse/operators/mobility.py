"""Talent mobility over time: cohort retention, tier transitions and moves between owners."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import (
    by_person,
    has_username,
    is_code_contribution,
    repo_owner,
)
from forgepulse.functions.calendar import created_in_months, month_index, month_label
from forgepulse.functions.scoring import tier_name
from forgepulse.months import MonthRange
from forgepulse.operators.scoring import with_tier
from forgepulse.rules import TierLadder


def retention_by_cohort(events: DataFrame, months: MonthRange) -> DataFrame:
    """Compute monthly retention, with cohorts defined by each person's first active month."""
    active_counts = (
        events.filter(by_person() & created_in_months(months))
        .groupBy("username")
        # The set size is bounded by the number of months in the range.
        .agg(F.collect_set(month_index("created_at")).alias("months"))
        .select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .count()
    )
    cohort = F.col("cohort")
    month = F.col("month")
    counts_by_month = F.col("people")
    return (
        active_counts.groupBy("cohort")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "people"
            )
        )
        .withColumn("month", F.explode(F.sequence(cohort, F.lit(months.last_index))))
        .select(
            month_label(cohort).alias("cohort"),
            (month - cohort).alias("months_since"),
            counts_by_month[cohort].alias("cohort_size"),
            F.coalesce(counts_by_month[month], F.lit(0)).alias("active_people"),
        )
        .withColumn("retention", F.expr("active_people / cohort_size"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cohort retention for newcomers to AI projects."""
    data = Dataset(spark, data_dir)
    return retention_by_cohort(data.kept(), data.months)


def yearly_tier_transitions(
    events: DataFrame, tiers: TierLadder, months: MonthRange
) -> DataFrame:
    """Count users by their highest tier in each pair of consecutive calendar years in ``months``.

    A year without events has the tier ``NONE``, so new and churned users also count as
    transitions. ``share`` is relative to all users with the same year and starting tier.
    """
    first_year = months.first_index // 12
    last_year = months.last_index // 12
    year = F.year("created_at")
    yearly_max_ranks = [
        F.max(F.when(year == y, F.col("tier_rank")))
        for y in range(first_year, last_year + 1)
    ]
    transitions = (
        with_tier(
            events.filter(has_username() & year.between(first_year, last_year)), tiers
        )
        .groupBy("username")
        .agg(F.array(*yearly_max_ranks).alias("ranks"))
        .select("ranks", F.posexplode("ranks").alias("offset", "to_rank"))
        .withColumn("from_rank", F.expr("get(ranks, offset - 1)"))
        .filter("offset > 0 AND coalesce(from_rank, to_rank) IS NOT NULL")
        .groupBy(
            (F.col("offset") + first_year).alias("year"),
            tier_name("from_rank", tiers).alias("from_tier"),
            tier_name("to_rank", tiers).alias("to_tier"),
        )
        .agg(F.count("*").alias("user_count"))
    )
    from_tier_total = F.sum("user_count").over(Window.partitionBy("year", "from_tier"))
    return transitions.withColumn("share", F.col("user_count") / from_tier_total)


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year tier transitions, including new and churned users."""
    data = Dataset(spark, data_dir)
    return yearly_tier_transitions(data.kept(), data.ladder, data.months)


def yearly_owner_transitions(scored_events: DataFrame) -> DataFrame:
    """Count year-over-year changes in people's primary repository owner by contribution score."""
    primary_owners = (
        _contributions_by_owner_year(scored_events)
        .groupBy("username", "year")
        .agg(
            F.min_by("owner", F.struct(-F.col("score"), "owner")).alias("to_owner"),
            F.max("score").alias("score"),
        )
    )
    previous_year_window = (
        Window.partitionBy("username").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        primary_owners.withColumn(
            "from_owner", F.first("to_owner").over(previous_year_window)
        )
        .filter("from_owner <> to_owner")
        .groupBy("year", "from_owner", "to_owner")
        .agg(F.count("*").alias("people_count"), F.sum("score").alias("arriving_score"))
    )


def owner_talent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year contributor flows between owners of AI repositories."""
    return yearly_owner_transitions(Dataset(spark, data_dir).scored())


def yearly_owner_totals(scored_events: DataFrame) -> DataFrame:
    """Count total, new and year-over-year retained code contributors per owner and year."""
    last_active_year = F.lag("year").over(
        Window.partitionBy("owner", "username").orderBy("year")
    )
    return (
        _contributions_by_owner_year(scored_events)
        .withColumn("years_away", F.col("year") - last_active_year)
        .groupBy("owner", "year")
        .agg(
            F.count("*").alias("people_count"),
            F.count_if(F.isnull("years_away")).alias("new_people"),
            F.count_if(F.col("years_away") == 1).alias("retained_people"),
            F.sum("score").alias("total_score"),
        )
    )


def owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly contributor acquisition and retention for each owner of AI repositories."""
    return yearly_owner_totals(Dataset(spark, data_dir).scored())


def _contributions_by_owner_year(scored_events: DataFrame) -> DataFrame:
    return (
        scored_events.filter(
            by_person() & is_code_contribution() & F.col("created_at").isNotNull()
        )
        .groupBy(
            "username", F.year("created_at").alias("year"), repo_owner().alias("owner")
        )
        .agg(F.sum("event_score").alias("score"))
    )

"""Identify early adopters of a technology."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person, is_code_contribution
from forgepulse.functions.calendar import created_in_months, midnight
from forgepulse.functions.scoring import keywords_of
from forgepulse.months import MonthRange
from forgepulse.plans.lineage import materialize
from forgepulse.plans.ranking import median_of_standings, standings
from forgepulse.rules import Vocabulary

_MICROSECONDS_PER_DAY = 86_400e6


def compute_adoption_lead_times(
    matched_events: DataFrame,
    vocabulary: Vocabulary,
    months: MonthRange,
    early_percent: int = 10,
) -> DataFrame:
    """Return each user's adoption count, early-adopted keywords and mean lead time on those.

    A user adopts a keyword with their first code contribution to it within ``months``. An adoption
    is early if at most ``early_percent`` of the keyword's adopters, ties included, had adopted by
    then. Lead time is the number of days before the keyword's median adoption. Ranking avoids
    sorting all of a keyword's adopters in a single task.
    """
    # In microseconds, and negative so that the earliest adopter ranks highest.
    earliness = (midnight(months.start) - F.min("created_at")).cast(
        "decimal(18,6)"
    ) * 1_000_000
    adoptions = materialize(
        matched_events.filter(
            by_person() & is_code_contribution() & created_in_months(months)
        )
        .groupBy("username", "repo_name")
        .agg(F.min("created_at").alias("created_at"))
        .withColumn("keyword", F.explode(keywords_of("repo_name", vocabulary)))
        .groupBy("username", "keyword")
        .agg(earliness.cast("double").alias("earliness"))
    )
    rankings = materialize(standings(adoptions, ["keyword"], "earliness"))
    medians = rankings.groupBy("keyword").agg(
        median_of_standings("earliness").alias("median")
    )
    lead_times = (
        rankings.filter(
            F.expr("100 * (rows_above + holders)")
            <= early_percent * F.col("group_rows")
        )
        # Safe to broadcast: one row per keyword, and the vocabulary is bounded.
        .join(F.broadcast(medians), "keyword").withColumn(
            "lead", F.expr("earliness - median") / _MICROSECONDS_PER_DAY
        )
    )
    early_keyword = F.when(F.isnotnull("lead"), F.col("keyword"))
    return (
        adoptions.join(lead_times, ["keyword", "earliness"], "left")
        .groupBy("username")
        .agg(
            F.count("*").alias("adopted_count"),
            F.sort_array(F.collect_list(early_keyword)).alias("early_keywords"),
            F.avg("lead").alias("mean_lead_days"),
        )
    )


def early_adopters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report early adopters of emerging technologies and their lead times."""
    dataset = Dataset(spark, data_dir)
    return compute_adoption_lead_times(
        dataset.kept(), dataset.vocabulary, dataset.months
    )

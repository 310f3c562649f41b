"""Compute, validate and publish the dashboard's monthly headline metrics."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.errors import ReconciliationError
from forgepulse.functions.activity import is_bot, has_username
from forgepulse.functions.aggregates import sum_if
from forgepulse.functions.calendar import shard_in_months, shard_index
from forgepulse.months import STUDY_PERIOD, MonthRange
from forgepulse.operators.scoring import score_archive
from forgepulse.plans.lineage import materialize_with_metrics, release, scratch_folder
from forgepulse.rules import ScoringRules
from forgepulse.sources.tables import VersionedTable

_HEADLINES_SCHEMA = (
    "shard string, archive_rows bigint, kept_events bigint, kept_share double, total_score double, "
    "bot_score double, active_users bigint, new_users bigint, retained_users bigint"
)


def open_dashboard(spark: SparkSession, path: str) -> VersionedTable:
    """Open the dashboard table at ``path``, which has one row per shard."""
    return VersionedTable(spark, path, _HEADLINES_SCHEMA)


def monthly_headlines(archive: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute the AI event share, scores and user counts for each shard of ``archive``.

    A user is *new* in their first shard, and *retained* if they were active the previous month.
    """
    month_index = shard_index("shard")
    months_since_active = month_index - F.lag(month_index).over(
        Window.partitionBy("username").orderBy("shard")
    )
    engagement = (
        scored.groupBy("shard", "username")
        .agg(F.count("*").alias("events"), F.sum("event_score").alias("score"))
        .withColumn("months_away", months_since_active)
        .groupBy("shard")
        .agg(
            F.sum("events").alias("kept_events"),
            F.sum("score").alias("total_score"),
            sum_if(is_bot(), "score").alias("bot_score"),
            F.count("username").alias("active_users"),
            F.count_if(has_username() & F.isnull("months_away")).alias("new_users"),
            F.count_if(has_username() & (F.col("months_away") == 1)).alias(
                "retained_users"
            ),
        )
    )
    return (
        archive.groupBy("shard")
        .agg(F.count("*").alias("archive_rows"))
        .join(engagement, "shard", "left")
        .fillna(0)
        .withColumn("kept_share", F.expr("kept_events / archive_rows"))
    )


def publish_headlines(
    dashboard: VersionedTable,
    archive: DataFrame,
    rules: ScoringRules,
    months: MonthRange = STUDY_PERIOD,
) -> None:
    """Publish :func:`monthly_headlines` if the written scores sum to the total event score."""
    scored, metrics = materialize_with_metrics(
        score_archive(archive, rules, months).select(
            "shard", "username", "event_score"
        ),
        score=F.sum("event_score"),
    )

    def validate_total_score(staged: DataFrame) -> None:
        expected = metrics["score"] or 0
        actual = staged.agg(F.sum("total_score")).first()[0] or 0
        if not math.isclose(actual, expected):
            raise ReconciliationError(
                f"the months add up to {actual}, the events to {expected}"
            )

    dashboard.publish(
        monthly_headlines(archive.filter(shard_in_months(months)), scored),
        validate_total_score,
    )
    release(scored)


def dashboard_publish(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the monthly metrics to ``output`` or a scratch directory and read them back."""
    dataset = Dataset(spark, data_dir)
    dashboard = open_dashboard(spark, output or scratch_folder(spark, "dashboard"))
    publish_headlines(dashboard, dataset.archive(), dataset.rules, dataset.months)
    return dashboard.read()

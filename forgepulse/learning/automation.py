"""Detect automated accounts that lack the bot suffix.

Features combine the event type distribution with timing patterns typical of scripts: activity that
starts on the hour, and gaps between events that are whole minutes or repeat exactly.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import (
    EVENT_TYPE_GROUPS,
    by_person,
    has_username,
    has_event_type,
)
from forgepulse.functions.calendar import seconds_between
from forgepulse.learning.classifier import train, training_label, with_probability
from forgepulse.operators.scoring import flatten
from forgepulse.plans.lineage import materialize, scratch_folder

_EVENT_TYPE_GROUPS = {
    **EVENT_TYPE_GROUPS,
    "build": ("CheckRunEvent", "WorkflowRunEvent", "DeploymentEvent"),
}
_FEATURES = (
    "volume",
    "daily_volume",
    "whole_minute_pauses",
    "repeated_pauses",
    "starts_on_the_hour",
    *(f"{group}_share" for group in _EVENT_TYPE_GROUPS),
)
_HOUR_START_MINUTES = 3


def build_account_features(events: DataFrame) -> DataFrame:
    """Compute each user's ``event_count`` and features. Event gaps are measured per user-day."""
    day_window = Window.partitionBy("username", "day").orderBy("created_at")
    gap, event_count = F.col("pause"), F.sum("events")
    is_day_start = F.isnotnull("created_at") & F.isnull("previous")
    # Smooth each denominator by adding 1 so a single observation does not look like a pattern.
    gap_count = F.count(gap) + 1
    day_count = F.count_if(is_day_start) + 1
    return (
        events.filter(has_username())
        .groupBy("username", "created_at")
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(has_event_type(*types)).alias(group)
                for group, types in _EVENT_TYPE_GROUPS.items()
            ),
        )
        .withColumn("day", F.to_date("created_at"))
        .withColumn("previous", F.lag("created_at").over(day_window))
        .withColumn("pause", seconds_between("previous", "created_at"))
        .withColumn("pause_before", F.lag(gap).over(day_window))
        .groupBy("username")
        .agg(
            event_count.alias("event_count"),
            F.log10(event_count + 1).alias("volume"),
            F.log10(event_count / day_count + 1).alias("daily_volume"),
            (F.count_if(gap % 60 == 0) / gap_count).alias("whole_minute_pauses"),
            (F.count_if(gap == F.col("pause_before")) / gap_count).alias(
                "repeated_pauses"
            ),
            (
                F.count_if(
                    is_day_start & (F.minute("created_at") < _HOUR_START_MINUTES)
                )
                / day_count
            ).alias("starts_on_the_hour"),
            *(
                (F.sum(group) / event_count).alias(f"{group}_share")
                for group in _EVENT_TYPE_GROUPS
            ),
        )
    )


def detect_automation(
    events: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train on labelled accounts, save the model, and score all non-bot or labelled accounts."""
    username = F.col("login").alias("username")
    account_labels = labels.select(
        username, training_label("automated"), F.lit(True).alias("is_reviewed")
    )
    accounts = materialize(
        build_account_features(events)
        .join(account_labels, "username", "full")
        .filter(by_person() | F.col("is_reviewed"))
        .fillna(0)
    )
    train(accounts, _FEATURES, model_path)
    return with_probability(accounts, model_path).select(
        "username", "event_count", "probability"
    )


def automation_classifier(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict the probability that each unmarked account is automated, to filter talent lists.

    The model is saved to the new folder ``output``, by default a scratch folder.
    """
    dataset = Dataset(spark, data_dir)
    model_path = output or scratch_folder(spark, "automation-model")
    return detect_automation(
        flatten(dataset.archive()), dataset.table("account_labels"), model_path
    )

"""Predict user churn from AI projects.

The model trains on point-in-time feature snapshots, labelled by whether the user was subsequently
inactive. No data from the prediction period or later is used for features or training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person, is_code_contribution
from forgepulse.functions.aggregates import sum_if
from forgepulse.functions.calendar import created_before
from forgepulse.functions.literals import constant
from forgepulse.learning.classifier import train, with_probability
from forgepulse.months import MonthRange
from forgepulse.plans.lineage import materialize, scratch_folder

_SPANS_SCHEMA = "array<struct<age: int, recent: date, start: date, end: date>>"
_HALF_LIVES = (30, 120, 480)
_FEATURES = (
    "days_idle",
    "days_known",
    "recent_volume",
    "work_share",
    *(f"activity_{half_life}" for half_life in _HALF_LIVES),
)


def predict_churn(
    events: DataFrame,
    period: MonthRange,
    model_path: str,
    lookback_months: int = 6,
    training_periods: int = 4,
) -> DataFrame:
    """Predict each recently active user's probability of having no events in ``period``.

    Covers users active in the preceding ``lookback_months``. ``lapsed`` is the actual outcome, for
    evaluation. The model trains on the preceding ``training_periods`` periods of the same length.
    """
    periods = [
        period.shifted(-lag * len(period.shards)) for lag in range(training_periods + 1)
    ]
    snapshots = materialize(_build_feature_snapshots(events, periods, lookback_months))
    training_data = snapshots.filter("age > 0").withColumnRenamed("lapsed", "label")
    train(training_data, _FEATURES, model_path)
    predictions = with_probability(snapshots.filter("age = 0"), model_path)
    return predictions.select("username", "recent_events", "lapsed", "probability")


def lapse_prediction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict each recently active user's churn probability for the dataset's last quarter.

    The model is saved to the new folder ``output``, by default a scratch folder.
    """
    dataset = Dataset(spark, data_dir)
    model_path = output or scratch_folder(spark, "lapse-model")
    return predict_churn(dataset.kept(), dataset.months.latest(3), model_path)


def _build_feature_snapshots(
    events: DataFrame, periods: list[MonthRange], lookback_months: int
) -> DataFrame:
    """Build churn labels and features as of each period's start for recently active users."""
    period_bounds = [
        {
            "age": lag,
            "recent": str(period.shifted(-lookback_months).start),
            "start": str(period.start),
            "end": str(period.end),
        }
        for lag, period in enumerate(periods)
    ]
    days_ago = F.when(F.expr("day < start"), F.datediff("start", "day"))
    is_prior = F.expr("day < start")
    is_recent = F.expr("day >= recent AND day < start")
    return (
        events.filter(by_person() & created_before(periods[0].end))
        .groupBy("username", F.to_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_code_contribution()).alias("work"),
        )
        .select("*", F.inline(constant(period_bounds, _SPANS_SCHEMA)))
        .groupBy("username", "age")
        .agg(
            sum_if(is_recent, "events").alias("recent_events"),
            F.expr("NOT bool_or(day >= start AND day < end)").alias("lapsed"),
            F.log10(F.min(days_ago)).alias("days_idle"),
            F.log10(F.max(days_ago)).alias("days_known"),
            F.try_divide(sum_if(is_prior, "work"), sum_if(is_prior, "events")).alias(
                "work_share"
            ),
            *(
                F.log1p(F.sum(F.pow(0.5, days_ago / half_life))).alias(
                    f"activity_{half_life}"
                )
                for half_life in _HALF_LIVES
            ),
        )
        .filter("recent_events > 0")
        .withColumn("recent_volume", F.log10("recent_events"))
    )

"""Forecast each topic's monthly score by exponential smoothing with a shared growth rate.

A topic's *level* is the exponentially weighted mean of its past monthly scores. The smoothing
half-life and the monthly growth rate are chosen by grid search, backtesting on the full history of
all topics together because a single topic's series is too noisy. Recent errors are weighted most
heavily.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.calendar import created_in_months, month_index, month_label
from forgepulse.functions.literals import constant, create_literal_df
from forgepulse.functions.scoring import topic_name
from forgepulse.months import MonthRange
from forgepulse.operators.scoring import explode_topics
from forgepulse.plans.lineage import materialize
from forgepulse.rules import Vocabulary

_HALF_LIVES = [1.0, 2.0, 3.0, 4.0, 6.0, 9.0]
_MONTHLY_GROWTH_RATES = [rate / 100 for rate in range(-10, 21)]


def forecast_topics(
    scored: DataFrame,
    vocabulary: Vocabulary,
    months: MonthRange,
    horizon: int = 3,
    error_half_life: float = 12,
) -> DataFrame:
    """Forecast the last ``horizon`` of ``months`` from earlier months, alongside the actuals.

    During fitting, the weight of a backtest error halves every ``error_half_life`` months.
    """
    origin = months.last_index - horizon
    if origin < months.first_index:
        raise ValueError("a forecast needs at least one month of history")
    candidates = materialize(
        _build_forecast_candidates(
            _build_monthly_series(scored, vocabulary, months), origin, horizon
        )
    )
    backtests = candidates.filter(F.col("target") <= origin)
    recency_weight = F.pow(0.5, (origin - F.col("target")) / error_half_life)
    forecast = F.expr("level * pow(1 + growth, target - centre)")
    best_fit = (
        backtests.withColumn(
            "growth", F.explode(constant(_MONTHLY_GROWTH_RATES, "array<double>"))
        )
        .groupBy("half_life", "growth")
        .agg(
            F.round(F.sum(recency_weight * F.abs(forecast - F.col("actual"))), 3).alias(
                "error"
            )
        )
        .orderBy("error", F.abs("growth"), "growth", "half_life")
        .first()
    )
    half_life, growth = (
        (best_fit.half_life, best_fit.growth) if best_fit else (_HALF_LIVES[0], 0.0)
    )
    return (
        candidates.filter(
            (F.col("month") == origin) & (F.col("half_life") == half_life)
        )
        .withColumn("growth", F.lit(growth))
        .select(
            topic_name(F.col("topic_id"), vocabulary).alias("topic"),
            month_label(F.col("target")).alias("month"),
            F.col("actual").alias("actual_score"),
            forecast.alias("forecast_score"),
        )
    )


def topic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's engagement one quarter ahead, alongside the actual scores."""
    dataset = Dataset(spark, data_dir)
    return forecast_topics(dataset.scored(), dataset.rules.vocabulary, dataset.months)


def _build_monthly_series(
    scored: DataFrame, vocabulary: Vocabulary, months: MonthRange
) -> DataFrame:
    """Return the ``score`` per topic and month, filling inactive months with zero."""
    topics = [{"topic_id": topic_id} for topic_id in vocabulary.topic_names]
    month_spine = create_literal_df(
        scored.sparkSession, topics, "topic_id bigint"
    ).withColumn(
        "month",
        F.explode(F.sequence(F.lit(months.first_index), F.lit(months.last_index))),
    )
    totals = (
        explode_topics(scored.filter(created_in_months(months)), vocabulary)
        .groupBy("topic_id", month_index("created_at").alias("month"))
        .agg(F.sum("event_score").alias("score"))
    )
    return month_spine.join(totals, ["topic_id", "month"], "left").fillna(0)


def _build_forecast_candidates(
    series: DataFrame, origin: int, horizon: int
) -> DataFrame:
    """Compute each month's ``level`` and weighted mean month (``centre``) for every half-life.

    Emits one row per ``target`` month up to ``horizon`` months ahead, with its ``actual`` score.
    """
    window = Window.partitionBy("topic_id", "half_life").orderBy("month")
    weight = F.pow(0.5, (origin - F.col("month")) / F.col("half_life"))

    def ewma(column: str) -> Column:
        return F.sum(weight * F.col(column)).over(window) / F.sum(weight).over(window)

    return (
        series.withColumn(
            "half_life", F.explode(constant(_HALF_LIVES, "array<double>"))
        )
        .withColumns(
            {
                "level": ewma("score"),
                "centre": ewma("month"),
                "coming": F.collect_list("score").over(window.rowsBetween(1, horizon)),
            }
        )
        .select("*", F.posexplode("coming").alias("offset", "actual"))
        .withColumn("target", F.expr("month + offset + 1"))
        .drop("coming", "offset", "score")
    )

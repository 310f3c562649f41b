"""User activity by hour of day, a proxy for time zone when a profile does not provide one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person


def busiest_hours(events: DataFrame, span_hours: int = 8) -> DataFrame:
    """Return the UTC start hour and activity share of each user's busiest ``span_hours`` window.

    Each hour counts once per day regardless of event volume, so a single burst cannot dominate.
    Every user with a timestamped event gets a row, and ``active_hours`` gives the sample size. Ties
    are broken by the earliest start hour.
    """
    if not 1 <= span_hours <= 24:
        raise ValueError("a span must last from 1 to 24 hours")
    covered_hours = F.col("covered")
    return (
        events.filter(by_person() & F.isnotnull("created_at"))
        .groupBy("username", F.hour("created_at").alias("hour"))
        .agg(F.count_distinct(F.to_date("created_at")).alias("days"))
        .repartition("username")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(span_hours - 1))))
        .groupBy("username", F.expr("pmod(hour - offset, 24)").alias("start"))
        .agg(F.sum("days").alias("covered"))
        .groupBy("username")
        .agg(
            # Each active hour is counted in ``span_hours`` overlapping windows.
            (F.sum(covered_hours) / span_hours).cast("bigint").alias("active_hours"),
            F.min_by("start", F.struct(-covered_hours, "start")).alias("start_hour"),
            (F.max(covered_hours) * span_hours / F.sum(covered_hours)).alias(
                "span_share"
            ),
        )
    )


def user_working_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the eight-hour UTC window in which each user is most active on AI projects."""
    return busiest_hours(Dataset(spark, data_dir).kept())

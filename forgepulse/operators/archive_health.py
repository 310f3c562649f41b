"""Data quality checks on the archive, to run before relying on any score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.calendar import (
    created_in_months,
    midnight,
    month_index,
    shard_index,
)
from forgepulse.months import MonthRange
from forgepulse.operators.scoring import flatten
from forgepulse.plans.lineage import materialize


def summarise_shard_quality(archive: DataFrame) -> DataFrame:
    """Summarise each shard's rows, distinct events, nulls, late and early rows, and time range."""
    shard_month = shard_index("shard")
    event_month = month_index("created_at")
    return (
        flatten(archive)
        .groupBy("shard")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_count"),
            F.count_if(F.isnull("username")).alias("no_login"),
            F.count_if(F.isnull("event_type")).alias("no_type"),
            F.count_if(F.isnull("repo_name")).alias("no_repo"),
            F.count_if(F.isnull("created_at")).alias("no_time"),
            F.count_if(event_month < shard_month).alias("late_rows"),
            F.count_if(event_month > shard_month).alias("early_rows"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size and data quality metrics for every monthly shard."""
    return summarise_shard_quality(Dataset(spark, data_dir).archive())


def find_outages(
    archive: DataFrame, deliveries: DataFrame, months: MonthRange, min_hours: int = 6
) -> DataFrame:
    """Find archive gaps of at least ``min_hours`` clock hours and count events delivered for each.

    The archive is reduced to its distinct active hours. These, the gaps and the hours in them
    are bounded by the calendar, at under 9,000 a year, regardless of event volume.
    """
    hour_count = (months.end - months.start).days * 24
    day_offset = F.datediff(F.to_date("created_at"), F.lit(months.start))
    hour_offset = (day_offset * 24 + F.hour("created_at")).alias("hour")
    # Add sentinel hours just outside the period so that gaps at either end are detected.
    active_hours_expr = (
        f"concat(array(-1), sort_array(collect_set(hour)), array({hour_count})) AS busy"
    )
    gaps = materialize(
        archive.filter(created_in_months(months))
        .select(hour_offset)
        .distinct()
        .selectExpr(active_hours_expr)
        .selectExpr(
            "inline(arrays_zip(busy, slice(busy, 2, size(busy)))) AS (previous, end)"
        )
        .selectExpr("previous + 1 AS start", "end")
        .filter(F.expr("end - start") >= min_hours)
    )
    gap_hours = gaps.selectExpr("start", "explode(sequence(start, end - 1)) AS hour")
    delivered_counts = (
        deliveries.filter(~F.col("withdrawn") & created_in_months(months))
        .select("event_id", hour_offset)
        .join(F.broadcast(gap_hours), "hour")
        .groupBy("start")
        .agg(F.count_distinct("event_id").alias("events"))
    )
    return gaps.join(delivered_counts, "start", "left").select(
        F.timestamp_add("HOUR", "start", midnight(months.start)).alias("gap_start"),
        F.timestamp_add("HOUR", "end", midnight(months.start)).alias("gap_end"),
        F.expr("bigint(end - start)").alias("hours"),
        F.coalesce("events", F.lit(0)).alias("delivered_events"),
    )


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages that lower monthly scores and how many events were later delivered for each."""
    dataset = Dataset(spark, data_dir)
    return find_outages(
        dataset.archive(), dataset.table("event_deliveries"), dataset.months
    )

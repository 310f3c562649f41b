"""Aggregate expressions shared across reports. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def share_if(condition: Column) -> Column:
    """Return the fraction of a group's rows matching ``condition``, treating null as false."""
    return F.avg(F.when(condition, 1.0).otherwise(0.0))


def score_totals() -> tuple[Column, Column]:
    """Return the ``event_count`` and ``total_score`` aggregates for scored events."""
    return F.count("*").alias("event_count"), F.sum("event_score").alias("total_score")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name, to roll up partial totals."""
    return [F.sum(column).alias(column) for column in columns]

"""Build validity periods (SCD Type 2) from repeated observations of a changing value.

A *run* is a sequence of consecutive observations of a key with the same value. On most days a key
has a single value, which is aggregated to one row before the shuffle. Only days with multiple
values are sorted row by row, one day per window partition, and the runs are then numbered from one
summary row per day. No task ever sorts all observations of a hot key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.plans.lineage import materialize, release

_KEY_DAY = ["key", "day"]


def build_validity_periods(
    df: DataFrame, key: str, value_col: str, time_col: str, tiebreaker_col: str
) -> DataFrame:
    """Return one row per run: key, 1-based ``version``, value, ``valid_from`` and ``valid_to``.

    Observations are ordered by ``time_col``, ``tiebreaker_col`` and ``value_col``; rows with a null
    in any of these or in ``key`` are dropped. Reverting to an earlier value starts a new run, and
    the last run has a null ``valid_to``.
    """
    observations_df = (
        df.select(key, value_col, time_col, tiebreaker_col)
        .toDF("key", "value", "at", "tie")
        .dropna()
    )
    runs_df = _runs_within_days(observations_df.withColumn("day", F.to_date("at")))
    continuation_offset = F.col("continues").cast("int")
    return (
        runs_df.join(_link_adjacent_days(runs_df), _KEY_DAY)
        .filter(F.col("position") > continuation_offset)
        .select(
            F.col("key").alias(key),
            (F.col("earlier_runs") + F.col("position") - continuation_offset)
            .cast("int")
            .alias("version"),
            F.col("value").alias(value_col),
            "valid_from",
            F.coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )


def _runs_within_days(observations_df: DataFrame) -> DataFrame:
    """Return runs per key and day, numbered by ``position``. Each day's last run is open-ended."""
    daily_df = materialize(
        observations_df.groupBy(*_KEY_DAY, "value")
        .agg(F.min("at").alias("valid_from"))
        .groupBy(*_KEY_DAY)
        .agg(
            (F.count("*") > 1).alias("is_mixed"),
            F.min("value").alias("value"),
            F.min("valid_from").alias("valid_from"),
        )
    )
    single_value_df = (
        daily_df.filter("NOT is_mixed")
        .drop("is_mixed")
        .withColumn("position", F.lit(1))
    )
    day_window = Window.partitionBy(*_KEY_DAY).orderBy("at", "tie", "value")
    multi_value_df = (
        observations_df.join(
            materialize(daily_df.filter("is_mixed")), _KEY_DAY, "left_semi"
        )
        .distinct()
        .withColumn("value_before", F.lag("value").over(day_window))
        .filter("value IS DISTINCT FROM value_before")
        .select(
            *_KEY_DAY,
            "value",
            F.col("at").alias("valid_from"),
            F.row_number().over(day_window).alias("position"),
            F.lead("at").over(day_window).alias("valid_to"),
        )
    )
    runs_df = materialize(
        multi_value_df.unionByName(single_value_df, allowMissingColumns=True)
    )
    release(daily_df)
    return runs_df


def _link_adjacent_days(runs_df: DataFrame) -> DataFrame:
    """Return the continuation flag, prior run count and next change for each day with a new run."""
    is_first_run = F.col("position") == 1
    is_last_run = F.col("valid_to").isNull()
    daily_df = (
        runs_df.filter(is_first_run | is_last_run)
        .groupBy(*_KEY_DAY)
        .agg(
            F.min_by(F.struct("value", "valid_from", "valid_to"), "position").alias(
                "opening"
            ),
            F.max_by("value", "position").alias("closing_value"),
            F.max("position").alias("runs"),
        )
    )
    asc_window = Window.partitionBy("key").orderBy("day")
    desc_window = Window.partitionBy("key").orderBy(F.desc("day"))
    later_days_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = F.col("opening.value").eqNullSafe(
        F.lag("closing_value").over(asc_window)
    )
    first_change = F.expr("if(continues, opening.valid_to, opening.valid_from)")
    return (
        daily_df.withColumn("continues", is_continuation)
        .withColumn("new_runs", F.expr("runs - int(continues)"))
        .filter("new_runs > 0")
        .select(
            *_KEY_DAY,
            "continues",
            (F.sum("new_runs").over(asc_window) - F.col("new_runs")).alias(
                "earlier_runs"
            ),
            F.min(first_change).over(later_days_window).alias("next_change"),
        )
    )

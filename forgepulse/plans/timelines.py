"""Order-dependent transformations per key, partitioned by calendar day to handle skew.

Sorting all rows of a key in one task fails when a single account produces a third of the events.
Each function first applies a window per key and day, and then combines the daily summaries, whose
count is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.functions.calendar import day_index


def totals_as_of(
    facts_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    state_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum the ``measures`` of ``facts_df`` by key, ``day`` and the state as of each fact's time.

    Both inputs have ``key`` and a timestamp ``at``. ``changes_df`` has one row per key and time,
    with the non-null state effective from then on. Facts before the first change get a null state.
    """
    totals_df = facts_df.groupBy(key, "at").agg(*sum_columns(*measures))
    timeline_df = totals_df.unionByName(changes_df, allowMissingColumns=True)
    day_window = Window.partitionBy(key, "_day").orderBy(
        "at", F.col(state_col).isNull()
    )
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_state = F.last(state_col, ignorenulls=True)
    has_facts = F.col(measures[0]).isNotNull()
    daily_df = (
        timeline_df.withColumn("_day", day_index("at"))
        .withColumns(
            {
                "_held": latest_state.over(running_window),
                "_closing": latest_state.over(full_day_window),
            }
        )
        .groupBy(key, "_day", "_held", "_closing")
        .agg(*sum_columns(*measures))
        .filter(has_facts | (F.col("_held") == F.col("_closing")))
    )
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_state = F.last("_closing", ignorenulls=True).over(prior_days_window)
    return daily_df.select(
        key,
        F.date_from_unix_date("_day").alias("day"),
        F.coalesce("_held", prior_state).alias(state_col),
        *measures,
    ).filter(has_facts)


def merge_spans(
    spans_df: DataFrame, key: str, max_gap: timedelta, measures: Sequence[str]
) -> DataFrame:
    """Merge each key's spans (``started_at``, ``ended_at``) that are at most ``max_gap`` apart."""

    def merge_by_keys(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("started_at")
        max_prior_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "_after_gap", F.col("started_at") > max_prior_end + F.lit(max_gap)
            )
            .withColumn("_span", F.count_if("_after_gap").over(window))
            .groupBy(*keys, "_span")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *sum_columns(*measures),
            )
            .drop("_span")
        )

    daily_df = merge_by_keys(
        spans_df.withColumn("_day", day_index("started_at")), key, "_day"
    )
    return merge_by_keys(daily_df, key)


def funnel_times(
    events_df: DataFrame, keys: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    """Return the first time each key reaches each funnel step, at or after the previous step.

    ``events_df`` has ``keys``, a ``step`` name and a timestamp ``at``. The result has one row per
    key that reaches the first step, and one timestamp column per step, null after drop-off.
    """

    def add_step_times(
        df: DataFrame, partition_cols: Sequence[str], step_cols: dict[str, str]
    ) -> DataFrame:
        is_eligible = F.lit(True)
        for step, time_col in step_cols.items():
            step_time = F.when((F.col("step") == step) & is_eligible, F.col("at"))
            df = df.withColumn(
                time_col, F.min(step_time).over(Window.partitionBy(*partition_cols))
            )
            is_eligible = F.col("at") >= F.col(time_col)
        return df

    # A key can start a day at any step, so keep only rows that advance the funnel from one of them.
    daily_df = (
        events_df.select(*keys, "step", "at")
        .distinct()
        .withColumn("_day", day_index("at"))
    )
    is_candidate = F.lit(False)
    for start_index in range(len(steps)):
        step_cols = {
            step: f"_{step}_from_{start_index}" for step in steps[start_index:]
        }
        daily_df = add_step_times(daily_df, [*keys, "_day"], step_cols)
        for step, time_col in step_cols.items():
            is_candidate |= (F.col("step") == step) & (F.col("at") == F.col(time_col))
    return (
        add_step_times(
            daily_df.filter(is_candidate), keys, {step: step for step in steps}
        )
        .filter(F.col(steps[0]).isNotNull())
        .select(*keys, *steps)
        .distinct()
    )


def consecutive_pairs(events_df: DataFrame, key: str, item_col: str) -> DataFrame:
    """Pair each item with the ``next_item`` for the same key, ordered by the timestamp ``at``.

    Items are deduplicated to their first occurrence per key and day. ``item_col`` breaks ties.
    """
    day_window = Window.partitionBy(key, "_day").orderBy("at", item_col)
    visits_df = (
        events_df.groupBy(key, day_index("at").alias("_day"), item_col)
        .agg(F.min("at").alias("at"))
        .withColumn("next_item", F.lead(item_col).over(day_window))
        .withColumn(
            "_inner",
            F.lag(item_col).over(day_window).isNotNull() & F.isnotnull("next_item"),
        )
    )
    # The first and last rows of all days share a partition; other rows stay partitioned by day.
    cross_day_window = Window.partitionBy(
        key, F.expr("if(_inner, _day, NULL)")
    ).orderBy("at", item_col)
    next_item = F.coalesce("next_item", F.lead(item_col).over(cross_day_window))
    return visits_df.select(key, item_col, next_item.alias("next_item")).filter(
        "next_item IS NOT NULL"
    )

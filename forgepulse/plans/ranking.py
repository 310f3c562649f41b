"""Compute ranks, medians and row numbers without processing a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.literals import constant
from forgepulse.plans.lineage import materialize
from forgepulse.session import shuffle_partitions

Order = Sequence[Column | str]

# Values in the same bucket are within about 0.4% of each other.
_BUCKETS_PER_LOG_UNIT = 256
# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, with a 1-based ``rank``.

    Spark also applies limits of up to 1,000 before the shuffle, which prunes skewed groups early.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def standings(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute descending rank statistics for each distinct, non-null value in each group.

    In addition to ``extra_aggs``, each row has the number of rows with this value (``holders``),
    the count and sum of all higher values (``rows_above``, ``sum_above``) and the count and sum
    for the whole group (``group_rows``, ``group_sum``).

    Ties are aggregated first. Running totals are then computed within narrow logarithmic buckets,
    so a group's only serial step is over its bucket totals, of which there are a few thousand for
    any range of values. ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    signed_log = F.signum(value_col) * F.log1p(F.abs(value_col))
    value_counts_df = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("holders"), *extra_aggs)
        .withColumn("_band", F.floor(signed_log * _BUCKETS_PER_LOG_UNIT))
        .withColumn("_sum", F.col("holders") * F.col(value_col))
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_totals_df = (
        value_counts_df.groupBy(*group_cols, "_band")
        .agg(F.sum("holders").alias("holders"), F.sum("_sum").alias("_sum"))
        .select(
            *group_cols,
            "_band",
            _sum_preceding("holders", group_cols, "_band").alias("rows_above"),
            _sum_preceding("_sum", group_cols, "_band").alias("sum_above"),
            F.sum("holders").over(group_window).alias("group_rows"),
            F.sum("_sum").over(group_window).alias("group_sum"),
        )
    )
    bucket_keys = [*group_cols, "_band"]
    return (
        value_counts_df.join(bucket_totals_df, bucket_keys)
        .withColumns(
            {
                "rows_above": F.col("rows_above")
                + _sum_preceding("holders", bucket_keys, value_col),
                "sum_above": F.col("sum_above")
                + _sum_preceding("_sum", bucket_keys, value_col),
            }
        )
        .drop("_band", "_sum")
    )


def median_of_standings(value_col: str) -> Column:
    """Aggregate a group's :func:`standings` to its exact median, averaging the middle values."""

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("rows_above") < position, F.col(value_col)))

    midpoint = (F.col("group_rows") + 1) / 2
    return (value_at(F.floor(midpoint)) + value_at(F.ceil(midpoint))) / 2


def sort_globally(df: DataFrame, order: Order) -> DataFrame:
    """Sort all rows, reading ``df`` once and spreading ties across tasks.

    A range sort evaluates its input twice, the first time to sample it. Shuffling the input first
    lets both passes read the shuffle output instead of repeating an expensive scan. The input
    partition ID also acts as a tiebreaker, so equal rows can span several range partitions.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionById(shuffle_partitions(df.sparkSession), "_origin")
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def number_rows(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Prepend ``output_col`` with consecutive, 1-based row numbers by ``order``.

    Rows are numbered within each range partition, and only partition sizes are collected to compute
    offsets. The partitions are materialized first so that task retries cannot change them.
    """
    sorted_df = materialize(
        sort_globally(df, order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id() % (1 << _ROW_BITS),
            }
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.get(constant(list(offsets), "array<bigint>"), "_range")
    return sorted_df.select((offset + F.col("_row")).alias(output_col), *df.columns)


def _sum_preceding(value_col: str, group_cols: Sequence[str], order_col: str) -> Column:
    desc_window = Window.partitionBy(*group_cols).orderBy(F.desc(order_col))
    running_sum = F.sum(value_col).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(running_sum, F.lit(0))

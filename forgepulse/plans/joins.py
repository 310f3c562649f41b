"""Skew-resistant joins that salt hot keys to spread their rows across tasks.

Most joins of two materialized tables can leave skew to adaptive query execution (AQE). However, AQE
detects skew from shuffle sizes in bytes, so it misses highly compressible duplicate rows, tables
that reuse their partitioning across many joins, and joins where only the output is skewed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.session import shuffle_partitions

# A hot key holds at least 1/N of the rows, so N bounds both the hot key and salt bucket counts.
_MAX_SALT_BUCKETS = 1000
_SAMPLE_ROWS = 200_000
_SAMPLE_ROWS_PER_HOT_KEY = 50
_ROWS_PER_TASK = 50_000
_ROWS_PER_TILE = 500
_SALT_BUCKETS_PER_TASK = 8


def hot_keys(
    df: DataFrame,
    key: str,
    total_rows: int | None = None,
    min_rows: int = _ROWS_PER_TASK,
) -> list:
    """Return keys with more than ``min_rows`` rows and 0.1% of a stored table's ``total_rows``.

    Counts are estimated from a sample, since errors only affect performance. If ``total_rows`` is
    omitted, return the 1,000 most frequent keys above ``min_rows``, which avoids a full count.
    """
    if total_rows is None:
        candidates_df = _estimate_hot_keys(
            df, key, min_rows, _SAMPLE_ROWS_PER_HOT_KEY / min_rows
        )
        hot_keys_df = candidates_df.orderBy(F.desc("count")).limit(_MAX_SALT_BUCKETS)
    elif total_rows > min_rows:
        hot_keys_df = _estimate_hot_keys(
            df,
            key,
            max(min_rows, total_rows / _MAX_SALT_BUCKETS),
            _SAMPLE_ROWS / total_rows,
        )
    else:
        return []
    return [row[key] for row in hot_keys_df.collect()]


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, skewed_keys: list, how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the rows of ``skewed_keys`` round-robin.

    ``df`` should be read from files, whose fixed row order keeps salts stable across task retries.
    """
    num_buckets = _salt_bucket_count(
        key, skewed_keys, shuffle_partitions(df.sparkSession)
    )
    salted_df = df.withColumn(
        "_lane", (F.monotonically_increasing_id() % num_buckets).cast("int")
    )
    return salted_df.join(
        _replicate_across_salts(lookup_df, num_buckets), [key, "_lane"], how
    ).drop("_lane")


def spread_join(df: DataFrame, lookup_df: DataFrame, key: str, by: str) -> DataFrame:
    """Inner join with ``lookup_df`` (one row per key) without having to identify hot keys.

    Every key is salted by the hash of ``by``, and each lookup row is replicated only to the salt
    buckets that need it. ``df`` is read twice, so it should be materialized.
    """
    # Buckets are hashed to tasks, so several per task are needed to balance the load.
    num_buckets = min(
        _SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession), _MAX_SALT_BUCKETS
    )
    salted_df = df.withColumn("_lane", F.pmod(F.xxhash64(by), F.lit(num_buckets)))
    replicated_df = salted_df.select(key, "_lane").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_lane"]).drop("_lane")


@contextmanager
def repeated_join(
    links: DataFrame, key: str, rows_per_task: int = _ROWS_PER_TASK
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the distinct ``links`` with a table that has one row per ``key``.

    The links are salted, partitioned, sorted and cached once, so each join shuffles only the other
    table. ``links`` should be materialized: lost cache blocks are recomputed from it.
    """
    total_rows = links.count()
    num_partitions = min(
        shuffle_partitions(links.sparkSession), total_rows // rows_per_task + 2
    )
    num_buckets = _salt_bucket_count(
        key, hot_keys(links, key, total_rows, rows_per_task), num_partitions
    )
    salted_df = (
        _add_salt(links, num_buckets)
        .repartition(num_partitions, key, "_lane")
        .sortWithinPartitions(key, "_lane")
        .persist()
    )
    try:
        yield lambda lookup_df: salted_df.join(
            _replicate_across_salts(lookup_df, num_buckets), [key, "_lane"]
        ).drop("_lane")
    finally:
        salted_df.unpersist()


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Run a many-to-many join on ``key``, splitting the output of each large key across tasks.

    ``size_col`` holds the approximate number of left rows per key and must be equal on both sides.
    """
    num_partitions = shuffle_partitions(left_df.sparkSession)
    num_buckets = F.least(
        F.ceil(F.col(size_col) / _ROWS_PER_TILE), F.lit(num_partitions)
    ).cast("int")
    # Set the partition count explicitly, or AQE would coalesce the small input partitions.
    salted_df = _add_salt(left_df, num_buckets).repartition(
        num_partitions, key, "_lane"
    )
    replicated_df = (
        _replicate_across_salts(right_df, num_buckets)
        .drop(size_col)
        .repartition(num_partitions, key, "_lane")
    )
    return salted_df.join(replicated_df, [key, "_lane"]).drop("_lane")


def _estimate_hot_keys(
    df: DataFrame, key: str, row_threshold: float, fraction: float
) -> DataFrame:
    """Return keys estimated to exceed ``row_threshold`` rows, with their sample ``count``."""
    fraction = min(1.0, fraction)
    counts_df = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return counts_df.filter(F.col("count") > row_threshold * fraction)


def _salt_bucket_count(key: str, skewed_keys: list, num_partitions: int) -> Column:
    is_skewed = F.when(F.isnull(key), None in skewed_keys).otherwise(
        F.col(key).isin(skewed_keys)
    )
    return F.when(is_skewed, min(num_partitions, _MAX_SALT_BUCKETS)).otherwise(1)


def _add_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    """Salt each row by a hash of its content, so that task retries are deterministic."""
    return df.withColumn(
        "_lane", F.pmod(F.xxhash64(*df.columns), num_buckets).cast("int")
    )


def _replicate_across_salts(df: DataFrame, num_buckets: Column) -> DataFrame:
    return df.withColumn("_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1)))

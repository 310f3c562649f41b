"""Shared helpers for corpus jobs: table loading, row keys and disk usage settings."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import shuffle_partitions, temporary_settings

_COPIES_PER_CHUNK = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key(*content_cols: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``content_cols`` for joining results back to rows.

    Unlike the id alone, the key matches when the id is null and distinguishes rows sharing an id.
    """
    digest = F.xxhash64("doc_id", *(F.xxhash64(name) for name in content_cols))
    # Match the type read back from Parquet, otherwise a join adds a cast and an extra shuffle.
    return F.struct("doc_id", digest).cast("struct<doc_id: long, digest: long>")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def replicate_rows(df: DataFrame, count_col: str, key: Column) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based copy index.

    A row's copies are generated in chunks spread across tasks. ``key`` identifies each row.
    """
    chunk_start = unique_column_name(df, "first")
    chunk_end = F.least(F.col(chunk_start) + _COPIES_PER_CHUNK - 1, count_col)
    return (
        df.withColumn(
            chunk_start,
            F.explode(F.sequence(F.lit(1), count_col, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(shuffle_partitions(df.sparkSession), chunk_start, key)
        .withColumn(count_col, F.explode(F.sequence(chunk_start, chunk_end)))
        .drop(chunk_start)
    )


def limit_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd compression and shuffle file cleanup for corpus-sized steps.

    Materialized steps are never recomputed, so their shuffle files are not needed to recover from
    executor loss.
    """
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return temporary_settings(spark, settings)

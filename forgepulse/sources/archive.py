"""Readers for the event archive, stored as Parquet in monthly shards."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources import schemas


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all monthly shards into one DataFrame, with ``shard`` as a string column.

    ``path`` holds either ``shard=yyyyMM`` partition directories, which allow partition pruning, or
    Parquet files that contain a ``shard`` column.
    """
    return spark.read.schema(schemas.ARCHIVE).parquet(path)


def stream_archive(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream archive files as they arrive in the directory ``path``.

    Leave ``files_per_batch`` unset for consumers that need each shard in a single micro-batch.
    """
    return _read_parquet_stream(spark, path, schemas.ARCHIVE, files_per_batch)


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Stream files of late events, corrections and retractions as they arrive in ``path``."""
    return _read_parquet_stream(
        spark, path, schemas.INPUT_TABLES["event_deliveries"], files_per_batch
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)

"""Read and parse raw activity feed dumps: plain or gzipped JSON Lines, one event per line."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.calendar import EPOCH, midnight, shard_of
from forgepulse.functions.strict_json import with_json_object

_LINE_SCHEMA = "line string"
_HUGE_GZIP_BYTES = 64 << 20
_RAW_EVENT_SCHEMA = (
    "id string, type string, actor struct<id: bigint, login: string>, "
    "repo struct<id: bigint, name: string>, org struct<id: bigint, login: string>, "
    "payload string, created_at string"
)
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def read_dumps(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read dumps from one or more paths, returning each ``line`` with its ``file_name``."""
    return _repartition_large_files(
        spark.read.schema(_LINE_SCHEMA).text(path, lineSep="\n")
    )


def stream_dumps(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream dumps as they arrive in ``path``, with the same schema as :func:`read_dumps`."""
    reader = spark.readStream.schema(_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _repartition_large_files(reader.text(path, lineSep="\n"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into either an archive ``event`` or a rejection ``reason``.

    A valid line is a single JSON object with a valid ISO 8601 ``created_at``, which is converted to
    UTC and determines the shard. Other fields are set to null if missing or malformed.
    """
    reason = (
        F.when(F.col("line").rlike(r"\A[ \t]*\z"), "blank")
        .when(F.isnull("raw"), "malformed")
        .when(F.isnull("raw.created_at"), "undated")
        .when(F.isnull("created_at"), "bad_date")
    )
    event = F.struct(
        F.expr("try_cast(raw.id AS bigint)").alias("event_id"),
        *(f"raw.{field}" for field in ("type", "actor", "repo", "org", "payload")),
        "created_at",
        shard_of("created_at").alias("shard"),
    )
    return (
        with_json_object(lines, "line", "raw", _RAW_EVENT_SCHEMA)
        .withColumn("created_at", _parse_utc_timestamp(F.col("raw.created_at")))
        .withColumn("reason", reason)
        .select(
            "file_name",
            F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
            "reason",
            F.when(F.isnull("reason"), event).alias("event"),
        )
    )


def select_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the valid events from :func:`parse_lines` as archive rows."""
    return parsed_df.filter("reason IS NULL").select("event.*")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name``, raw ``line`` and ``reason`` for lines :func:`parse_lines` rejected."""
    return parsed_df.filter("reason IS NOT NULL").drop("event")


@contextmanager
def split_lines(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse ``lines`` once and yield the valid events and the rejected lines."""
    parsed_df = parse_lines(lines).persist(StorageLevel.DISK_ONLY)
    try:
        yield select_valid_events(parsed_df), select_rejected_lines(parsed_df)
    finally:
        parsed_df.unpersist()


def _repartition_large_files(lines: DataFrame) -> DataFrame:
    """Add ``file_name`` and rebalance the lines of large gzip files across partitions.

    Gzip files are not splittable, but parsing is most of the work and can run in parallel. Both
    branches prune files by their metadata, so each file is still read only once.
    """
    file_name = F.col("_metadata.file_name")
    file_size = F.col("_metadata.file_size")
    is_large_gzip = file_name.endswith(".gz") & (file_size > _HUGE_GZIP_BYTES)
    large_gzip_df, other_df = (
        lines.filter(predicate).select(file_name, "line")
        for predicate in (is_large_gzip, ~is_large_gzip)
    )
    return other_df.union(large_gzip_df.hint("rebalance"))


def _parse_utc_timestamp(text: Column) -> Column:
    timestamp = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), midnight(EPOCH))

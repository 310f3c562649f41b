"""Spark session setup and configuration. Externally created sessions are also supported."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing ten years of monthly partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording the Python call site of every column expression slows plan building down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("forgepulse").config(map=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

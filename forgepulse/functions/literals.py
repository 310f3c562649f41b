"""Embed small Python collections in a query plan as literals."""

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant(value: list | dict, data_type: str) -> Column:
    """Convert a nested list or dict to one ``data_type`` literal, parsed once at planning time."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def constant_map(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Convert a small mapping with any key type to a single map literal."""
    keys = constant(list(entries), f"array<{key_type}>")
    return F.map_from_arrays(
        keys, constant(list(entries.values()), f"array<{value_type}>")
    )


def map_lookup(key: Column, entries: dict[str, object], value_type: str) -> Column:
    """Look up ``key`` in the non-empty mapping ``entries``, returning null if it is missing.

    Spark map lookups are linear scans, so the entries are hash-bucketed by CRC32, which gives the
    same result in Python and Spark.
    """
    buckets: list[dict] = [{} for _ in entries]
    for entry_key, value in entries.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_index = (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    return constant(buckets, f"array<map<string, {value_type}>>")[bucket_index][key]


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few rows, such as a keyword list, without using a Python worker."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(F.inline(constant(rows, f"array<struct<{schema}>>")))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], schema).limit(0)

"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized table survives executor loss, is computed only once, and truncates the lineage of an
iterative job. It also has a known size and no inherited partitioning, so Spark broadcasts it in a
join only if it really is small, and can otherwise apply adaptive skew join handling.
"""

import tempfile
import uuid
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forgepulse.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"forgepulse-{uuid.uuid4().hex}"
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    run_dir = Location(spark, Path(tempfile.gettempdir(), _RUN_FOLDER).as_uri())
    run_dir.create_until_exit()
    sc.setCheckpointDir(run_dir.path)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory that is deleted on application exit."""
    run_dir = Location(spark, f"{shared_folder(spark)}/{_RUN_FOLDER}")
    if not run_dir.exists():
        run_dir.create_until_exit()
    return f"{run_dir.path}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files behind DataFrames returned by :func:`materialize`; ignore any others."""
    for df in dfs:
        if df in _materialized_folders:
            Location(df.sparkSession, _materialized_folders.pop(df)).discard()

"""Ingest raw dumps into the sharded archive and quarantine invalid lines."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.calendar import shard_in_months
from forgepulse.months import MonthRange
from forgepulse.plans.lineage import materialize_with_metrics, release, scratch_folder
from forgepulse.sources import schemas
from forgepulse.sources.dumps import (
    parse_lines,
    read_dumps,
    select_rejected_lines,
    split_lines,
)
from forgepulse.sources.tables import PartitionedTable


class Quarantine:
    """Rejected lines partitioned by source, so reloading a source overwrites only its rejects."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(
            spark, path, f"{schemas.REJECTED_LINE}, load string", "load"
        )

    def put(self, rejects: DataFrame, source: str) -> None:
        load_id = hashlib.sha256(str(source).rstrip("/").encode()).hexdigest()[:16]
        self._table.replace(rejects.withColumn("load", F.lit(load_id)), [load_id])

    def read(self) -> DataFrame:
        return self._table.read().drop("load")


def ingest_dumps(
    spark: SparkSession,
    source_path: str,
    archive_path: str,
    quarantine_path: str,
    months: MonthRange | None = None,
) -> list[str]:
    """Load valid events from ``source_path`` into the archive and quarantine the other lines.

    Events are partitioned by event time, regardless of file name. Each month in ``months`` that
    appears in the input is overwritten, so ``source_path`` must contain all dumps for that month.
    If ``months`` is omitted, this applies to every month in the input.

    Out-of-range events are appended to their shards unless already present (respecting duplicate
    counts), so reruns are idempotent. They are also saved separately and restored when a later
    load includes their month in ``months``. Returns the shards that received out-of-range events.
    """
    archive = PartitionedTable(spark, archive_path, schemas.ARCHIVE)
    with split_lines(read_dumps(spark, source_path)) as (events, rejects):
        Quarantine(spark, quarantine_path).put(rejects, source_path)
        archive.replace(events.filter(shard_in_months(months)) if months else events)
        return (
            _append_out_of_range_events(
                archive, events.filter(~shard_in_months(months)), months
            )
            if months
            else []
        )


def ingest_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the rejected raw lines with their source file and rejection reason.

    They are written to the quarantine at ``output`` (a scratch directory by default) and read back.
    """
    quarantine = Quarantine(spark, output or scratch_folder(spark, "quarantine"))
    quarantine.put(
        select_rejected_lines(
            parse_lines(Dataset(spark, data_dir).table("archive_lines"))
        ),
        data_dir,
    )
    return quarantine.read()


def _append_out_of_range_events(
    archive: PartitionedTable, events: DataFrame, months: MonthRange
) -> list[str]:
    replay_table = PartitionedTable(
        archive.spark, f"{archive.path}/_stragglers", archive.schema
    )
    missing, shards = _find_missing_events(
        archive, events.unionByName(replay_table.read(months.shards))
    )
    if shards:
        untracked, _ = _find_missing_events(replay_table, missing)
        replay_table.append(untracked)
        archive.append(missing)
        release(untracked)
    release(missing)
    return shards


def _find_missing_events(
    table: PartitionedTable, events: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Materialize ``events`` EXCEPT ALL ``table`` and return the result with its shards."""
    incoming, metrics = materialize_with_metrics(events, shards=F.collect_set("shard"))
    if not metrics["shards"]:
        return incoming, []
    # Limit the full-row comparison to existing rows with a matching timestamp.
    timestamps = incoming.select("created_at").distinct()
    existing = table.read(metrics["shards"]).join(timestamps, "created_at", "left_semi")
    diff = incoming.exceptAll(existing.select(incoming.columns))
    missing, metrics = materialize_with_metrics(diff, shards=F.collect_set("shard"))
    release(incoming)
    return missing, sorted(metrics["shards"])

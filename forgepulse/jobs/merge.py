"""Merge deliveries of late events, corrections and withdrawals into the stored archive.

For each event id, only the delivery with the highest ``delivery_id`` is applied. It is upserted,
replacing all archive rows with that id across shards, or deletes them if it is a withdrawal. Merged
rows keep their ``delivery_id`` and withdrawals are saved as tombstones, so merging is idempotent
and deliveries can be applied in any order over any number of runs.
"""

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from forgepulse.plans.joins import hot_keys, salted_join
from forgepulse.plans.lineage import materialize, materialize_with_metrics, release
from forgepulse.plans.ranking import top_per_group
from forgepulse.sources import schemas
from forgepulse.sources.tables import PartitionedTable, VersionedTable

_WITHDRAWALS_SCHEMA = "event_id bigint, delivery_id bigint"


def open_archive(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the archive with a ``delivery_id`` column, which is null for rows never merged."""
    return PartitionedTable(spark, path, schemas.MERGED_ARCHIVE)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the delivery with the highest ``delivery_id`` for each event id."""
    return top_per_group(deliveries, ["event_id"], [F.desc("delivery_id")], 1).drop(
        "rank"
    )


def merge_deliveries(archive: PartitionedTable, deliveries: DataFrame) -> list[str]:
    """Apply ``deliveries`` and return the shards that changed.

    Affected shards are found by scanning only the archive's id columns. No others are rewritten.
    """
    if not archive.exists():
        raise FileNotFoundError(f"there is no archive to merge into at {archive.path}")
    archive.recover()
    withdrawals = VersionedTable(
        archive.spark, f"{archive.path}/_withdrawals", _WITHDRAWALS_SCHEMA
    )
    tombstones = withdrawals.read().withColumn("withdrawn", F.lit(True))
    latest_deliveries = materialize(
        deduplicate_deliveries(
            deliveries.unionByName(tombstones, allowMissingColumns=True)
        )
    )
    existing = archive.read().selectExpr(
        "event_id", "shard", "delivery_id AS stored_delivery"
    )
    skewed_keys = hot_keys(existing, "event_id")
    matched = materialize(
        salted_join(
            existing,
            latest_deliveries.select("event_id", "delivery_id"),
            "event_id",
            skewed_keys,
            "inner",
        )
    )
    up_to_date = matched.filter("stored_delivery >= delivery_id")
    changes, metrics = materialize_with_metrics(
        latest_deliveries.join(up_to_date, "event_id", "left_anti"),
        digest=F.bit_xor(F.when(F.col("withdrawn"), F.xxhash64("delivery_id"))),
        # Wrap the shard in a struct because collect_set drops nulls.
        shards=F.collect_set(F.when(~F.col("withdrawn"), F.struct("shard"))),
    )
    stale_ids, stale_shards = _materialize_ids_and_shards(
        matched.distinct().join(up_to_date, "event_id", "left_anti")
    )
    release(latest_deliveries, matched)
    _save_withdrawals(withdrawals, changes.filter("withdrawn"), metrics["digest"])
    upsert_shards = {row.shard for row in metrics["shards"]}
    delete_only_shards = {row.shard for row in stale_shards} - upsert_shards
    shards = sorted(upsert_shards | delete_only_shards)
    if shards:
        # A shard's replacement is driven by its upserts, or by its remaining rows if it has none.
        retained = salted_join(
            archive.read(upsert_shards), stale_ids, "event_id", skewed_keys, "left_anti"
        )
        remaining = salted_join(
            archive.read(delete_only_shards),
            stale_ids,
            "event_id",
            skewed_keys,
            "left_anti",
        )
        upserts = changes.filter("NOT withdrawn").select(remaining.columns)
        archive.rewrite(remaining.unionByName(upserts), shards, kept=retained)
    release(changes, stale_ids)
    return shards


def _materialize_ids_and_shards(events: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Materialize the ids of ``events`` and collect their distinct shards in the same pass."""
    observation = Observation()
    observed_events = events.observe(
        observation, F.collect_set(F.struct("shard")).alias("shards")
    )
    return materialize(observed_events.select("event_id")), observation.get["shards"]


def _save_withdrawals(
    table: VersionedTable, withdrawals: DataFrame, digest: int | None
) -> None:
    """Overwrite ``table`` with ``withdrawals`` unless its stored digest matches ``digest``."""
    if digest != table.details().get("digest"):
        table.publish(withdrawals, digest=digest)

"""Scored event store, partitioned like the archive so shards can be recomputed independently."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.months import shard_to_index
from forgepulse.operators.scoring import flatten, score_events
from forgepulse.rules import ScoringRules
from forgepulse.sources import schemas
from forgepulse.sources.tables import PartitionedTable


def open_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the scored store at ``path``, which need not exist yet."""
    return PartitionedTable(spark, path, schemas.SCORED_STORE)


def score_shards(
    archive: DataFrame, rules: ScoringRules, shards: Collection[str]
) -> DataFrame:
    """Score the events in ``shards``, pruning all other archive partitions."""
    for shard in shards:
        shard_to_index(shard)
    return score_events(flatten(archive.filter(F.col("shard").isin(*shards))), rules)


def refresh_shards(
    store: PartitionedTable,
    archive: DataFrame,
    rules: ScoringRules,
    shards: Collection[str],
) -> None:
    """Rescore and overwrite ``shards``, clearing any that no longer have qualifying events."""
    store.replace(score_shards(archive, rules, shards), shards)

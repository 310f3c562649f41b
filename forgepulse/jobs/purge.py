"""Delete the stored events of users who have closed their accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.literals import create_literal_df
from forgepulse.operators.profiles import get_latest_profiles
from forgepulse.plans.joins import hot_keys, salted_join
from forgepulse.plans.lineage import materialize, release
from forgepulse.sources.tables import PartitionedTable


def get_closed_logins(profiles: DataFrame) -> DataFrame:
    """Return the ``username`` of each account whose latest profile is marked closed."""
    return (
        get_latest_profiles(profiles, ["is_open"])
        .filter("NOT is_open")
        .select("username")
    )


def purge_logins(store: PartitionedTable, logins: DataFrame) -> DataFrame:
    """Delete the events of ``logins``, rewriting only the affected shards.

    Returns the removed row count, remaining row count and remaining score per shard.
    """
    if not store.exists():
        raise FileNotFoundError(f"there is no store to purge at {store.path}")
    store.recover()
    logins = materialize(logins)
    events = store.read()
    skewed_keys = hot_keys(events, "username", events.count())
    to_delete = salted_join(
        events.select("shard", "username"), logins, "username", skewed_keys, "left_semi"
    )
    removed_counts = to_delete.groupBy("shard").count().collect()
    if shards := [row.shard for row in removed_counts]:
        store.rewrite(
            salted_join(
                store.read(shards), logins, "username", skewed_keys, "left_anti"
            ),
            shards,
        )
    release(logins)
    removed_stats = create_literal_df(
        store.spark,
        [{"shard": shard, "removed_rows": count} for shard, count in removed_counts],
        "shard string, removed_rows bigint",
    )
    remaining_stats = (
        store.read()
        .groupBy("shard")
        .agg(
            F.count("*").alias("remaining_rows"),
            F.sum("event_score").alias("remaining_score"),
        )
    )
    return removed_stats.join(remaining_stats, "shard", "full").fillna(0)

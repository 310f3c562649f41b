"""Incrementally update lifetime user totals from new shards, without rescoring history."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.activity import has_username
from forgepulse.functions.aggregates import score_totals, sum_columns
from forgepulse.functions.calendar import month_label, shard_index
from forgepulse.jobs.scored_store import score_shards
from forgepulse.plans.lineage import materialize, release
from forgepulse.rules import ScoringRules
from forgepulse.sources.tables import PartitionedTable, VersionedTable

_USERS_SCHEMA = (
    "username string, total_score double, event_count bigint, repo_count bigint, "
    "first_shard string, last_shard string"
)
_USER_REPO_SCHEMA = "username string, repo_name string, step string"
_USER_REPO_KEYS = ["username", "repo_name"]


class UserTable:
    """Totals per user, published together with the list of processed shards.

    Distinct repository counts are not additive, so each batch (``step``) also stores its new
    user-repository pairs. These are considered committed only once its totals are published.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: ScoringRules) -> None:
        self._rules = rules
        self._totals = VersionedTable(spark, f"{folder}/totals", _USERS_SCHEMA)
        self._pairs = PartitionedTable(
            spark, f"{folder}/pairs", _USER_REPO_SCHEMA, "step"
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def apply(self, archive: DataFrame, shards: Collection[str]) -> list[str]:
        """Merge the unprocessed ``shards`` into the totals and return them; no others are read."""
        state = self._totals.details() or {
            "rules": self._rules.fingerprint,
            "steps": [],
        }
        if state["rules"] != self._rules.fingerprint:
            raise ValueError("the table was built with other rules; build a new one")
        batches = state["steps"]
        new_shards = sorted(set(shards).difference(*batches))
        if not new_shards:
            return []
        batch_id = str(len(batches))
        existing_pairs = self._pairs.read([str(index) for index in range(len(batches))])
        pair_totals = materialize(self._pair_totals(archive, new_shards))
        new_pairs = pair_totals.join(existing_pairs, _USER_REPO_KEYS, "left_anti")
        self._pairs.replace(new_pairs.withColumn("step", F.lit(batch_id)), [batch_id])
        new_repos = self._pairs.read([batch_id]).selectExpr(
            "username", "1L AS repo_count"
        )
        totals = (
            self.read()
            .unionByName(pair_totals, allowMissingColumns=True)
            .unionByName(new_repos, allowMissingColumns=True)
            .groupBy("username")
            .agg(
                *sum_columns("total_score", "event_count", "repo_count"),
                *_shard_bounds("first_shard", "last_shard"),
            )
        )
        self._totals.publish(totals, rules=state["rules"], steps=[*batches, new_shards])
        release(pair_totals)
        return new_shards

    def _pair_totals(self, archive: DataFrame, shards: list[str]) -> DataFrame:
        scored = score_shards(archive, self._rules, shards).filter(has_username())
        return scored.groupBy(*_USER_REPO_KEYS).agg(
            *score_totals(), *_shard_bounds("shard", "shard")
        )


def _shard_bounds(first_col: str, last_col: str) -> tuple[Column, Column]:
    """Return the min and max shard, compared numerically since strings force a sort aggregate."""
    return (
        month_label(F.min(shard_index(first_col)), separator="").alias("first_shard"),
        month_label(F.max(shard_index(last_col)), separator="").alias("last_shard"),
    )

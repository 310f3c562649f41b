"""Alerts for users who first appear in AI projects or reach a new highest tier."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.functions.activity import by_person
from forgepulse.functions.scoring import tier_name
from forgepulse.plans.lineage import materialize, release
from forgepulse.sources.tables import BatchTable, KeyedTable
from forgepulse.streaming.base import WholeShardJob

_ALERTS_SCHEMA = "username string, shard string, old_tier string, new_tier string, score_so_far double"
_STANDINGS_SCHEMA = "username string, tier_rank int, score double"


class TierPromotions(WholeShardJob):
    """Append an alert for each shard in which a user first appears or reaches a new highest tier.

    Each batch is pre-aggregated to one row per user and shard to avoid skew from very active
    users. Only the standings of users in the batch are looked up and updated. They are committed
    last, with the batch ID, so an interrupted batch is replayed from the same state.
    """

    @cached_property
    def alerts(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/alerts", _ALERTS_SCHEMA)

    @cached_property
    def standings(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/standings", _STANDINGS_SCHEMA, ["username"]
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _writer(self) -> DataStreamWriter:
        events = self._scored().filter(by_person())
        event_scores = events.selectExpr(
            "username", "shard", "tier_rank", "event_score AS score"
        )
        return event_scores.writeStream.foreachBatch(self._advance)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.standings.details().get("batch") == batch_id:
            return
        agg_exprs = (
            F.max("tier_rank").alias("tier_rank"),
            F.sum("score").alias("score"),
        )
        shard_totals = materialize(
            batch_df.groupBy("username", "shard").agg(*agg_exprs)
        )
        existing = self.standings.matching(shard_totals.select("username"))
        # Existing standings get a null shard, so they sort before the batch's shards.
        history = existing.unionByName(shard_totals, allowMissingColumns=True)
        user_window = Window.partitionBy("username").orderBy("shard")
        prev_max_rank = F.max("tier_rank").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        promotions = (
            history.withColumn("old_rank", prev_max_rank)
            .withColumn("score_so_far", F.sum("score").over(user_window))
            .filter("shard IS NOT NULL AND (old_rank IS NULL OR tier_rank > old_rank)")
            .withColumn("old_tier", tier_name("old_rank", self.rules.ladder))
            .withColumn("new_tier", tier_name("tier_rank", self.rules.ladder))
        )
        self.alerts.write(promotions, batch_id)
        self.standings.upsert(
            history.groupBy("username").agg(*agg_exprs), batch=batch_id
        )
        release(shard_totals)

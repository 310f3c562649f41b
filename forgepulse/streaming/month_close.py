"""Finalize monthly totals and track late-arriving events separately."""

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.functions.aggregates import sum_if, sum_columns
from forgepulse.functions.calendar import month_of, shard_of
from forgepulse.operators.scoring import EVENT_COLUMNS, score_events
from forgepulse.plans.lineage import materialize, release
from forgepulse.sources import schemas
from forgepulse.sources.tables import BatchTable, VersionedTable
from forgepulse.streaming.base import WholeShardJob

_SCHEMA = "month string, closed_events bigint, closed_score double, late_events bigint, late_score double"


class MonthClose(WholeShardJob):
    """Finalize a month's totals once its shard is processed, and store late events separately.

    An event is late if its shard is later than its event-time month, or if an earlier batch has
    already closed that month. This keeps published totals stable even if the feed redelivers part
    of an old shard.
    """

    @cached_property
    def figures(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/figures", _SCHEMA)

    @cached_property
    def late_events(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/late_events", schemas.SCORED_STORE
        )

    def read(self) -> DataFrame:
        return self.figures.read()

    def _writer(self) -> DataStreamWriter:
        return (
            self._events()
            .select(*EVENT_COLUMNS, "shard")
            .writeStream.foreachBatch(self._book)
        )

    def _book(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = self.figures.details()
        if metadata.get("batch") == batch_id:
            return
        closed_through = metadata.get("closed_through", "")
        expected_shard = shard_of("created_at")
        is_late = F.col("late")
        # Observe before filtering: a shard closes its month even if all its events are dropped.
        observation = Observation()
        events = materialize(
            score_events(
                batch_df.observe(observation, F.max("shard").alias("shard")), self.rules
            )
            .filter(F.col("created_at").isNotNull())
            .withColumn(
                "late",
                (expected_shard < F.col("shard")) | (expected_shard <= closed_through),
            )
        )
        self.late_events.write(events.filter(is_late), batch_id)
        batch_totals = events.groupBy(month_of("created_at").alias("month")).agg(
            F.count_if(~is_late).alias("closed_events"),
            sum_if(~is_late, "event_score").alias("closed_score"),
            F.count_if(is_late).alias("late_events"),
            sum_if(is_late, "event_score").alias("late_score"),
        )
        self.figures.publish(
            self.read()
            .unionByName(batch_totals)
            .groupBy("month")
            .agg(*sum_columns(*batch_totals.columns[1:])),
            batch=batch_id,
            closed_through=max(closed_through, observation.get["shard"] or ""),
        )
        release(events)

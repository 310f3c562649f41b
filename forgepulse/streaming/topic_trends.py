"""Sliding-window aggregates per technology category for a live dashboard."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.functions.aggregates import score_totals
from forgepulse.functions.scoring import topic_name
from forgepulse.operators.scoring import explode_topics
from forgepulse.sources.tables import VersionedTable
from forgepulse.streaming.base import StreamJob

_SCHEMA = "topic string, window_start date, event_count bigint, total_score double"
# Spark aligns windows to the Unix epoch (1970-01-01), which is a Thursday.
_MONDAY_OFFSET = "4 days"


class TopicTrends(StreamJob):
    """Maintain per-topic totals over four-week sliding windows that start every Monday.

    The result has one row per topic and week regardless of event volume, so each micro-batch
    publishes a full snapshot and the dashboard never reads a partial update.
    """

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/windows", _SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        vocabulary = self.rules.vocabulary
        totals_df = (
            explode_topics(self._scored(), vocabulary)
            .groupBy(
                "topic_id", F.window("created_at", "28 days", "7 days", _MONDAY_OFFSET)
            )
            .agg(*score_totals())
            .withColumn("topic", topic_name(F.col("topic_id"), vocabulary))
            .withColumn("window_start", F.to_date("window.start"))
        )
        return totals_df.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, totals_df: DataFrame, batch_id: int) -> None:
        self.table.publish(totals_df, batch=batch_id)

"""Aggregate a stream of events into monthly user scores."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.functions.activity import has_username
from forgepulse.functions.aggregates import score_totals
from forgepulse.functions.calendar import month_of
from forgepulse.sources.tables import KeyedTable
from forgepulse.streaming.base import StreamJob

_SCHEMA = "username string, month string, total_score double, event_count bigint, last_seen timestamp_ntz"


class MonthlyScores(StreamJob):
    """Maintain each user's monthly score; a late event updates its event-time month.

    The stream emits new totals only for the user-months that changed. These are upserted rather
    than added to the stored values, so replaying a batch is idempotent.
    """

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/scores", _SCHEMA, ["username", "month"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        totals = (
            self._scored()
            .filter(has_username() & F.col("created_at").isNotNull())
            .groupBy("username", month_of("created_at").alias("month"))
            .agg(*score_totals(), F.max("created_at").alias("last_seen"))
        )
        return totals.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch=batch_id)

"""Sessionize each user's events on AI projects using an inactivity gap."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.functions.activity import by_person
from forgepulse.functions.aggregates import score_totals
from forgepulse.plans.lineage import materialize, materialize_with_metrics, release
from forgepulse.plans.timelines import merge_spans
from forgepulse.sources.tables import KeyedTable
from forgepulse.streaming.base import StreamJob

_SCHEMA = (
    "username string, started_at timestamp_ntz, ended_at timestamp_ntz, event_count bigint, "
    "total_score double"
)
_KEY_COLUMNS = ["username", "started_at"]


@dataclass
class WorkSessions(StreamJob):
    """Maintain a table of sessions, where inactivity longer than ``gap`` starts a new session.

    A late event may extend any session or merge two, so sessions are never final and the table
    itself is the state. Each batch is merged with the existing sessions it could affect for its
    users, and only changed sessions are written.
    """

    gap: timedelta = timedelta(minutes=30)

    def __post_init__(self) -> None:
        if self.gap < timedelta(0):
            raise ValueError("the gap must not be negative")

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/sessions", _SCHEMA, _KEY_COLUMNS)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        events = self._scored().filter(by_person() & F.col("created_at").isNotNull())
        event_scores = events.selectExpr(
            "username", "created_at AS started_at", "event_score"
        )
        return event_scores.writeStream.foreachBatch(self._absorb)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.details().get("batch") == batch_id:
            return
        event_time = F.col("started_at")
        new_spans, metrics = materialize_with_metrics(
            batch_df.groupBy("username", event_time)
            .agg(*score_totals())
            .withColumn("ended_at", event_time),
            since=F.min(event_time - F.lit(self.gap)).cast("string"),
        )
        # Safe to push down: ended_at never decreases, so later versions of a matching row match too.
        is_recent = F.col("ended_at") >= F.lit(metrics["since"]).cast("timestamp_ntz")
        existing = materialize(
            self.table.matching(new_spans.select("username").distinct(), is_recent)
        )
        spans = existing.withColumn("new", F.lit(0)).unionByName(
            new_spans.withColumn("new", F.lit(1))
        )
        merged = materialize(
            merge_spans(
                spans, "username", self.gap, ("event_count", "total_score", "new")
            )
        )
        superseded = existing.join(merged, _KEY_COLUMNS, "left_anti")
        changes = merged.filter("new > 0").unionByName(
            superseded, allowMissingColumns=True
        )
        self.table.upsert(changes, deleted=F.isnull("new"), batch=batch_id)
        release(new_spans, existing, merged)

"""Detect new contributors by matching forks to subsequent pull requests."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.functions.activity import FORK, PULL_REQUEST, by_person, has_event_type
from forgepulse.functions.calendar import day_index
from forgepulse.streaming.base import StreamJob
from forgepulse.streaming.repeats import without_repeats

_SCHEMA = (
    "username string, repo_name string, forked_at timestamp_ntz, pull_at timestamp_ntz"
)


@dataclass
class ForkToPull(StreamJob):
    """Match each fork to pull requests for the same user and repository in the next ``max_days``.

    This is a stream-stream self-join, so either event may arrive first. Both sides are
    deduplicated before the join. The join key includes a time bucket of ``max_days``, which
    reduces skew from very active accounts and compares only events that are close in time.
    """

    max_days: int = 30

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/matches")

    def _writer(self) -> DataStreamWriter:
        events = self._scored().filter(by_person() & F.col("created_at").isNotNull())

        def bucket_events(event_type: str, timestamp_col: str) -> DataFrame:
            return (
                events.filter(has_event_type(event_type))
                .select(
                    "username", "repo_name", F.col("created_at").alias(timestamp_col)
                )
                .transform(without_repeats)
                .withColumn("period", F.floor(day_index(timestamp_col) / self.max_days))
            )

        candidate_periods = F.expr("explode(array(period, period + 1))")
        deadline = F.col("forked_at") + F.lit(timedelta(days=self.max_days))
        matches = (
            bucket_events(FORK, "forked_at")
            .withColumn("period", candidate_periods)
            .join(
                bucket_events(PULL_REQUEST, "pull_at"),
                ["username", "repo_name", "period"],
            )
            .filter(F.col("pull_at").between(F.col("forked_at"), deadline))
            .drop("period")
        )
        return matches.writeStream.format("parquet").option(
            "path", f"{self.folder}/matches"
        )

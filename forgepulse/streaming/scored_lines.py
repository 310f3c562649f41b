"""Score raw dumps as they arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.operators.scoring import SCORED_COLUMNS, score_archive
from forgepulse.sources import schemas
from forgepulse.sources.dumps import split_lines, stream_dumps
from forgepulse.sources.tables import BatchTable
from forgepulse.streaming.base import StreamJob


class ScoredLines(StreamJob):
    """Append scored events from JSON Lines dumps to a month-partitioned store, exactly once.

    Each batch is parsed once for both the store and the quarantine table. It writes its own
    partitions in both, and a replay overwrites them.
    """

    @cached_property
    def store(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/events", schemas.SCORED_STORE, ["shard"]
        )

    @cached_property
    def quarantine(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/quarantine", schemas.REJECTED_LINE
        )

    def read(self) -> DataFrame:
        return self.store.read().select(*SCORED_COLUMNS)

    def _writer(self) -> DataStreamWriter:
        lines = stream_dumps(self.spark, self.inbox, self.files_per_batch)
        return lines.writeStream.foreachBatch(self._append)

    def _append(self, lines: DataFrame, batch_id: int) -> None:
        with split_lines(lines) as (events, rejected_lines):
            self.quarantine.write(rejected_lines, batch_id)
            self.store.write(score_archive(events, self.rules, self.months), batch_id)

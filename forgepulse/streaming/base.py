"""Base classes for streaming jobs: output directory, checkpointing and triggers."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgepulse.months import STUDY_PERIOD, MonthRange
from forgepulse.operators.scoring import read_events, score_events
from forgepulse.rules import ScoringRules
from forgepulse.session import temporary_settings
from forgepulse.sources.archive import stream_archive

# State never expires, so it must stay off the JVM heap. Session settings override these defaults.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamJob(ABC):
    """A job that streams files from ``inbox`` and stores its tables and checkpoint in ``folder``.

    A job restarted on the same folder resumes from its checkpoint, and no file is counted twice.
    ``files_per_batch`` limits the micro-batch size. ``state_partitions`` is fixed by the first run
    and defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    inbox: str
    folder: str
    rules: ScoringRules
    months: MonthRange = STUDY_PERIOD
    files_per_batch: int | None = None
    state_partitions: int | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's result table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream from ``inbox`` to the sink, without starting it."""

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, polling for new files every ``interval``."""
        return self._launch(self._writer().trigger(processingTime=interval))

    def catch_up(self) -> None:
        """Process all currently available files, then stop."""
        self._launch(self._writer().trigger(availableNow=True)).awaitTermination()

    def _events(self) -> DataFrame:
        return read_events(
            stream_archive(self.spark, self.inbox, self.files_per_batch), self.months
        )

    def _scored(self) -> DataFrame:
        return score_events(self._events(), self.rules)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings as it starts, so they can be restored right away.
        with temporary_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()


@dataclass
class WholeShardJob(StreamJob):
    """A job that requires shards to arrive complete and in ascending order."""

    def __post_init__(self) -> None:
        if self.files_per_batch:
            raise ValueError("files_per_batch could split a shard over two batches")

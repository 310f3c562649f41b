"""Score and deduplicate events that the feed may deliver more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.operators.scoring import SCORED_COLUMNS
from forgepulse.sources import schemas
from forgepulse.streaming.base import StreamJob
from forgepulse.streaming.repeats import without_repeats


class DistinctEvents(StreamJob):
    """Append each distinct event once, even if duplicates arrive months apart or in other shards.

    Duplicates have the same ID, login, type, repository and timestamp, using null-safe equality.
    """

    def read(self) -> DataFrame:
        schema = f"event_id bigint, {schemas.SCORED_EVENT}"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/events")

    def _writer(self) -> DataStreamWriter:
        deduplicated = without_repeats(
            self._scored().select("event_id", *SCORED_COLUMNS)
        )
        return deduplicated.writeStream.format("parquet").option(
            "path", f"{self.folder}/events"
        )

"""Deduplication for streams that may be heavily skewed by duplicates of a single row."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def without_repeats(stream: DataFrame) -> DataFrame:
    """Deduplicate ``stream`` on all columns, using null-safe equality. State never expires.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a row to the same task. To limit
    skew, rows are first deduplicated within each Arrow batch, before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()

"""Compact the small files that repeated loads leave in the scored store, preserving all rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.errors import ReconciliationError
from forgepulse.functions.literals import create_literal_df
from forgepulse.sources.tables import PartitionedTable

TARGET_BYTES = 128 << 20


def compact_store(
    store: PartitionedTable, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact each multi-file shard whose average file size is below half of ``target_bytes``.

    Other shards are skipped, so compaction is idempotent. A shard's files are replaced only if the
    compacted copy has the same row count and total score. For each non-empty shard, returns the
    row count, total score, file counts before and after, and final size in bytes.
    """
    if not store.exists():
        raise FileNotFoundError(f"there is no store to compact at {store.path}")
    store.recover()
    initial_sizes = current_sizes = store.file_sizes()
    # Compacted files compress better, so a shard may need fewer files than first estimated.
    while target_counts := _get_target_file_counts(current_sizes, target_bytes):
        _merge_files(store, target_counts)
        previous_sizes, current_sizes = current_sizes, store.file_sizes()
        if all(
            len(current_sizes[shard]) >= len(previous_sizes[shard])
            for shard in target_counts
        ):
            break
    file_stats = [
        {
            "shard": shard,
            "files_before": len(initial_sizes[shard]),
            "files_after": len(sizes),
        }
        | {"bytes_after": sum(sizes)}
        for shard, sizes in current_sizes.items()
    ]
    schema = "shard string, files_before bigint, files_after bigint, bytes_after bigint"
    return _totals(store.read()).join(
        create_literal_df(store.spark, file_stats, schema), "shard"
    )


def _get_target_file_counts(
    file_sizes: dict[str, list[int]], target_bytes: int
) -> dict[str, int]:
    return {
        shard: math.ceil(sum(sizes) / target_bytes)
        for shard, sizes in file_sizes.items()
        if len(sizes) > max(1, 2 * sum(sizes) // target_bytes)
    }


def _merge_files(store: PartitionedTable, target_counts: dict[str, int]) -> None:
    original = store.read(target_counts)

    def validate_totals(compacted: DataFrame) -> None:
        actual_totals = {
            shard: (row_count, score)
            for shard, row_count, score in _totals(compacted).collect()
        }
        for shard, row_count, score in _totals(original).collect():
            actual_count, actual_score = actual_totals.get(shard, (0, 0.0))
            if actual_count != row_count or not math.isclose(actual_score, score):
                raise ReconciliationError(
                    f"the copy of shard {shard} differs from its files"
                )

    store.rewrite(original, target_counts, validate_totals, target_counts)


def _totals(scored_events: DataFrame) -> DataFrame:
    return scored_events.groupBy("shard").agg(
        F.count("*").alias("row_count"), F.sum("event_score").alias("total_score")
    )

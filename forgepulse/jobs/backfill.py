"""Backfill the scored store from the archive in batches, so a failure loses at most one batch."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.errors import ReconciliationError
from forgepulse.functions.literals import create_literal_df
from forgepulse.jobs.scored_store import score_shards
from forgepulse.months import STUDY_PERIOD, MonthRange
from forgepulse.rules import ScoringRules
from forgepulse.sources.ledger import Ledger
from forgepulse.sources.tables import PartitionedTable

_MANIFEST_SCHEMA = "shard string, source_rows bigint, scored_rows bigint"

_log = logging.getLogger(__name__)


class Backfill:
    """Populates a scored store and records each shard's row counts once it is fully written.

    The ledger reflects the store at backfill time. A later refresh or purge changes the counts,
    so when extending a live store, backfill only the new months.
    """

    def __init__(
        self,
        store: PartitionedTable,
        rules: ScoringRules,
        months: MonthRange = STUDY_PERIOD,
    ) -> None:
        self._store = store
        self._rules = rules
        self._months = months
        self._ledger = Ledger(store.spark, f"{store.path}/_backfill")

    def pending(self) -> list[str]:
        """Return the shards not yet recorded as complete under the current rules."""
        completed = self._finished()
        return [shard for shard in self._months.shards if shard not in completed]

    def run(self, archive: DataFrame, shards_per_step: int = 6) -> None:
        """Score the pending shards, overwriting any partial output from an earlier attempt."""
        pending = self.pending()
        for start in range(0, len(pending), shards_per_step):
            shards = pending[start : start + shards_per_step]
            rows_written = self._store.replace(
                score_shards(archive, self._rules, shards), shards
            )
            source_counts, stored_counts = _count_rows_by_shard(
                archive, shards
            ), _count_rows_by_shard(self._store.read(), shards)
            if stored_counts.total() != rows_written:
                raise ReconciliationError(
                    f"wrote {rows_written} rows but found {stored_counts.total()}"
                )
            self._ledger.append(
                rules=self._rules.fingerprint,
                shards={
                    shard: {
                        "source_rows": source_counts[shard],
                        "scored_rows": stored_counts[shard],
                    }
                    for shard in shards
                },
            )
            _log.info(
                "stored %d events of shards %s to %s",
                rows_written,
                shards[0],
                shards[-1],
            )

    def audit(self) -> DataFrame:
        """Validate stored row counts against the ledger and return per-shard counts and scores."""
        if pending := self.pending():
            raise ReconciliationError(f"shards are not finished: {', '.join(pending)}")
        shards = self._months.shards
        completed = self._finished()
        totals = (
            self._store.read(shards)
            .groupBy("shard")
            .agg(F.count("*"), F.sum("event_score"))
        )
        totals_by_shard = {
            shard: (row_count, score) for shard, row_count, score in totals.collect()
        }
        report = []
        for shard in shards:
            row_count, score = totals_by_shard.get(shard, (0, 0.0))
            if row_count != (expected_count := completed[shard]["scored_rows"]):
                raise ReconciliationError(
                    f"shard {shard} has {row_count} rows instead of {expected_count}"
                )
            report.append({"shard": shard, **completed[shard], "total_score": score})
        return create_literal_df(
            self._store.spark, report, f"{_MANIFEST_SCHEMA}, total_score double"
        )

    def _finished(self) -> dict[str, dict[str, int]]:
        latest = {
            shard: (record["rules"], counts)
            for record in self._ledger.records()
            for shard, counts in record["shards"].items()
        }
        current_fingerprint = self._rules.fingerprint
        return {
            shard: counts
            for shard, (fingerprint, counts) in latest.items()
            if fingerprint == current_fingerprint
        }


def _count_rows_by_shard(df: DataFrame, shards: list[str]) -> Counter[str]:
    row_counts = df.filter(F.col("shard").isin(shards)).groupBy("shard").count()
    return Counter(dict(row_counts.collect()))

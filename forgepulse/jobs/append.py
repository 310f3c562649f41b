"""Incrementally load new dumps into a live archive and scored store, exactly once per file."""

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.literals import constant_map
from forgepulse.jobs.ingest import Quarantine
from forgepulse.jobs.scored_store import refresh_shards
from forgepulse.months import STUDY_PERIOD, MonthRange
from forgepulse.rules import ScoringRules
from forgepulse.sources import schemas
from forgepulse.sources.dumps import read_dumps, split_lines
from forgepulse.sources.files import Location
from forgepulse.sources.ledger import Ledger
from forgepulse.sources.tables import PartitionedTable


@dataclass(frozen=True)
class DumpLoader:
    """Appends dumps to the archive at ``archive_path`` and refreshes ``store`` for ``months``.

    Unlike an ingest, loads are append-only, so dumps may arrive in any order and batch size. A
    load's rows and file names are committed to the archive atomically, and the store tracks how
    many loads it has processed. An interrupted load is completed by the next one.
    """

    archive_path: str
    store: PartitionedTable
    quarantine: Quarantine
    rules: ScoringRules
    months: MonthRange = STUDY_PERIOD

    def load(self, source_dir: str) -> list[str]:
        """Load new files from ``source_dir``, identified by name, and return their names.

        Raises ``ValueError`` if a previously loaded file has changed size.
        """
        archive = self._archive()
        location = Location(self.store.spark, source_dir)
        archive.recover()
        loads = archive.appends()
        source_files = location.data_files()
        loaded_files = dict(
            entry
            for load in loads
            for entry in load["details"].get("dumps", {}).items()
        )
        if changed := [
            name
            for name, size in source_files.items()
            if loaded_files.get(name, size) != size
        ]:
            raise ValueError(
                f"dumps have changed since they were added: {', '.join(changed)}"
            )
        if new_files := {
            name: size
            for name, size in sorted(source_files.items())
            if name not in loaded_files
        }:
            paths = [f"{location.path}/{_escape_glob(name)}" for name in new_files]
            with split_lines(read_dumps(archive.spark, paths)) as (events, rejects):
                self.quarantine.put(rejects, f"append {len(loads)}")
                archive.append(events, dumps=new_files)
        self._score_new_loads(archive)
        return list(new_files)

    def summary(self) -> DataFrame:
        """Return the total, appended and scored row counts and total score per archive shard."""
        archive = self._archive()
        added_counts = sum(
            (Counter(load["rows"]) for load in archive.appends()), Counter()
        )
        scored_totals = (
            self.store.read()
            .groupBy("shard")
            .agg(
                F.count("*").alias("scored_rows"),
                F.sum("event_score").alias("total_score"),
            )
        )
        return (
            archive.read()
            .groupBy("shard")
            .agg(F.count("*").alias("row_count"))
            .withColumn(
                "added_rows",
                constant_map(added_counts, "string", "bigint")[F.col("shard")],
            )
            .join(scored_totals, "shard", "left")
            .fillna(0)
        )

    def _archive(self) -> PartitionedTable:
        return PartitionedTable(self.store.spark, self.archive_path, schemas.ARCHIVE)

    def _score_new_loads(self, archive: PartitionedTable) -> None:
        ledger = Ledger(archive.spark, f"{self.store.path}/_loads")
        loads = archive.appends()
        if unscored_loads := loads[ledger.last().get("loads", 0) :]:
            affected_shards = {
                shard for load in unscored_loads for shard in load["rows"]
            }
            refresh_shards(
                self.store,
                archive.read(),
                self.rules,
                affected_shards & set(self.months.shards),
            )
            ledger.append(loads=len(loads))


def _escape_glob(name: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)

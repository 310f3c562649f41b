"""Access to a directory of input tables and the base views used by most reports."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forgepulse.functions.literals import create_literal_df
from forgepulse.months import STUDY_PERIOD, MonthRange
from forgepulse.operators.scoring import (
    read_events,
    filter_by_keywords,
    score_archive,
    with_tier,
)
from forgepulse.rules import ScoringRules, TierLadder, Vocabulary
from forgepulse.sources.archive import read_archive
from forgepulse.sources.rule_tables import (
    load_ladder,
    load_rules,
    load_vocabulary,
    rules_to_rows,
)
from forgepulse.sources.schemas import INPUT_TABLES, SCORED_STORE
from forgepulse.sources.tables import PartitionedTable

MONTHS_SETTING = "spark.forgepulse.months"
MATCHER_SETTING = "spark.forgepulse.matcher"
STORE_SETTING = "spark.forgepulse.store"


@dataclass(frozen=True)
class Dataset:
    """Input tables stored as ``<folder>/<name>.parquet``, each a single file or a directory.

    Tables are opened lazily, so only those that a report reads need to exist.

    If ``spark.forgepulse.store`` points to a scored store, filtered and scored events are read from
    it instead of the archive. The store must have been scored with this dataset's rules. It has no
    ids or payloads, so reports that need them cannot run on it.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self._path(name))

    def archive(self) -> DataFrame:
        """Read all shards of the event archive."""
        return read_archive(self.spark, self._path("archive_events"))

    @cached_property
    def months(self) -> MonthRange:
        """The study period, which can be overridden with ``spark.forgepulse.months``."""
        return MonthRange.parse(self.spark.conf.get(MONTHS_SETTING, str(STUDY_PERIOD)))

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return self._with_matcher(load_vocabulary(self.table("topic_keywords")))

    @cached_property
    def ladder(self) -> TierLadder:
        return load_ladder(self.table("tier_keywords"))

    @cached_property
    def rules(self) -> ScoringRules:
        rules = load_rules(
            *map(self.table, ("topic_keywords", "tier_keywords", "event_weights"))
        )
        return replace(rules, vocabulary=self._with_matcher(rules.vocabulary))

    def events(self) -> DataFrame:
        """Return the flattened events in the study period's shards, for all repositories."""
        return read_events(self.archive(), self.months)

    def kept(self) -> DataFrame:
        """Return :meth:`events` filtered to repositories that match the vocabulary."""
        if self._store:
            return self._store.read(self.months.shards)
        return filter_by_keywords(self.events(), self.vocabulary)

    def scored(self) -> DataFrame:
        """Return the keyword-filtered events with their scores."""
        if self._store:
            return with_tier(self.kept(), self.rules.ladder)
        return score_archive(self.archive(), self.rules, self.months)

    def save_rules(self, rules: ScoringRules) -> None:
        """Write ``rules`` as the dataset's rule tables. Existing tables are not overwritten."""
        for name, rows in rules_to_rows(rules).items():
            create_literal_df(self.spark, rows, INPUT_TABLES[name]).write.parquet(
                self._path(name)
            )

    @cached_property
    def _store(self) -> PartitionedTable | None:
        if not (path := self.spark.conf.get(STORE_SETTING, None)):
            return None
        if not (store := PartitionedTable(self.spark, path, SCORED_STORE)).exists():
            raise FileNotFoundError(f"there is no scored store at {path}")
        return store

    def _with_matcher(self, vocabulary: Vocabulary) -> Vocabulary:
        return replace(
            vocabulary, matcher=self.spark.conf.get(MATCHER_SETTING, vocabulary.matcher)
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

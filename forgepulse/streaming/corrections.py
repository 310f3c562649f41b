"""Update monthly user scores from a stream of late events, corrections and withdrawals."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.functions.activity import has_username
from forgepulse.functions.aggregates import score_totals, sum_columns
from forgepulse.functions.calendar import month_of
from forgepulse.jobs.merge import deduplicate_deliveries
from forgepulse.operators.scoring import score_archive
from forgepulse.plans.lineage import materialize, release
from forgepulse.sources.archive import stream_deliveries
from forgepulse.sources.tables import KeyedTable, VersionedTable
from forgepulse.streaming.base import StreamJob

_SCORES_SCHEMA = "username string, month string, total_score double, event_count bigint"
_KEY_COLUMNS = ["username", "month"]
_MEASURES = ("total_score", "event_count")


class ScoreCorrections(StreamJob):
    """Apply incoming deliveries to each user's monthly score.

    :meth:`seed` scores the archive once and records the contribution of each event ID per user.
    Each later delivery retracts its event's previous contribution and adds its own. The latest
    delivery per event ID is stored, even if it is a withdrawal, so stale deliveries are ignored.

    Scores are committed with their batch ID before the delivery state. A batch interrupted between
    the two writes recomputes the same changes on replay and writes only the delivery state.
    """

    @cached_property
    def scores(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/scores", _SCORES_SCHEMA, _KEY_COLUMNS
        )

    @cached_property
    def archived(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/archived", f"event_id bigint, {_SCORES_SCHEMA}"
        )

    @cached_property
    def delivered(self) -> KeyedTable:
        schema = f"event_id bigint, delivery_id bigint, {_SCORES_SCHEMA}"
        return KeyedTable(self.spark, f"{self.folder}/delivered", schema, ["event_id"])

    def read(self) -> DataFrame:
        return self.scores.read()

    def seed(self, archive: DataFrame) -> None:
        """Initialize the scores from ``archive``, unless they are already seeded."""
        if not self.archived.details():
            self.archived.publish(self._earnings(archive), seeded=True)
        if not self.scores.details():
            self.scores.upsert(_totals(self.archived.read()), batch=None)

    def movements(self) -> DataFrame:
        """Return the seeded and current totals per user and month, with 0 for missing values."""
        baseline = _totals(self.archived.read()).toDF(
            *_KEY_COLUMNS, "old_score", "old_events"
        )
        return baseline.join(
            self.read().toDF(*_KEY_COLUMNS, "new_score", "new_events"),
            _KEY_COLUMNS,
            "full",
        ).fillna(0)

    def _writer(self) -> DataStreamWriter:
        if not self.scores.details():
            raise RuntimeError(
                "seed the scores from the archive before streaming corrections"
            )
        deliveries = stream_deliveries(self.spark, self.inbox, self.files_per_batch)
        # foreachBatch reads every column, so null out the payload, which scoring does not use.
        without_payload = deliveries.withColumn("payload", F.lit(None).cast("string"))
        return without_payload.writeStream.foreachBatch(self._correct)

    def _earnings(self, events: DataFrame) -> DataFrame:
        return (
            score_archive(events, self.rules, self.months)
            .filter(has_username() & F.col("created_at").isNotNull())
            .groupBy("event_id", "username", month_of("created_at").alias("month"))
            .agg(*score_totals())
        )

    def _correct(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.delivered.details().get("batch") == batch_id:
            return
        deduplicated = materialize(deduplicate_deliveries(batch_df))
        existing = materialize(self.delivered.matching(deduplicated.select("event_id")))
        newer_deliveries = deduplicated.join(
            existing.selectExpr("event_id", "delivery_id AS in_force"),
            "event_id",
            "left",
        ).filter("in_force IS NULL OR delivery_id > in_force")
        updated_ids = newer_deliveries.select("event_id", "delivery_id")
        event_scores = self._earnings(deduplicated.filter("NOT withdrawn"))
        updates = materialize(updated_ids.join(event_scores, "event_id", "left"))
        if self.scores.details()["batch"] != batch_id:
            self._move_scores(updates, existing, batch_id)
        self.delivered.upsert(updates, batch=batch_id)
        release(deduplicated, existing, updates)

    def _move_scores(
        self, updates: DataFrame, existing: DataFrame, batch_id: int
    ) -> None:
        first_deliveries = updates.join(existing, "event_id", "left_anti")
        retractions = (
            self.archived.read()
            .join(first_deliveries, "event_id", "left_semi")
            .unionByName(
                existing.join(updates, "event_id", "left_semi").drop("delivery_id")
            )
            .withColumns({measure: -F.col(measure) for measure in _MEASURES})
        )
        deltas = materialize(
            _totals(updates.drop("delivery_id").unionByName(retractions)).filter(
                "total_score <> 0 OR event_count <> 0"
            )
        )
        totals = _totals(
            self.scores.matching(deltas.select(_KEY_COLUMNS)).unionByName(deltas)
        )
        self.scores.upsert(totals, deleted=F.col("event_count") == 0, batch=batch_id)
        release(deltas)


def _totals(scores: DataFrame) -> DataFrame:
    return scores.groupBy(*_KEY_COLUMNS).agg(*sum_columns(*_MEASURES))

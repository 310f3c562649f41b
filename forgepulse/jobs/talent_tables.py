"""Load an export into an event table and derive each user's score and tier from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.errors import ReconciliationError
from forgepulse.functions.activity import has_username
from forgepulse.functions.aggregates import score_totals
from forgepulse.functions.scoring import tier_name, tier_rank
from forgepulse.jobs.export import export_archive
from forgepulse.plans.lineage import scratch_folder
from forgepulse.rules import ScoringRules, TierLadder
from forgepulse.sources import schemas
from forgepulse.sources.exports import Export
from forgepulse.sources.tables import VersionedTable

_USERS_SCHEMA = "username string, total_score double, event_count bigint, tier string, last_seen timestamp_ntz"


class TalentTables:
    """The versioned ``events`` and ``users`` tables, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.events = VersionedTable(spark, f"{folder}/events", schemas.SCORED_EVENT)
        self.users = VersionedTable(spark, f"{folder}/users", _USERS_SCHEMA)

    def load(self, export: Export, rules: ScoringRules) -> None:
        """Refresh both tables from ``export``, skipping any that is already up to date.

        If the row count differs from the manifest, the export is rejected and no table changes.
        """
        manifest = export.manifest()

        def validate_row_count(df: DataFrame) -> None:
            if (row_count := df.count()) != manifest.rows:
                raise ReconciliationError(
                    f"{manifest.rows} rows were exported but {row_count} loaded"
                )

        provenance = {"export": manifest.export_id}
        if self.events.details() != provenance:
            self.events.publish(export.read_parquet(), validate_row_count, **provenance)
        provenance["rules"] = rules.fingerprint
        if self.users.details() != provenance:
            self.users.publish(
                _aggregate_user_scores(self.events.read(), rules.ladder), **provenance
            )


def talent_table_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the scored events, load the talent tables, and return each user's score and tier.

    The export and the tables are written to ``output``, by default a scratch folder.
    """
    dataset = Dataset(spark, data_dir)
    folder = output or scratch_folder(spark, "talent")
    export = export_archive(
        dataset.archive(), dataset.rules, f"{folder}/export", dataset.months
    )
    tables = TalentTables(spark, f"{folder}/tables")
    tables.load(export, dataset.rules)
    return tables.users.read()


def _aggregate_user_scores(events: DataFrame, tiers: TierLadder) -> DataFrame:
    return (
        events.filter(has_username())
        .groupBy("username")
        .agg(
            *score_totals(),
            tier_name(F.max(tier_rank("repo_name", tiers)), tiers).alias("tier"),
            F.max("created_at").alias("last_seen"),
        )
    )

"""Restartable pipeline from raw dumps to monthly engagement scores per user."""

import logging

from pyspark.sql import DataFrame, SparkSession

from forgepulse.jobs.ingest import ingest_dumps
from forgepulse.jobs.merge import open_archive
from forgepulse.jobs.scored_store import open_store, refresh_shards
from forgepulse.months import MonthRange
from forgepulse.operators.monthly import total_by_user_month
from forgepulse.rules import BUILTIN_RULES, ScoringRules
from forgepulse.sources.ledger import Ledger
from forgepulse.sources.tables import PartitionedTable

STAGES = ("ingest", "score", "aggregate")

_MONTHLY_SCORES_SCHEMA = "username string, month string, total_score double, event_count bigint, repo_count bigint"

_log = logging.getLogger(__name__)


def run_monthly_scoring(
    spark: SparkSession,
    source: str,
    output: str,
    months: MonthRange,
    rules: ScoringRules = BUILTIN_RULES,
    until: str = STAGES[-1],
) -> DataFrame:
    """Run the stages up to and including ``until`` and return the stored monthly scores.

    Writes the tables ``archive``, ``quarantine``, ``scored_events`` and ``monthly_scores`` under
    ``output``. Each stage overwrites its month partitions, so an interrupted stage is safe to
    rerun. A completed stage is skipped if its inputs are unchanged: the dump files, the months
    and, for stages after ingest, the rules.

    Rows outside ``months`` are never deleted. Events outside the range are added to their archive
    shard and are scored when their month is run.
    """
    if until not in STAGES:
        raise ValueError(f"unknown stage {until!r}; the stages are {', '.join(STAGES)}")
    archive = open_archive(spark, f"{output}/archive")
    store = open_store(spark, f"{output}/scored_events")
    monthly_table = PartitionedTable(
        spark, f"{output}/monthly_scores", _MONTHLY_SCORES_SCHEMA, "month"
    )
    quarantine_path = f"{output}/quarantine"
    stage_actions = {
        "ingest": lambda: ingest_dumps(
            spark, source, archive.path, quarantine_path, months
        ),
        "score": lambda: refresh_shards(store, archive.read(), rules, months.shards),
        "aggregate": lambda: monthly_table.replace(
            total_by_user_month(store.read(months.shards)), months.labels
        ),
    }
    ingest_fingerprint = f"{_hash_file_listing(spark, source)} {months}"
    scoring_fingerprint = f"{ingest_fingerprint} {rules.fingerprint}"
    fingerprints = [ingest_fingerprint, scoring_fingerprint, scoring_fingerprint]
    ledger = Ledger(spark, f"{output}/_stages")
    for index, stage in enumerate(STAGES[: STAGES.index(until) + 1]):
        if ledger.last().get("finished", [])[: index + 1] == fingerprints[: index + 1]:
            _log.info("stage %s is up to date", stage)
            continue
        # Invalidate this stage and all downstream stages before running it.
        ledger.append(finished=fingerprints[:index])
        stage_actions[stage]()
        ledger.append(finished=fingerprints[: index + 1])
        _log.info("stage %s finished", stage)
    return monthly_table.read(months.labels)


def _hash_file_listing(spark: SparkSession, source: str) -> str:
    """Hash file metadata to detect added, removed or rewritten dumps without reading them."""
    files = spark.read.format("binaryFile").load(source)
    digest_expr = (
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    )
    return files.selectExpr(digest_expr).first()[0]

"""Reconcile the scored store with an archive that has changed since it was scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_if
from forgepulse.months import STUDY_PERIOD, MonthRange
from forgepulse.operators.scoring import SCORED_COLUMNS, score_archive
from forgepulse.rules import ScoringRules
from forgepulse.sources import schemas
from forgepulse.sources.tables import PartitionedTable


def diff_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return mismatched rows per shard, with ``copies`` as the expected minus the actual count.

    Rows are compared with exact, null-safe equality. Both sides are netted in one aggregation, so
    duplicate rows are combined before the shuffle.
    """
    columns = (*SCORED_COLUMNS, "shard")
    return (
        expected.select(*columns, F.lit(1).alias("copies"))
        .union(actual.select(*columns, F.lit(-1)))
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies <> 0")
    )


def audit_store(
    store: PartitionedTable,
    archive: DataFrame,
    rules: ScoringRules,
    output_path: str,
    months: MonthRange = STUDY_PERIOD,
) -> DataFrame:
    """Write :func:`diff_rows` for ``months`` to ``output_path`` and return a per-shard summary.

    A shard with any differences is ``stale`` and needs a refresh. ``score_drift`` is the amount a
    refresh would add to its score. The store and archive are not modified. Purged events count as
    missing.
    """
    actual = store.read(months.shards)
    expected = score_archive(archive, rules, months)
    diff_table = PartitionedTable(
        store.spark, output_path, f"{schemas.SCORED_STORE}, copies bigint"
    )
    diff_table.replace(diff_rows(actual, expected), months.shards)
    count_delta = F.col("copies")
    diff_summary = (
        diff_table.read(months.shards)
        .groupBy("shard")
        .agg(
            sum_if(count_delta > 0, "copies").alias("missing_rows"),
            (-sum_if(count_delta < 0, "copies")).alias("surplus_rows"),
            F.sum(count_delta * F.col("event_score")).alias("score_drift"),
        )
    )
    row_counts = actual.groupBy("shard").agg(F.count("*").alias("stored_rows"))
    return (
        row_counts.join(diff_summary, "shard", "full")
        .fillna(0)
        .withColumn("stale", F.expr("missing_rows + surplus_rows > 0"))
    )

"""Approximate aggregations that use fixed-size, mergeable sketches to avoid a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person, has_username
from forgepulse.functions.literals import constant
from forgepulse.functions.scoring import topic_name
from forgepulse.operators.scoring import explode_topics
from forgepulse.plans.lineage import scratch_folder
from forgepulse.rules import Vocabulary

USER_SUMMARY_SCHEMA = "topic string, shard string, event_count bigint, users binary"

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Tracking this many names limits the error of each count to 0.03% of the total row count.
_MAX_TRACKED_NAMES = 10_000
# Per-partition sketches are combined into this many groups before the final merge.
_MERGE_GROUPS = 256


def summarise_users(ai_events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of users per topic and shard."""
    return (
        explode_topics(ai_events.filter(has_username()), vocabulary)
        .groupBy("topic_id", "shard")
        .agg(
            F.count("*").alias("event_count"),
            # Hash first, because the sketch would skip an empty login.
            F.hll_sketch_agg(F.xxhash64("username"), _HLL_REGISTER_BITS).alias("users"),
        )
        .withColumn("topic", topic_name(F.col("topic_id"), vocabulary))
        .select("topic", "shard", "event_count", "users")
    )


def users_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up summaries to event counts and estimated users per topic by month, year and overall."""
    periods = F.array("shard", F.substring("shard", 1, 4), F.lit("all"))
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("topic", "period")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct users per topic by month, year and overall.

    Monthly summaries are written to ``output``, which must not exist yet and defaults to a scratch
    directory. All results are computed from that table.
    """
    data = Dataset(spark, data_dir)
    output = output or scratch_folder(spark, "user-summaries")
    summarise_users(data.kept(), data.vocabulary).write.parquet(output)
    return users_by_period(spark.read.schema(USER_SUMMARY_SCHEMA).parquet(output))


def yearly_percentiles(
    scored_events: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of users' yearly total scores; each threshold is an observed total."""
    fractions = [percentile / 100 for percentile in percentiles]
    thresholds = F.map_from_arrays(constant(list(percentiles), "array<int>"), "cuts")
    return (
        scored_events.filter(by_person() & F.col("created_at").isNotNull())
        .groupBy(F.year("created_at").alias("year"), "username")
        .agg(F.sum("event_score").alias("total"))
        .groupBy("year")
        .agg(
            F.count("*").alias("people_count"),
            F.percentile_approx("total", fractions, _PERCENTILE_ACCURACY).alias("cuts"),
        )
        .select(
            "year", "people_count", F.explode(thresholds).alias("percent", "score_cut")
        )
        .select("year", "percent", "people_count", "score_cut")
    )


def approx_score_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly score percentiles for choosing score band thresholds."""
    return yearly_percentiles(Dataset(spark, data_dir).scored())


def find_heavy_hitters(events: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find logins and repositories estimated to account for at least ``min_share`` of all rows.

    Frequent-item sketches are built in a single pass, avoiding a shuffle by name. Given their error
    bound, the default reports every name with at least 0.5% of the rows and none with under 0.4%.
    """
    # At most 1 / min_share names can reach the threshold; reserve one extra slot for null.
    top_k = min(math.ceil(1 / min_share) + 1, _MAX_TRACKED_NAMES)
    merge_expr = f"approx_top_k_combine(sketch, {_MAX_TRACKED_NAMES})"
    return (
        events.selectExpr(
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
            "stack(2, 'login', username, 'repo', repo_name) AS (kind, name)",
        )
        .groupBy("kind", "merge_group")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"approx_top_k_accumulate(name, {_MAX_TRACKED_NAMES})").alias(
                "sketch"
            ),
        )
        .groupBy("kind")
        .agg(F.sum("row_count").alias("row_count"), F.expr(merge_expr).alias("sketch"))
        .selectExpr(
            "kind",
            "row_count",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (name, approx_rows)",
        )
        .filter(
            F.col("name").isNotNull()
            & (F.col("approx_rows") >= F.col("row_count") * min_share)
        )
        .drop("row_count")
    )


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the logins and repositories that dominate the archive and would skew scores."""
    return find_heavy_hitters(Dataset(spark, data_dir).events())

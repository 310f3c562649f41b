"""Resolve fork chains to their root repositories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.aggregates import sum_if
from forgepulse.graph.edges import get_fork_parents
from forgepulse.graph.trees import find_roots
from forgepulse.operators.scoring import flatten


def trace_forks(events: DataFrame, scored_events: DataFrame) -> DataFrame:
    """Return the parent, root, depth and score of each fork created in ``events``."""
    return (
        find_roots(get_fork_parents(events))
        .join(_repo_scores(scored_events), "node", "left")
        .selectExpr(
            "node AS fork_id",
            "parent AS parent_id",
            "root AS root_id",
            "int(depth) AS depth",
            "coalesce(score, 0D) AS fork_score",
        )
    )


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every fork to its root repository so that fork activity can be attributed to it."""
    dataset = Dataset(spark, data_dir)
    return trace_forks(flatten(dataset.archive()), dataset.scored())


def aggregate_fork_scores(events: DataFrame, scored_events: DataFrame) -> DataFrame:
    """Return each root repository's own score and the total score of its descendant forks.

    A repository with unknown or cyclic ancestry is treated as a root.
    """
    roots = find_roots(get_fork_parents(events)).select("node", "root")
    is_fork = F.isnotnull("root")
    return (
        _repo_scores(scored_events)
        .join(roots, "node", "left")
        .groupBy(F.coalesce("root", "node").alias("root_id"))
        .agg(
            F.count("root").alias("active_forks"),
            sum_if(~is_fork, "score").alias("own_score"),
            sum_if(is_fork, "score").alias("fork_score"),
            F.sum("score").alias("family_score"),
        )
    )


def fork_family_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each root repository's score, including engagement with its forks."""
    dataset = Dataset(spark, data_dir)
    return aggregate_fork_scores(flatten(dataset.archive()), dataset.scored())


def _repo_scores(scored_events: DataFrame) -> DataFrame:
    by_repo = scored_events.filter(F.isnotnull("repo_id")).groupBy(
        F.col("repo_id").alias("node")
    )
    return by_repo.agg(F.sum("event_score").alias("score"))

"""Community detection on the code review graph using agglomerative modularity optimisation.

Each node starts as its own community. At each level, every community selects the neighbour whose
edge weight exceeds the expected weight by the most standard deviations. The selected pairs are
merged and the graph is contracted until modularity stops improving. Merges only follow edges, so
every community is connected. Ties are broken by hash, so results are deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.aggregates import sum_if, sum_columns
from forgepulse.graph.edges import (
    add_reverse_edges,
    build_review_edges,
    relabel,
    to_undirected,
)
from forgepulse.graph.trees import find_roots
from forgepulse.plans.lineage import materialize, materialize_with_metrics

_MIN_GAIN = 1e-4


@dataclass(frozen=True)
class _Level:
    """Communities with their ``volume`` (degree sum) and weighted intra/inter-community edges."""

    edges: DataFrame
    groups: DataFrame
    total_volume: int
    modularity: float

    @classmethod
    def of(cls, edges: DataFrame) -> "_Level":
        edges = materialize(edges)
        groups, metrics = materialize_with_metrics(
            add_reverse_edges(edges)
            .groupBy(F.col("source").alias("node"))
            .agg(
                F.sum("weight").alias("volume"),
                sum_if(F.expr("source = target"), "weight").alias("inside"),
            ),
            volume=F.sum("volume"),
            inside=F.sum("inside"),
            squares=F.expr(
                "sum(CAST(volume AS decimal(18, 0)) * CAST(volume AS decimal(18, 0)))"
            ),
        )
        volume = metrics["volume"]
        if not volume:
            return cls(edges, groups, 0, 0.0)
        modularity = metrics["inside"] / volume - int(metrics["squares"]) / volume**2
        return cls(edges, groups, volume, modularity)


def find_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community`` (the smallest member id)."""
    simple_edges = to_undirected(edges.filter("source <> target")).distinct()
    level = _Level.of(simple_edges.withColumn("weight", F.lit(1)))
    members = level.groups.selectExpr("node", "volume AS degree", "node AS part")
    while (merges := _select_merges(level)) is not None:
        contracted = to_undirected(relabel(level.edges, merges, "source", "target"))
        next_level = _Level.of(
            contracted.groupBy("source", "target").agg(*sum_columns("weight"))
        )
        if next_level.modularity < level.modularity + _MIN_GAIN:
            break
        level = next_level
        members = relabel(members, merges, "part")
    members = materialize(members)
    community_names = materialize(
        members.groupBy("part").agg(F.min("node").alias("community"))
    )
    return members.join(community_names, "part").select("node", "degree", "community")


def developer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of developers who review each other's work on AI projects."""
    communities = find_communities(build_review_edges(Dataset(spark, data_dir).kept()))
    return communities.withColumnRenamed("node", "username")


def _select_merges(level: _Level) -> DataFrame | None:
    """Return the new ``label`` of each merged community, or None if no merge raises modularity."""
    candidate_edges = (
        level.edges.filter("source <> target")
        .join(level.groups.selectExpr("node AS source", "volume AS near"), "source")
        .join(level.groups.selectExpr("node AS target", "volume AS far"), "target")
        .withColumn("by_chance", F.expr("double(near) * far") / level.total_volume)
        .filter("weight > by_chance")
        .selectExpr(
            "source",
            "target",
            "(weight - by_chance) / sqrt(by_chance) AS surprise",
            "xxhash64(source, target) AS lot",
        )
    )
    parents, metrics = materialize_with_metrics(
        add_reverse_edges(candidate_edges)
        .groupBy("source")
        .agg(F.max_by("target", F.struct("surprise", "lot", "target")).alias("target"))
        # Edge scores are symmetric, so keeping one direction of each mutual pair yields a forest.
        .groupBy(F.least("source", "target"), F.greatest("source", "target"))
        .agg(F.max("source").alias("node"), F.min("target").alias("parent"))
        .select("node", "parent"),
        picks=F.count("*"),
    )
    return (
        find_roots(parents).selectExpr("node", "root AS label")
        if metrics["picks"]
        else None
    )

"""Talent networks: connected components of contributors linked by shared repositories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.graph.edges import (
    add_reverse_edges,
    build_contribution_edges,
    relabel,
    to_undirected,
)
from forgepulse.plans.lineage import materialize, materialize_with_metrics, release


def component_labels(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that has a neighbour.

    Uses randomised contraction: each iteration relabels every node with the lowest-hash member of
    its neighbourhood and drops the resulting self-loops. The graph shrinks by a constant factor
    per iteration regardless of shape, so even a long chain converges in O(log n) iterations.
    """
    mappings = []
    edges, edge_count = _simplify_edges(edges)
    while edge_count:
        seed = F.lit(len(mappings))
        src_key = F.struct(
            F.xxhash64(seed, "source").alias("hash"), F.col("source").alias("name")
        )
        dst_key = F.struct(
            F.xxhash64(seed, "target").alias("hash"), F.col("target").alias("name")
        )
        mapping = materialize(
            add_reverse_edges(edges)
            .groupBy(F.col("source").alias("node"))
            .agg(F.min(F.least(src_key, dst_key))["name"].alias("label"))
        )
        mappings.append(mapping)
        contracted, edge_count = _simplify_edges(
            relabel(edges, mapping, "source", "target")
        )
        release(edges)
        edges = contracted
    labels = (
        mappings.pop()
        if mappings
        else edges.selectExpr("source AS node", "target AS label")
    )
    for mapping in reversed(mappings):
        labels = relabel(mapping, labels, "label")
    return labels


def find_talent_networks(user_repos: DataFrame) -> DataFrame:
    """Return each user's network name and size, given distinct user-repository edges."""
    user_repos = materialize(user_repos)
    # Link contributors to one representative per repository to avoid generating all pairs.
    representatives = materialize(
        user_repos.groupBy("repo_name").agg(F.min("username").alias("target"))
    )
    edges = user_repos.join(representatives, "repo_name").selectExpr(
        "username AS source", "target"
    )
    users = edges.groupBy(F.col("source").alias("username")).agg(
        F.count_if(F.expr("source = target")).alias("anchored")
    )
    members = materialize(
        relabel(
            users.withColumn("part", F.col("username")), component_labels(edges), "part"
        )
    )
    networks = materialize(
        members.groupBy("part").agg(
            F.min("username").alias("network"),
            F.count("*").alias("people_count"),
            F.sum("anchored").alias("repo_count"),
        )
    )
    return members.join(networks, "part").drop("part", "anchored")


def contributor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contributors into connected components based on shared AI repositories."""
    return find_talent_networks(
        build_contribution_edges(Dataset(spark, data_dir).kept())
    )


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize distinct undirected edges without self-loops and return them with their count."""
    simple_edges = to_undirected(edges.filter("source <> target")).distinct()
    materialized, metrics = materialize_with_metrics(simple_edges, edges=F.count("*"))
    return materialized, metrics["edges"]

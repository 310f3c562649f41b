"""Propagate the AI label from known repositories to others through shared contributors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.scoring import in_vocabulary
from forgepulse.graph.edges import build_contribution_edges
from forgepulse.plans.joins import repeated_join
from forgepulse.plans.lineage import materialize, release
from forgepulse.rules import Vocabulary


def propagate_affinity(
    edges: DataFrame, vocabulary: Vocabulary, iterations: int = 10, decay: float = 0.85
) -> DataFrame:
    """Compute an ``affinity`` between 0 and ``decay`` for each repository outside the vocabulary.

    Known repositories are fixed at 1 and the others start at 0. Each iteration sets every
    contributor to the mean of their repositories, then every unknown repository to ``decay`` times
    the mean of its contributors. Edges to known repositories never change, so they are
    pre-aggregated into a per-contributor constant outside the loop.
    """
    edges = materialize(
        edges.withColumn("known", in_vocabulary("repo_name", vocabulary))
    )
    user_repo_counts = materialize(
        edges.groupBy("username").agg(
            F.count("*").alias("repos"), F.count_if("known").alias("known_repos")
        )
    )
    unknown_edges = edges.filter("NOT known").drop("known")
    people_count = F.count("*").alias("people_count")
    repos = unknown_edges.groupBy("repo_name").agg(
        people_count, F.lit(0.0).alias("affinity")
    )
    with (
        repeated_join(
            materialize(unknown_edges.join(user_repo_counts, "username")), "repo_name"
        ) as join_on_repo,
        repeated_join(unknown_edges, "username") as join_on_user,
    ):
        for _ in range(iterations):
            user_means = (
                join_on_repo(repos.select("repo_name", "affinity"))
                .groupBy("username")
                .agg(
                    F.expr("(max(known_repos) + sum(affinity)) / max(repos)").alias(
                        "mean"
                    )
                )
            )
            updated_repos = materialize(
                join_on_user(user_means)
                .groupBy("repo_name")
                .agg(people_count, (F.avg("mean") * decay).alias("affinity"))
            )
            release(repos)
            repos = updated_repos
    return repos


def ai_affinity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely AI repositories that the keywords miss, based on shared contributors."""
    dataset = Dataset(spark, data_dir)
    return propagate_affinity(
        build_contribution_edges(dataset.events()), dataset.vocabulary
    )

"""Degrees of separation from contributors to top-tier repositories."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.matching import contains_any
from forgepulse.graph.edges import build_contribution_edges
from forgepulse.plans.joins import repeated_join
from forgepulse.plans.lineage import materialize, materialize_with_metrics, release
from forgepulse.rules import ELITE_TIER

# Materialize the accumulated BFS levels at this interval to bound the union size on long chains.
_LEVELS_PER_UNION = 32
# Prune the graph after at least this many hops, once this fraction of its users is settled.
_MIN_HOPS_BEFORE_PRUNING = 3
_MIN_SETTLED_FRACTION = 0.25


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest ``seed`` and its distance in ``hops`` for every reachable user.

    Runs a multi-source breadth-first search that alternates between users and repositories, which
    avoids generating all pairs of a repository's contributors. Ties go to the lowest seed username.
    """
    visited = materialize(
        seeds.selectExpr("username", "username AS seed", "0 AS hops").distinct()
    )
    for hops, level in enumerate(_iter_bfs_levels(visited, edges), start=1):
        visited = visited.unionByName(level)
        if hops % _LEVELS_PER_UNION == 0:
            visited = materialize(visited)
    return visited


def distance_to_keywords(edges: DataFrame, keywords: list[str]) -> DataFrame:
    """Return each user's distance to the nearest user on a repository matching any keyword."""
    edges = materialize(edges)
    distances = find_nearest_seeds(
        edges, edges.filter(contains_any(F.lower("repo_name"), keywords))
    )
    return (
        edges.select("username")
        .distinct()
        .join(distances, "username", "left")
        .selectExpr("username", "hops", "seed AS nearest_elite")
    )


def elite_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's hop count to the nearest contributor to a top-tier repository."""
    dataset = Dataset(spark, data_dir)
    return distance_to_keywords(
        build_contribution_edges(dataset.events()),
        dataset.ladder.keywords_of(ELITE_TIER),
    )


def _iter_bfs_levels(frontier: DataFrame, edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the users at each successive distance from ``frontier`` until none remain.

    A user is settled once all their repositories have been visited. Their edges are pruned
    periodically so that the small frontiers late in the search do not join against the full graph.
    """
    edges, user_count = _filter_shared_repo_links(edges)
    hops, frontier_size = 0, frontier.count()
    while True:
        settled_levels = []
        settled_count = 0
        last_two_levels = frontier
        with (
            repeated_join(edges, "username") as join_on_user,
            repeated_join(edges, "repo_name") as join_on_repo,
        ):
            while not _should_prune(
                len(settled_levels), settled_count / max(user_count, 1)
            ):
                hops += 1
                repos = (
                    join_on_user(frontier)
                    .groupBy("repo_name")
                    .agg(F.min("seed").alias("seed"))
                )
                settled_levels.append(frontier.select("username"))
                settled_count += frontier_size
                next_frontier, frontier_size = _get_next_frontier(
                    join_on_repo(repos), last_two_levels, hops
                )
                if not frontier_size:
                    return
                yield next_frontier
                frontier, last_two_levels = next_frontier, frontier.unionByName(
                    next_frontier
                )
        previous_edges = edges
        settled_users = reduce(DataFrame.union, settled_levels)
        edges, user_count = _filter_shared_repo_links(
            edges.join(settled_users, "username", "left_anti")
        )
        release(previous_edges)


def _should_prune(hops: int, settled_fraction: float) -> bool:
    return (
        hops >= _LEVELS_PER_UNION
        or hops >= _MIN_HOPS_BEFORE_PRUNING
        and settled_fraction >= _MIN_SETTLED_FRACTION
    )


def _filter_shared_repo_links(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return materialized edges to multi-user repositories and their approximate user count."""
    shared_repos = materialize(edges.groupBy("repo_name").count().filter("count > 1"))
    shared_edges, metrics = materialize_with_metrics(
        edges.join(shared_repos, "repo_name", "left_semi"),
        people=F.approx_count_distinct("username"),
    )
    release(shared_repos)
    return shared_edges, metrics["people"]


def _get_next_frontier(
    candidates: DataFrame, last_two_levels: DataFrame, hops: int
) -> tuple[DataFrame, int]:
    """Return the users first reached at distance ``hops`` and their count.

    A BFS level only connects to itself and adjacent levels, so checking the last two levels is
    enough to exclude users already visited at a shorter distance.
    """
    frontier, metrics = materialize_with_metrics(
        candidates.select("username", "seed", F.lit(hops).alias("hops"))
        .unionByName(last_two_levels)
        .groupBy("username")
        .agg(F.min("seed").alias("seed"), F.min("hops").alias("hops"))
        .filter(F.col("hops") == hops),
        found=F.count("*"),
    )
    return frontier, metrics["found"]

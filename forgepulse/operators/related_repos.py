"""Find related repositories by exact Jaccard similarity of their user sets.

Shared users are counted by tiled multiplication of the user-repository matrix with its transpose.
Repositories are partitioned into blocks, and each tile covers a pair of blocks. A user contributes
one row per tile, listing their repositories in both blocks. Each tile counts in memory and emits
only the top matches per repository. The full set of repository pairs is never expanded into rows,
so an account linked to a million repositories does not blow up the shuffle.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.graph.edges import build_user_repo_edges
from forgepulse.plans.joins import spread_join, tiled_join
from forgepulse.plans.lineage import materialize, materialize_with_metrics
from forgepulse.plans.ranking import number_rows, top_per_group
from forgepulse.plans.sets import with_side_suffix
from forgepulse.session import shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINKS_PER_TILE = 5000
# Salt each block's tiles across this many tasks; each merges its top matches before shuffling.
_SALT_BUCKETS = 16
_PAIRS_PER_BATCH = 1 << 21


def find_related_repos(
    edges: DataFrame, top_k: int = 5, min_shared: int = 2, block_size: int = 1024
) -> DataFrame:
    """Return the ``top_k`` matches by Jaccard index for each repository in ``edges``.

    A pair must share at least ``min_shared`` users (minimum one), and ties are broken by name. A
    tile holds up to ``block_size`` squared counts, which affects performance but not the result.
    """
    edges = materialize(edges)
    # Filter early: most repositories have too few users to share ``min_shared`` with another.
    audience_sizes, metrics = materialize_with_metrics(
        edges.groupBy("repo_name")
        .agg(F.count("*").alias("audience"))
        .filter(F.col("audience") >= min_shared),
        repos=F.count("*"),
        links=F.zeroifnull(F.sum("audience")),
    )
    repos = number_rows(audience_sizes, ["repo_name"], "number")
    target_tiles = metrics["links"] // _LINKS_PER_TILE
    num_blocks = max(metrics["repos"] // block_size, math.isqrt(target_tiles)) + 1
    tile_matches = (
        _build_tile_rows(
            spread_join(edges, repos, "repo_name", by="username"), num_blocks
        )
        .withColumn("lane", F.col("block_b") % _SALT_BUCKETS)
        .repartition(shuffle_partitions(edges.sparkSession), "block_a", "lane")
        .groupBy("block_a", "lane", "block_b")
        .applyInArrow(
            lambda tile: _top_matches_in_tile(tile, top_k, min_shared),
            "number bigint, related bigint, shared_people bigint, jaccard double",
        )
    )
    top_matches = top_per_group(
        tile_matches, ["number"], [F.desc("jaccard"), "related"], top_k
    )
    return (
        top_matches.join(repos, "number")
        .join(
            repos.selectExpr("number AS related", "repo_name AS related_name"),
            "related",
        )
        .select("repo_name", "rank", "related_name", "shared_people", "jaccard")
    )


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each AI repository's top five matches by audience overlap, for candidate sourcing."""
    return find_related_repos(build_user_repo_edges(Dataset(spark, data_dir).kept()))


def _build_tile_rows(indexed_edges: DataFrame, num_blocks: int) -> DataFrame:
    """Return the distinct pairs of per-user repository lists in each tile, with user counts."""
    repos = F.sort_array(F.collect_list(F.struct("number", "audience"))).alias("repos")
    block = (F.col("number") % num_blocks).alias("block")
    repo_lists = materialize(indexed_edges.groupBy("username", block).agg(repos))
    user_degrees = repo_lists.groupBy("username").agg(
        F.sum(F.size("repos")).alias("reach")
    )
    eligible_lists = repo_lists.join(
        materialize(user_degrees.filter("reach > 1")), "username"
    )
    sides = (
        with_side_suffix(eligible_lists, side, "username", "reach") for side in "ab"
    )
    # Users of a popular repository often have identical lists, which aggregate before the shuffle.
    return (
        tiled_join(*sides, "username", "reach")
        .groupBy("block_a", "block_b", "repos_a", "repos_b")
        .agg(F.count("*").alias("people"))
    )


class _TileBlock:
    """One block of a tile: its repositories, and the ``row`` and ``repo`` index of each edge."""

    def __init__(self, repo_lists: pa.ChunkedArray) -> None:
        repo_lists = repo_lists.combine_chunks()
        ids, sizes = (field.to_numpy() for field in repo_lists.flatten().flatten())
        self.numbers, first_idx, self.repo = np.unique(
            ids, return_index=True, return_inverse=True
        )
        self.audiences = sizes[first_idx]
        self.row = repo_lists.value_parent_indices().to_numpy()

    def keep_contenders(self, top_k: int) -> None:
        """Prune repositories that cannot rank among the ``top_k`` matches.

        Among repositories with identical users in this tile, only the ``top_k`` with the smallest
        audiences can qualify. This keeps a tile cheap when a few accounts link to every repository.
        """
        row_hashes = np.random.default_rng(0).integers(
            1 << 63, size=(self.row[-1] + 1, 2)
        )
        signatures = np.zeros((len(self.numbers), 2), np.int64)
        np.bitwise_xor.at(signatures, self.repo, row_hashes[self.row])
        order = np.lexsort((self.audiences, *signatures.T))
        mask = np.ones(len(order), bool)
        mask[order[top_k:]] = (
            signatures[order[top_k:]] != signatures[order[:-top_k]]
        ).any(axis=1)
        self.row, self.repo = self.row[mask[self.repo]], self.repo[mask[self.repo]]
        self.repo = np.cumsum(mask)[self.repo] - 1
        self.numbers, self.audiences = self.numbers[mask], self.audiences[mask]


def _top_matches_in_tile(tile: pa.Table, top_k: int, min_shared: int) -> pa.Table:
    left = _TileBlock(tile["repos_a"])
    right = _TileBlock(tile["repos_b"])
    # Keep one extra candidate to allow for a self-match.
    right.keep_contenders(top_k + 1)
    shared_counts = _count_shared_users(left, right, tile["people"].to_numpy())
    shared_counts[left.numbers[:, None] == right.numbers] = 0
    matched_rows = np.flatnonzero(shared_counts.max(axis=1) >= min_shared)
    shared_counts = shared_counts[matched_rows]
    union_counts = left.audiences[matched_rows, None] + right.audiences - shared_counts
    jaccard = np.where(shared_counts >= min_shared, shared_counts / union_counts, 0)

    effective_k = min(top_k, len(right.numbers))
    threshold = np.partition(jaccard, -effective_k, axis=1)[:, -effective_k, None]
    # Columns are sorted by name, so taking the first ones breaks ties at the threshold by name.
    ties = (jaccard == threshold) & (threshold > 0)
    rows, columns = np.nonzero(
        (jaccard > threshold) | ties & (ties.cumsum(axis=1) <= top_k)
    )
    return pa.table(
        {
            "number": left.numbers[matched_rows[rows]],
            "related": right.numbers[columns],
            "shared_people": shared_counts[rows, columns],
            "jaccard": jaccard[rows, columns],
        }
    )


def _count_shared_users(
    left: _TileBlock, right: _TileBlock, weights: np.ndarray
) -> np.ndarray:
    """Return the matrix of shared user counts between ``left`` and ``right`` repositories."""
    shared_counts = np.zeros((len(left.numbers), len(right.numbers)), np.int64)
    starts = np.searchsorted(right.row, left.row)
    sizes = np.searchsorted(right.row, left.row, "right") - starts
    batch_boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIRS_PER_BATCH)) + 1
    for batch in np.split(np.arange(len(sizes)), batch_boundaries):
        counts = sizes[batch]
        offsets = starts[batch] + counts - counts.cumsum()
        right_idx = np.arange(counts.sum()) + np.repeat(offsets, counts)
        cells = (
            np.repeat(left.repo[batch] * shared_counts.shape[1], counts)
            + right.repo[right_idx]
        )
        np.add.at(
            shared_counts.reshape(-1),
            cells,
            np.repeat(weights[left.row[batch]], counts),
        )
    return shared_counts

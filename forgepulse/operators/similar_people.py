"""Find pairs of users with similar repository sets using MinHash locality-sensitive hashing (LSH).

Two sets are compared only if they match in a MinHash band, which is very likely for similar sets
and unlikely otherwise. Within a band they must also pass an exact prefix filter (Xiao et al.,
WWW 2008): sets that share k members must overlap outside their k - 1 most frequent ones, which
prunes pairs that share only popular repositories. Identical sets are deduplicated before
comparison, and the overlap of every returned pair is computed exactly.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.graph.edges import build_user_repo_edges
from forgepulse.plans.joins import tiled_join
from forgepulse.plans.lineage import materialize
from forgepulse.plans.ranking import standings
from forgepulse.plans.sets import (
    with_side_suffix,
    count_shared_members,
    set_fingerprint,
)

# Prevents floating-point error from tightening a bound that is an integer in exact arithmetic.
_EPSILON = 1e-9
# Use the widest band in which a pair at the threshold still matches with at least this probability.
_MIN_BAND_MATCH_PROBABILITY = 1 / 8
_MAX_BAND_WIDTH = 8


def similar_people(
    edges: DataFrame,
    min_jaccard: float = 0.6,
    min_repos: int = 4,
    miss_rate: float = 0.02,
) -> DataFrame:
    """Find user pairs in ``edges`` with a repository-set similarity of at least ``min_jaccard``.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold. More similar pairs
    are missed far less often, and identical sets are never missed.
    """
    if not 0 < min_jaccard <= 1 or not 0 < miss_rate < 1:
        raise ValueError("min_jaccard must lie in (0, 1], and miss_rate in (0, 1)")
    edges = materialize(edges)
    user_sets = materialize(
        edges.groupBy("username")
        .agg(
            F.count("*").alias("size"),
            set_fingerprint("repo_name").alias("set"),
            F.expr("bit_or(shiftleft(1L, hash(repo_name) & 63))").alias("bitmap"),
        )
        .filter(F.col("size") >= min_repos)
    )
    distinct_sets = materialize(
        user_sets.groupBy("set", "size", "bitmap").agg(
            F.min("username").alias("username"), F.count("*").alias("owners")
        )
    )
    identical_pairs = distinct_sets.filter("owners > 1").selectExpr(
        "set AS set_a", "set AS set_b", "size AS shared", "1D AS jaccard"
    )
    set_users = user_sets.select("set", "username").join(
        distinct_sets.select("set", "owners"), "set"
    )
    matches = (
        _find_similar_sets(edges, distinct_sets, min_jaccard, miss_rate)
        .unionByName(identical_pairs)
        .join(with_side_suffix(distinct_sets.select("set", "owners"), "a"), "set_a")
        .join(with_side_suffix(user_sets.select("set", "username"), "b"), "set_b")
    )
    return (
        tiled_join(with_side_suffix(set_users, "a"), matches, "set_a", "owners_a")
        .filter("set_a <> set_b OR username_a < username_b")
        .select(
            F.least("username_a", "username_b").alias("username_a"),
            F.greatest("username_a", "username_b").alias("username_b"),
            F.col("shared").alias("shared_repos"),
            "jaccard",
        )
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users active on nearly the same AI repositories, e.g. teammates, aliases or star rings."""
    return similar_people(build_user_repo_edges(Dataset(spark, data_dir).kept()))


def _find_similar_sets(
    edges: DataFrame, distinct_sets: DataFrame, min_jaccard: float, miss_rate: float
) -> DataFrame:
    """Return the unique pairs of ``distinct_sets`` with a similarity of at least ``min_jaccard``."""
    # Order members globally by user count, adding a fraction from the name's hash to break ties.
    popularity = F.expr(
        "count(*) + shiftrightunsigned(xxhash64(repo_name), 32) / pow(2, 32)"
    )
    repos = materialize(edges.groupBy("repo_name").agg((-popularity).alias("rarity")))
    members = materialize(
        edges.join(distinct_sets, "username")
        .join(repos, "repo_name")
        .select("set", "bitmap", "repo_name", "rarity")
    )
    bands = _find_shared_bands(members, min_jaccard, miss_rate)
    return (
        count_shared_members(
            _find_candidate_pairs(members, bands, min_jaccard), members, "repo_name"
        )
        .selectExpr(
            "set_a", "set_b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )


def _find_shared_bands(
    members: DataFrame, min_jaccard: float, miss_rate: float
) -> DataFrame:
    """For each ``set``, collect the hashes of the MinHash ``bands`` it shares with another set."""
    widths = range(2, _MAX_BAND_WIDTH + 1)
    width = max(
        (w for w in widths if min_jaccard**w >= _MIN_BAND_MATCH_PROBABILITY), default=1
    )
    num_bands = math.ceil(
        math.log(miss_rate) / math.log(max(1 - min_jaccard**width, miss_rate))
    )
    minhashes = [f"min(xxhash64({seed}, member))" for seed in range(num_bands * width)]
    band_hashes = (
        f"xxhash64({', '.join(minhashes[band::num_bands])})"
        for band in range(num_bands)
    )
    bands = materialize(
        members.withColumn("member", F.xxhash64("repo_name"))
        .groupBy("set")
        .agg(F.expr(f"explode(array({', '.join(band_hashes)})) AS band"))
    )
    shared_bands = materialize(bands.groupBy("band").count().filter("count > 1"))
    return (
        bands.join(shared_bands, "band")
        .groupBy("set")
        .agg(F.collect_list("band").alias("bands"))
    )


def _find_candidate_pairs(
    members: DataFrame, bands: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return a superset of the similar pairs that share a band, with the smaller set as ``set_a``.

    The intersection of two similar sets is at least ``overlap_ratio`` times the sum of their sizes.
    That is at least ``min_jaccard`` of the larger set and twice ``overlap_ratio`` of the smaller,
    which determines the lengths of the two prefixes that must overlap.
    """
    overlap_ratio = min_jaccard / (1 + min_jaccard) - _EPSILON
    remaining = F.col("remaining")
    size = F.col("size")
    long_prefixes = materialize(
        standings(members, ["set"], "rarity", F.max("bitmap").alias("bitmap"))
        .withColumns(
            {
                "size": F.col("group_rows"),
                "remaining": F.expr("group_rows - rows_above"),
            }
        )
        .filter(remaining >= size * (min_jaccard - _EPSILON))
        .join(bands, "set")
        .withColumn("band", F.explode("bands"))
        .select(
            F.xxhash64("band", "rarity").alias("bucket"),
            "set",
            "size",
            "remaining",
            "bitmap",
        )
    )
    short_prefixes = long_prefixes.filter(remaining >= size * 2 * overlap_ratio)
    bucket_counts = materialize(short_prefixes.groupBy("bucket").count())
    smaller_sets = with_side_suffix(short_prefixes, "a", "bucket").join(
        bucket_counts, "bucket"
    )
    larger_sets = with_side_suffix(long_prefixes, "b", "bucket").join(
        bucket_counts, "bucket"
    )
    # Each bit that differs between the bitmaps implies a member present in only one of the sets.
    bitmap_bound = F.expr("(size_a + size_b - bit_count(bitmap_a ^ bitmap_b)) / 2")
    max_overlap = F.least("remaining_a", "remaining_b", bitmap_bound)
    return (
        tiled_join(smaller_sets, larger_sets, "bucket", "count")
        .filter(max_overlap >= F.expr("size_a + size_b") * overlap_ratio)
        .filter("size_a < size_b OR size_a = size_b AND set_a < set_b")
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )

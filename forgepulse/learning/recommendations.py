"""Recommend the AI repositories that each user is likely to engage with next.

Repositories belong to candidate groups (the ``shelf`` column): one per owner, one per topic, and
one global group. The model assumes a user picks a group type, then a group of that type in
proportion to their own history, then a repository in proportion to its recent popularity in that
group. Group type probabilities are estimated from all transitions between repositories. A
repository's score is the maximum over its groups, so scoring only the top-ranked repositories in a
user's groups gives the exact top k. Both joins are salted because they are skewed towards a few
popular groups and their top ranks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person, repo_owner
from forgepulse.functions.calendar import created_before
from forgepulse.functions.literals import constant_map
from forgepulse.functions.scoring import match_topic_ids
from forgepulse.plans.joins import spread_join
from forgepulse.plans.lineage import materialize
from forgepulse.plans.ranking import number_rows, top_per_group
from forgepulse.plans.timelines import consecutive_pairs
from forgepulse.rules import Vocabulary

# Ordered from most to least specific.
_CANDIDATE_GROUP_TYPES = ("owner", "topic", "all")
_RANKS_PER_ROW = 1000


def recommend_repos(
    events: DataFrame,
    vocabulary: Vocabulary,
    as_of: date,
    top_k: int = 10,
    half_life_days: int = 365,
) -> DataFrame:
    """Recommend ``top_k`` unseen repositories to each user with events before ``as_of``.

    A user's first interaction with a repository adds 1 to its popularity, and that contribution
    halves every ``half_life_days``.
    """
    history = materialize(
        events.filter(by_person() & created_before(as_of))
        .groupBy("username", "repo_name")
        .agg(F.min("created_at").alias("arrived_at"))
    )
    ranked_repos = _rank_repos_by_popularity(history, vocabulary, as_of, half_life_days)
    group_stats = materialize(
        ranked_repos.groupBy("shelf").agg(
            F.min("place").alias("front"),
            F.max("place").alias("back"),
            F.sum("popularity").alias("shelf_popularity"),
        )
    )
    user_group_counts = materialize(
        _explode_candidate_groups(history, vocabulary)
        .groupBy("username", "kind", "shelf")
        .agg(F.count("*").alias("known"))
    )
    type_share = constant_map(
        _compute_transition_shares(history, vocabulary), "string", "double"
    )[F.col("kind")]
    rank_ranges = materialize(
        spread_join(user_group_counts, group_stats, "shelf", by="username")
        .filter("front + known <= back")
        .select(
            "username",
            (type_share * F.col("known") / F.col("shelf_popularity")).alias("appeal"),
            "front",
            # Extend the range by the user's seen count, as those repositories may all rank first.
            F.least("back", F.expr("front + known") + (top_k - 1)).alias("back"),
        )
    )
    candidates = (
        spread_join(
            _explode_rank_ranges(rank_ranges), ranked_repos, "place", by="username"
        )
        .groupBy("username", "repo_name")
        .agg(F.max(F.expr("appeal * popularity")).alias("score"))
        .join(history, ["username", "repo_name"], "left_anti")
    )
    top_repos = top_per_group(
        candidates, ["username"], [F.desc("score"), "repo_name"], top_k
    )
    return top_repos.select("username", "rank", "repo_name")


def repo_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten AI repositories per user, holding out the dataset's last six months."""
    dataset = Dataset(spark, data_dir)
    return recommend_repos(
        dataset.kept(), dataset.vocabulary, dataset.months.latest(6).start
    )


def _rank_repos_by_popularity(
    history: DataFrame, vocabulary: Vocabulary, as_of: date, half_life_days: int
) -> DataFrame:
    """Assign a global row number (``place``) ordered by group, then by descending popularity."""
    age_days = F.datediff(F.lit(as_of), F.to_date("arrived_at"))
    # Sum integer millionths to avoid floating-point error and keep ties deterministic.
    popularity = F.sum(F.floor(F.pow(0.5, age_days / half_life_days) * 1e6) + 1).alias(
        "popularity"
    )
    repo_groups = _explode_candidate_groups(
        history.groupBy("repo_name").agg(popularity), vocabulary
    )
    sort_keys = ["shelf", F.desc("popularity"), "repo_name"]
    return number_rows(repo_groups, sort_keys, "place")


def _explode_candidate_groups(repos: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode each row by candidate group, adding the group type (``kind``) and key (``shelf``)."""

    def build_group(group_type: str, name: Column) -> Column:
        group_key = F.concat(F.lit(f"{group_type}/"), name.cast("string"))
        return F.struct(F.lit(group_type).alias("kind"), group_key.alias("shelf"))

    topic_groups = F.transform(
        match_topic_ids("repo_name", vocabulary), lambda x: build_group("topic", x)
    )
    other_groups = F.array(
        build_group("owner", repo_owner()), build_group("all", F.lit(""))
    )
    return repos.select("*", F.inline(F.concat(topic_groups, other_groups)))


def _compute_transition_shares(
    history: DataFrame, vocabulary: Vocabulary
) -> dict[str, float]:
    """Return the fraction of transitions by the most specific group type both repos share."""
    first_visits = history.withColumnRenamed("arrived_at", "at")
    repo_cols = ("repo_name", "next_item")
    shared_type = (
        F.when(repo_owner(repo_cols[0]) == repo_owner(repo_cols[1]), "owner")
        .when(
            F.arrays_overlap(*(match_topic_ids(col, vocabulary) for col in repo_cols)),
            "topic",
        )
        .otherwise("all")
    )
    transitions = consecutive_pairs(first_visits, "username", "repo_name")
    counts = dict(
        transitions.select(shared_type.alias("kind")).groupBy("kind").count().collect()
    )
    # Laplace (add-one) smoothing keeps every share above zero.
    total = sum(counts.values()) + len(_CANDIDATE_GROUP_TYPES)
    return {
        group_type: (counts.get(group_type, 0) + 1) / total
        for group_type in _CANDIDATE_GROUP_TYPES
    }


def _explode_rank_ranges(ranges: DataFrame) -> DataFrame:
    """Emit one row per ``place`` from ``front`` to ``back``, in chunks to bound array size."""
    chunk_starts = F.sequence("front", "back", F.lit(_RANKS_PER_ROW))
    chunk = F.sequence("front", F.least("back", F.col("front") + (_RANKS_PER_ROW - 1)))
    return ranges.withColumn("front", F.explode(chunk_starts)).withColumn(
        "place", F.explode(chunk)
    )

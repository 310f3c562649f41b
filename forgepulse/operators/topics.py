"""Engagement by technology category.

An event's full score is attributed to every topic that has a keyword in its repository's name.
Where events are already aggregated by repository, topics are matched after the aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import (
    REVIEW,
    by_person,
    has_username,
    is_code_contribution,
    has_event_type,
)
from forgepulse.functions.aggregates import score_totals, sum_columns
from forgepulse.functions.calendar import month_index, month_label
from forgepulse.functions.scoring import topic_name, match_topic_ids
from forgepulse.operators.scoring import SCORED_COLUMNS, explode_topics
from forgepulse.plans.lineage import materialize
from forgepulse.plans.ranking import median_of_standings, standings, top_per_group
from forgepulse.rules import Vocabulary

ALL = "all"
UNDATED = "unknown"


def tag_with_topics(scored_events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per event and topic, even if several of the topic's keywords match."""
    topic = topic_name(F.col("topic_id"), vocabulary).alias("topic")
    return explode_topics(scored_events, vocabulary).select(
        "event_id", *SCORED_COLUMNS, "topic_id", topic
    )


def topic_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every scored event with each technology category that its repository matches."""
    data = Dataset(spark, data_dir)
    return tag_with_topics(data.scored(), data.rules.vocabulary)


def summarise_topics(scored_events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute totals at four grains: topic and month, topic, month, and overall.

    Each row is also assigned a null topic representing all topics, so the last two grains count
    each event once without a second scan. Events are pre-aggregated to the distinct users and
    distinct repositories of each topic and month before the rollup.
    """
    topic_id = F.col("topic_id")
    month = F.col("month")
    group_keys = [topic_id, F.col("username"), F.col("repo_name")]
    topics_with_rollup = F.array_append(
        match_topic_ids("repo_name", vocabulary), F.lit(None).cast("bigint")
    )
    measures = sum_columns("total_score", "event_count")
    totals = (
        scored_events.groupBy(
            "username", "repo_name", month_index("created_at").alias("month")
        )
        .agg(*score_totals())
        .withColumn("topic_id", F.explode(topics_with_rollup))
        .selectExpr(
            "topic_id",
            "month",
            "stack(2, username, NULL, 0D, 0L, NULL, repo_name, total_score, event_count)"
            " AS (username, repo_name, total_score, event_count)",
        )
        .groupBy(*group_keys, month)
        .agg(*measures)
        .groupingSets([[*group_keys, month], group_keys], *group_keys, month)
        .agg((F.grouping("month") == 0).alias("by_month"), *measures)
        .groupBy(topic_id, month, "by_month")
        .agg(
            *measures,
            F.count("username").alias("user_count"),
            F.count("repo_name").alias("repo_count"),
        )
    )
    by_topic = topic_id.isNotNull()
    by_month = F.col("by_month")
    grain = (
        F.when(by_topic & by_month, "topic_month")
        .when(by_topic, "topic")
        .when(by_month, "month")
        .otherwise(ALL)
    )
    month_or_undated = F.coalesce(month_label(month), F.lit(UNDATED))
    return totals.select(
        grain.alias("grain"),
        F.coalesce(topic_name(topic_id, vocabulary), F.lit(ALL)).alias("topic"),
        F.when(by_month, month_or_undated).otherwise(ALL).alias("month"),
        "total_score",
        "event_count",
        "user_count",
        "repo_count",
    )


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dashboard totals by topic and month, without double counting across topics."""
    data = Dataset(spark, data_dir)
    return summarise_topics(data.scored(), data.rules.vocabulary)


def total_by_topic_month(scored_events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate event count and score by ``topic`` and ``month``, excluding null timestamps."""
    repo_month_totals = (
        scored_events.filter(F.isnotnull("created_at"))
        .groupBy("repo_name", month_index("created_at").alias("month"))
        .agg(*score_totals())
    )
    topic = topic_name(F.col("topic_id"), vocabulary).alias("topic")
    return (
        explode_topics(repo_month_totals, vocabulary)
        .groupBy("topic_id", "month")
        .agg(*sum_columns("event_count", "total_score"))
        .select(
            topic,
            month_label(F.col("month")).alias("month"),
            "event_count",
            "total_score",
        )
    )


def total_by_user_topic(scored_events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the total ``score`` for each ``username`` and ``topic_id`` with at least one event."""
    user_repo_scores = (
        scored_events.filter(has_username())
        .groupBy("username", "repo_name")
        .agg(F.sum("event_score").alias("score"))
    )
    return (
        explode_topics(user_repo_scores, vocabulary)
        .groupBy("username", "topic_id")
        .agg(*sum_columns("score"))
    )


def compute_specialisations(
    scored_events: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each user's topics by descending score, and ``focus``, the sum of squared shares."""
    score = F.col("score")
    # The collected list is bounded: at most one entry per vocabulary topic.
    ranked_topic_ids = F.sort_array(F.collect_list(F.struct(-score, "topic_id")))[
        "topic_id"
    ]
    return (
        total_by_user_topic(scored_events, vocabulary)
        .groupBy("username")
        .agg(
            F.transform(
                ranked_topic_ids, lambda topic_id: topic_name(topic_id, vocabulary)
            ).alias("topics"),
            F.try_divide(F.max(score), F.sum(score)).alias("main_share"),
            F.try_divide(F.sum(score * score), F.sum(score) * F.sum(score)).alias(
                "focus"
            ),
        )
        .selectExpr(
            "username", "topics", "topics[0] AS main_topic", "main_share", "focus"
        )
    )


def user_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's technology categories and degree of specialisation."""
    data = Dataset(spark, data_dir)
    return compute_specialisations(data.scored(), data.rules.vocabulary)


def top_contributors(
    scored_events: DataFrame, vocabulary: Vocabulary, top_n: int = 25
) -> DataFrame:
    """Return the ``top_n`` users per topic by code contribution score, breaking ties by login."""
    contributions = (
        scored_events.filter(by_person() & is_code_contribution())
        .groupBy("username", "repo_name")
        .agg(
            F.sum("event_score").alias("total_score"),
            F.lit(1).alias("repo_count"),
            F.count_if(has_event_type(REVIEW)).alias("review_count"),
        )
    )
    measures = ("total_score", "repo_count", "review_count")
    user_totals = (
        explode_topics(contributions, vocabulary)
        .groupBy("topic_id", "username")
        .agg(*sum_columns(*measures))
    )
    top_users = top_per_group(
        user_totals, ["topic_id"], [F.desc("total_score"), "username"], top_n
    )
    topic = topic_name(F.col("topic_id"), vocabulary).alias("topic")
    return top_users.select(topic, "rank", "username", *measures)


def topic_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top code contributors in each technology category."""
    data = Dataset(spark, data_dir)
    return top_contributors(data.scored(), data.rules.vocabulary)


def topic_inequality(
    scored_events: DataFrame, vocabulary: Vocabulary, top_percent: int = 1
) -> DataFrame:
    """Compute each topic's median user score, ``top_percent`` score share and Gini coefficient.

    All three are exact and derived from the number of users above each distinct total score, which
    avoids pairwise comparisons.
    """
    totals = total_by_user_topic(scored_events.filter(by_person()), vocabulary).drop(
        "username"
    )
    score, tie_count, users_above, user_count = map(
        F.col, ("score", "holders", "rows_above", "group_rows")
    )
    users_below = user_count - users_above - tie_count
    users_in_top = F.greatest(
        F.lit(0),
        F.least(tie_count, F.ceil(user_count * top_percent / 100) - users_above),
    )
    topic_score = F.sum(score * tie_count)
    return (
        standings(materialize(totals), ["topic_id"], "score")
        .groupBy(topic_name(F.col("topic_id"), vocabulary).alias("topic"))
        .agg(
            F.sum(tie_count).alias("people_count"),
            median_of_standings("score").alias("median_score"),
            F.try_divide(F.sum(score * users_in_top), topic_score).alias("top_share"),
            F.try_divide(
                F.sum(score * tie_count * (users_below - users_above)),
                F.sum(tie_count) * topic_score,
            ).alias("gini"),
        )
    )


def score_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated engagement is among the users of each technology category."""
    data = Dataset(spark, data_dir)
    return topic_inequality(data.scored(), data.rules.vocabulary)

"""Co-occurrence of technology categories across users.

A user's *skills* are the topics of their events. The size of this set is bounded by the vocabulary,
regardless of data volume.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person
from forgepulse.functions.literals import constant_map, create_empty_df
from forgepulse.functions.scoring import topic_name
from forgepulse.operators.scoring import explode_topics
from forgepulse.plans.lineage import materialize_with_metrics
from forgepulse.rules import Vocabulary

_ITEMSET_SCHEMA = (
    "topics array<string>, people_count bigint, support double, lift double"
)


def _build_skill_sets(
    ai_events: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, int, Column]:
    """Return each user's sorted ``skills``, the user count, and a map of topic id to user count."""
    topic_ids = list(vocabulary.topic_names)
    skills, metrics = materialize_with_metrics(
        explode_topics(
            ai_events.filter(by_person()).select("username", "repo_name").distinct(),
            vocabulary,
        )
        .groupBy("username")
        .agg(F.sort_array(F.collect_set("topic_id")).alias("skills"))
        .select("skills"),
        people=F.count("*"),
        **{
            f"pool_{topic_id}": F.count_if(F.array_contains("skills", topic_id))
            for topic_id in topic_ids
        },
    )
    topic_sizes = {topic_id: metrics[f"pool_{topic_id}"] for topic_id in topic_ids}
    return skills, metrics["people"], constant_map(topic_sizes, "bigint", "double")


def compute_topic_overlaps(ai_events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the shared user count, Jaccard index and lift for each overlapping topic pair."""
    skills, user_count, topic_sizes = _build_skill_sets(ai_events, vocabulary)
    topic_a = F.col("first")
    topic_b = F.col("second")
    overlap = F.col("shared_people")
    return (
        # Pre-aggregate users with identical skill sets before exploding into topic pairs.
        skills.groupBy("skills")
        .count()
        .withColumn("first", F.explode("skills"))
        .withColumn("second", F.explode("skills"))
        .filter(topic_a < topic_b)
        .groupBy(topic_a, topic_b)
        .agg(F.sum("count").alias("shared_people"))
        .select(
            topic_name(topic_a, vocabulary).alias("topic_a"),
            topic_name(topic_b, vocabulary).alias("topic_b"),
            overlap,
            (overlap / (topic_sizes[topic_a] + topic_sizes[topic_b] - overlap)).alias(
                "jaccard"
            ),
            (
                overlap
                * float(user_count)
                / (topic_sizes[topic_a] * topic_sizes[topic_b])
            ).alias("lift"),
        )
    )


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user overlap between pairs of technology categories to identify related skills."""
    data = Dataset(spark, data_dir)
    return compute_topic_overlaps(data.kept(), data.vocabulary)


def frequent_skill_sets(
    ai_events: DataFrame,
    vocabulary: Vocabulary,
    min_users: int = 3,
    min_percent: int = 1,
) -> DataFrame:
    """Find multi-topic itemsets shared by at least ``min_users`` and ``min_percent`` of users."""
    skills, user_count, topic_sizes = _build_skill_sets(ai_events, vocabulary)
    min_count = max(min_users, -(-user_count * min_percent // 100))
    if min_count > user_count:
        return create_empty_df(ai_events.sparkSession, _ITEMSET_SCHEMA)
    # FPGrowth rounds minSupport up to an integer count; subtract 0.5 to absorb floating-point error.
    model = FPGrowth(itemsCol="skills", minSupport=(min_count - 0.5) / user_count).fit(
        skills
    )
    support = F.col("freq") / user_count
    expected_support = F.aggregate(
        "items",
        F.lit(1.0),
        lambda acc, topic_id: acc * topic_sizes[topic_id] / user_count,
    )
    topic_names = F.transform(
        "items", lambda topic_id: topic_name(topic_id, vocabulary)
    )
    return model.freqItemsets.filter(F.size("items") > 1).select(
        F.sort_array(topic_names).alias("topics"),
        F.col("freq").alias("people_count"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the combinations of technology categories that many users have in common."""
    data = Dataset(spark, data_dir)
    return frequent_skill_sets(data.kept(), data.vocabulary)

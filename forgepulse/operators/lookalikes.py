"""Find people whose technology mix is similar to that of the highest-scoring people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person
from forgepulse.functions.literals import constant
from forgepulse.functions.scoring import match_topic_ids
from forgepulse.functions.vectors import dot_product
from forgepulse.plans.lineage import materialize
from forgepulse.plans.ranking import top_per_group
from forgepulse.rules import Vocabulary


def build_topic_vectors(scored_events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each person's ``total`` score, topic score vector and its L2 ``norm``."""
    topic_cols = _topic_columns(vocabulary)
    topic_scores = [
        F.expr(f"sum(if(array_contains(topics, {topic.topic_id}), score, 0))").alias(
            col_name
        )
        for col_name, topic in zip(topic_cols, vocabulary.topics)
    ]
    return (
        scored_events.filter(by_person())
        .groupBy("username", "repo_name")
        .agg(F.sum("event_score").alias("score"))
        .withColumn("topics", match_topic_ids("repo_name", vocabulary))
        .groupBy("username")
        .agg(F.sum("score").alias("total"), *topic_scores)
        .withColumn("norm", F.sqrt(dot_product(topic_cols, topic_cols)))
    )


def find_top_user_lookalikes(
    scored_events: DataFrame,
    vocabulary: Vocabulary,
    num_seeds: int = 20,
    top_k: int = 10,
) -> DataFrame:
    """Return the ``top_k`` nearest neighbours of each seed user by cosine similarity.

    The seeds are the ``num_seeds`` highest-scoring people. Similarities are ranked to six decimal
    places, with ties broken by higher total score. Only the seed vectors are collected to the
    driver. Similarities are computed within each partition, and each task emits at most ``top_k``
    matches per seed.
    """
    vectors = materialize(build_topic_vectors(scored_events, vocabulary))
    top_rows = vectors.orderBy(F.desc("total"), "username").take(num_seeds)
    seeds = constant(
        [row.asDict() for row in top_rows], f"array<{vectors.schema.simpleString()}>"
    )
    topic_cols = _topic_columns(vocabulary)
    dot = dot_product(topic_cols, [f"model.{col_name}" for col_name in topic_cols])
    similarities = vectors.withColumn("model", F.explode(seeds)).select(
        F.col("model.username").alias("model_username"),
        "username",
        "total",
        F.try_divide(dot, F.expr("norm * model.norm")).alias("similarity"),
    )
    candidates = similarities.filter("similarity > 0 AND username <> model_username")
    order_by = [
        F.expr("floor(similarity * 1e6 + 0.5)").desc(),
        F.desc("total"),
        "username",
    ]
    top_matches = top_per_group(candidates, ["model_username"], order_by, top_k)
    return top_matches.select("model_username", "rank", "username", "similarity")


def lookalike_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten closest matches by technology mix for each of the top twenty people."""
    data = Dataset(spark, data_dir)
    return find_top_user_lookalikes(data.scored(), data.rules.vocabulary)


def _topic_columns(vocabulary: Vocabulary) -> list[str]:
    """Return one column name per topic; scalar columns generate much less code than an array."""
    return [f"topic_{index}" for index in range(len(vocabulary.topics))]

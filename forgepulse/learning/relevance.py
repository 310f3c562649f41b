"""Classify repositories as AI-related using the text in their event payloads.

The keyword filter matches only repository names. This model also uses commit messages, titles,
comments and branch names, so it can correct the filter's false positives and false negatives.
"""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.matching import contains_any_word
from forgepulse.functions.scoring import in_vocabulary
from forgepulse.functions.strict_json import with_json_object
from forgepulse.learning.classifier import train, training_label, with_probability
from forgepulse.operators.scoring import flatten
from forgepulse.plans.lineage import materialize, scratch_folder
from forgepulse.rules import Vocabulary

_PAYLOAD_TEXT_SCHEMA = (
    "commits array<struct<message: string>>, pull_request struct<title: string, body: string>, "
    "issue struct<title: string, body: string>, comment struct<body: string>, ref string"
)
_WORD_BUCKETS = 1 << 13


def build_repo_word_features(events: DataFrame) -> DataFrame:
    """Build a hashed bag of ``words`` for each repository from its payload text.

    Words are counted per hash bucket before being collected, and each bucket is repeated
    ``floor(log2(count)) + 1`` times. This keeps the array small even for text-heavy repositories.
    """
    payload_text = F.concat_ws(
        " ",
        "texts.commits.message",
        "texts.pull_request.title",
        "texts.pull_request.body",
        "texts.issue.title",
        "texts.issue.body",
        "texts.comment.body",
        "texts.ref",
    )
    words = F.regexp_extract_all(F.lower(payload_text), F.lit(r"\p{L}{2,}"), 0)
    bucket = F.when(F.isnotnull("word"), F.pmod(F.hash("word"), F.lit(_WORD_BUCKETS)))
    sublinear_tf = F.expr("if(bucket IS NULL, 0, int(log2(count)) + 1)")
    return (
        with_json_object(
            events.filter(F.isnotnull("repo_name")),
            "payload",
            "texts",
            _PAYLOAD_TEXT_SCHEMA,
        )
        .select("repo_name", F.explode_outer(words).alias("word"))
        .groupBy("repo_name", bucket.alias("bucket"))
        .count()
        .groupBy("repo_name")
        .agg(
            F.flatten(F.collect_list(F.array_repeat("bucket", sublinear_tf))).alias(
                "words"
            )
        )
    )


def score_relevance(
    events: DataFrame, labels: DataFrame, vocabulary: Vocabulary, model_path: str
) -> DataFrame:
    """Train on the labelled repositories, save the model, and score every known repository."""
    repos = materialize(
        build_repo_word_features(events)
        .join(
            labels.select("repo_name", training_label("about_ai")), "repo_name", "full"
        )
        .withColumn("words", F.expr("coalesce(words, array())"))
        .withColumn("keyword_match", in_vocabulary("repo_name", vocabulary))
        .withColumn(
            "whole_keyword",
            contains_any_word(F.lower("repo_name"), vocabulary.keywords),
        )
    )
    preprocessors = [
        HashingTF(
            inputCol="words", outputCol="word_counts", numFeatures=2 * _WORD_BUCKETS
        ),
        Normalizer(inputCol="word_counts", outputCol="word_shares"),
    ]
    train(
        repos,
        ("word_shares", "keyword_match", "whole_keyword"),
        model_path,
        preprocessors,
    )
    return with_probability(repos, model_path).select(
        "repo_name", "keyword_match", "probability"
    )


def repo_relevance_classifier(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each repository's probability of being AI-related and its keyword filter result.

    The model is saved to the new folder ``output``, by default a scratch folder.
    """
    dataset = Dataset(spark, data_dir)
    model_path = output or scratch_folder(spark, "relevance-model")
    events = flatten(dataset.archive())
    labels = dataset.table("repo_labels")
    return score_relevance(events, labels, dataset.vocabulary, model_path)

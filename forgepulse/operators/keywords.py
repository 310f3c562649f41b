"""Keyword vocabulary audits: matches, false positives and false negatives.

Events are aggregated by repository name before keywords are extracted, to avoid repeating the
extraction for every event.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person
from forgepulse.functions.aggregates import score_totals, share_if, sum_if
from forgepulse.functions.calendar import created_in_months
from forgepulse.functions.literals import create_literal_df
from forgepulse.functions.matching import contains_any, contains_any_word, find_labels
from forgepulse.functions.scoring import in_vocabulary, keywords_of
from forgepulse.months import MonthRange
from forgepulse.plans.lineage import materialize, materialize_with_metrics
from forgepulse.rules import Vocabulary
from forgepulse.sources.rule_tables import vocabulary_to_rows

SEPARATORS = "-_./"

_Z_95 = 1.96


def summarise_keyword_matches(
    scored_events: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Aggregate matches per keyword; ``sole_event_count`` counts events unique to that keyword."""
    match_stats = (
        scored_events.groupBy("repo_name", "username")
        .agg(*score_totals())
        .withColumn("keywords", keywords_of("repo_name", vocabulary))
        # The arrays are never empty; explode_outer stops Spark from checking that for each event.
        .withColumn("keyword", F.explode_outer("keywords"))
        .groupBy("keyword")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count_distinct("repo_name").alias("repo_count"),
            F.count_distinct("username").alias("user_count"),
            F.sum("total_score").alias("total_score"),
            sum_if(F.size("keywords") == 1, "event_count").alias("sole_event_count"),
        )
    )
    rows = vocabulary_to_rows(vocabulary)
    keywords = create_literal_df(
        scored_events.sparkSession, rows, "keyword string, topic string"
    )
    return keywords.join(match_stats, "keyword", "left").fillna(0)


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match statistics per keyword, including events that no other keyword matches."""
    data = Dataset(spark, data_dir)
    return summarise_keyword_matches(data.scored(), data.rules.vocabulary)


def find_embedded_matches(
    scored_events: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return matched repositories whose names contain no keyword as a whole word."""
    return (
        scored_events.filter(
            ~contains_any_word(F.lower("repo_name"), vocabulary.keywords)
        )
        .groupBy("repo_name")
        .agg(*score_totals())
        .withColumn("keywords", keywords_of("repo_name", vocabulary))
        .select("repo_name", "keywords", "event_count", "total_score")
    )


def keyword_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories that match only because a keyword is a substring of another word."""
    data = Dataset(spark, data_dir)
    return find_embedded_matches(data.scored(), data.rules.vocabulary)


def find_separator_misses(events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return unmatched repositories with each keyword they would match ignoring separators."""
    translation_table = str.maketrans("", "", SEPARATORS)
    keyword_variants = [
        (keyword.translate(translation_table), keyword)
        for keyword in vocabulary.keywords
        if set(keyword) & set(SEPARATORS)
    ]
    normalised_name = F.translate(F.lower("repo_name"), SEPARATORS, "")
    return (
        events.filter(F.col("repo_name").isNotNull())
        .filter(
            contains_any(normalised_name, [variant for variant, _ in keyword_variants])
        )
        .filter(~in_vocabulary("repo_name", vocabulary))
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("username").alias("user_count"),
        )
        .withColumn(
            "keyword",
            F.explode(find_labels(normalised_name, keyword_variants, "string")),
        )
        .select("repo_name", "keyword", "event_count", "user_count")
    )


def keyword_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories that fail to match a keyword only because their separators differ."""
    data = Dataset(spark, data_dir)
    return find_separator_misses(data.events(), data.vocabulary)


def compute_token_lift(
    events: DataFrame, vocabulary: Vocabulary, min_people: int = 5
) -> DataFrame:
    """Compute the AI engagement lift of each token in unmatched repository names.

    ``lift`` is the share of a token's people who also have an event on a matching repository,
    divided by the same share among all people.
    """
    edges = materialize(
        events.filter(by_person() & F.col("repo_name").isNotNull())
        .select("username", "repo_name")
        .distinct()
        .withColumn("matches", in_vocabulary("repo_name", vocabulary))
    )
    user_engagement, metrics = materialize_with_metrics(
        edges.groupBy("username").agg(F.bool_or("matches").alias("engaged")),
        engaged_share=F.avg(F.col("engaged").cast("double")),
    )
    name_without_owner = F.regexp_extract(F.lower("repo_name"), "(?s)/(.*)", 1)
    tokens = F.array_distinct(
        F.regexp_extract_all(name_without_owner, F.lit("[a-z0-9]{3,}"), 0)
    )
    engaged_share = F.expr("ai_people_count / people_count")
    return (
        edges.filter(~F.col("matches"))
        .join(user_engagement, "username")
        .withColumn("token", F.explode(tokens))
        .groupBy("token")
        .agg(
            F.count_distinct("repo_name").alias("repo_count"),
            F.count_distinct("username").alias("people_count"),
            F.expr("count(DISTINCT username) FILTER (WHERE engaged)").alias(
                "ai_people_count"
            ),
        )
        .filter(F.col("people_count") >= min_people)
        .withColumn(
            "lift", F.try_divide(engaged_share, F.lit(metrics["engaged_share"]))
        )
    )


def keyword_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate keywords from unmatched repository names, scored by AI engagement lift."""
    data = Dataset(spark, data_dir)
    return compute_token_lift(data.events(), data.vocabulary)


def quarterly_adoption(
    events: DataFrame, vocabulary: Vocabulary, months: MonthRange
) -> DataFrame:
    """Count active, new and cumulative people per keyword in each quarter since it first appears."""
    quarter = F.col("quarter")
    quarterly_counts = (
        events.filter(by_person() & created_in_months(months))
        .selectExpr(
            "username",
            "repo_name",
            "year(created_at) * 4 + quarter(created_at) - 1 AS quarter",
        )
        .distinct()
        .withColumn("keyword", F.explode(keywords_of("repo_name", vocabulary)))
        .groupBy("keyword", "username")
        # The set size is bounded by the number of quarters in the range.
        .agg(F.sort_array(F.collect_set("quarter")).alias("quarters"))
        .select("keyword", F.posexplode("quarters").alias("visit", "quarter"))
        .groupBy("keyword", "quarter")
        .agg(
            F.expr("struct(count(*) AS active, count_if(visit = 0) AS new)").alias(
                "people"
            )
        )
    )
    counts_by_quarter = F.col("people")
    first_quarter = F.array_min(F.map_keys(counts_by_quarter))
    window = Window.partitionBy("keyword").orderBy("quarter")
    return (
        quarterly_counts.groupBy("keyword")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("quarter", "people"))).alias(
                "people"
            )
        )
        .withColumn(
            "quarter",
            F.explode(F.sequence(first_quarter, F.lit(months.last_index // 3))),
        )
        .withColumn(
            "active_people", F.coalesce(counts_by_quarter[quarter]["active"], F.lit(0))
        )
        .withColumn(
            "new_people", F.coalesce(counts_by_quarter[quarter]["new"], F.lit(0))
        )
        .withColumn("total_people", F.sum("new_people").over(window))
        .withColumn(
            "growth", F.try_divide("active_people", F.lag("active_people").over(window))
        )
        .withColumn(
            "quarter", F.format_string("%d-Q%d", F.floor(quarter / 4), quarter % 4 + 1)
        )
        .drop("people")
    )


def keyword_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly adoption per keyword, to identify emerging and declining technologies."""
    data = Dataset(spark, data_dir)
    return quarterly_adoption(data.kept(), data.vocabulary, data.months)


def compute_keyword_precision(labels: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute each keyword's precision: the share of its hand-labelled matches that are about AI.

    ``precision_at_most`` is the upper bound of the 95% Wilson interval. A low bound indicates a
    poor keyword rather than a small sample. Holdout labels are excluded.
    """
    p = F.col("precision")
    z_sq_over_n = _Z_95**2 / F.col("labelled_repos")
    margin = F.sqrt(z_sq_over_n * p * (1 - p) + z_sq_over_n * z_sq_over_n / 4)
    return (
        labels.filter("NOT holdout")
        .withColumn("keyword", F.explode(keywords_of("repo_name", vocabulary)))
        .groupBy("keyword")
        .agg(
            F.count("*").alias("labelled_repos"),
            share_if(F.col("about_ai")).alias("precision"),
        )
        .withColumn(
            "precision_at_most", (p + z_sq_over_n / 2 + margin) / (1 + z_sq_over_n)
        )
    )


def keyword_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword precision against the manual labels, to identify keywords to remove."""
    data = Dataset(spark, data_dir)
    return compute_keyword_precision(data.table("repo_labels"), data.vocabulary)

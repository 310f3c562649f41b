"""Evaluate a proposed vocabulary against the archive before adopting it.

A draft is a manually edited table of ``rule_id``, ``keyword`` and ``multiplier``. Its *terms* are
the trimmed, lowercased keywords, and a null multiplier defaults to 1.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import has_username
from forgepulse.functions.matching import contains_any, find_keywords, scan_for_any
from forgepulse.functions.scoring import (
    in_vocabulary,
    tier_multiplier,
    tier_rank,
    type_weight,
)
from forgepulse.plans.lineage import materialize
from forgepulse.plans.ranking import standings
from forgepulse.rules import ScoringRules, TierLadder, Vocabulary
from forgepulse.sources.rule_tables import collect_rules, load_ladder

# Floating-point sums vary slightly with summation order, so round scores to preserve ties.
_SCORE_DECIMALS = 9


def _with_terms(draft: DataFrame) -> DataFrame:
    return draft.selectExpr(
        "rule_id",
        "lower(trim(keyword)) AS term",
        "coalesce(multiplier, 1D) AS multiplier",
    )


def validate_draft(
    draft: DataFrame, events: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Validate each rule, and count the repositories it matches and how many of them are new."""
    rules = _with_terms(draft)
    terms = {row.term for row in collect_rules(rules) if row.term}
    match_counts = (
        events.select("repo_name")
        .distinct()
        .withColumn(
            "term", F.explode(find_keywords(F.lower("repo_name"), sorted(terms)))
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("repo_count"),
            F.count_if(~in_vocabulary("repo_name", vocabulary)).alias("new_repo_count"),
        )
    )
    verdict = (
        F.when(F.expr("term IS NULL OR term = ''"), "blank")
        .when(F.col("multiplier") <= 0, "bad_multiplier")
        .when(
            F.col("rule_id") > F.min("rule_id").over(Window.partitionBy("term")),
            "duplicate",
        )
        .when(F.col("repo_count") == 0, "unused")
        .otherwise("ok")
    )
    return (
        rules.join(match_counts, "term", "left")
        .fillna(0, ["repo_count", "new_repo_count"])
        .select(
            "rule_id", "term", verdict.alias("verdict"), "repo_count", "new_repo_count"
        )
    )


def draft_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors in the proposed vocabulary and each keyword's match counts in the archive."""
    dataset = Dataset(spark, data_dir)
    return validate_draft(
        dataset.table("draft_keywords"), dataset.events(), dataset.vocabulary
    )


def build_draft_ladder(draft: DataFrame) -> TierLadder:
    """Build one tier per draft multiplier, dropping blank terms and non-positive multipliers."""
    valid_rules = _with_terms(draft).filter("term <> '' AND multiplier > 0")
    return load_ladder(
        valid_rules.selectExpr(
            "term AS keyword", "CAST(multiplier AS string) AS tier", "multiplier"
        )
    )


def rescore_under_draft(
    events: DataFrame, rules: ScoringRules, draft_ladder: TierLadder
) -> DataFrame:
    """Compute each user's score and rank under the current and draft rules in a single scan."""
    repo_name = F.lower("repo_name")
    current_keywords = rules.vocabulary.keywords
    draft_keywords = [term for tier in draft_ladder.tiers for term in tier.keywords]

    def sum_scores(keywords: list[str], ladder: TierLadder) -> Column:
        score = F.col("weight") * tier_multiplier(
            tier_rank("repo_name", ladder), ladder
        )
        matched_score = F.when(contains_any(repo_name, keywords), score).otherwise(0.0)
        return F.round(F.sum(matched_score), _SCORE_DECIMALS)

    matches_any_keyword = scan_for_any(
        repo_name, {*current_keywords, *draft_keywords}, rules.vocabulary.matcher
    )
    user_scores = materialize(
        events.filter(has_username() & matches_any_keyword)
        .groupBy("username", "repo_name")
        .agg(F.sum(type_weight("event_type", rules.weights)).alias("weight"))
        .groupBy("username")
        .agg(
            sum_scores(current_keywords, rules.ladder).alias("old_score"),
            sum_scores(draft_keywords, draft_ladder).alias("new_score"),
        )
    )
    unpivoted_scores = user_scores.unpivot(
        [], ["old_score", "new_score"], "rule_set", "score"
    )
    rankings = materialize(standings(unpivoted_scores, ["rule_set"], "score"))
    for prefix in ("old", "new"):
        ranks = rankings.filter(F.col("rule_set") == f"{prefix}_score").selectExpr(
            f"score AS {prefix}_score", f"rows_above + 1 AS {prefix}_rank"
        )
        user_scores = user_scores.join(ranks, f"{prefix}_score")
    return user_scores.select(
        "username", "old_score", "new_score", "old_rank", "new_rank"
    )


def draft_rescore_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each user's score and rank would change under the proposed vocabulary."""
    dataset = Dataset(spark, data_dir)
    draft_ladder = build_draft_ladder(dataset.table("draft_keywords"))
    return rescore_under_draft(dataset.events(), dataset.rules, draft_ladder)

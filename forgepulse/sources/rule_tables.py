"""Turn hand-kept rule tables into rule values, and back.

Rules become constants of the query plan, so scoring needs neither a join nor a shuffle. That
suits settings of a few hundred rows, and their size is checked before anything is collected.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from forgepulse.rules import ScoringRules, Tier, TierLadder, Topic, Vocabulary

MAX_RULE_ROWS = 20_000


def collect_rules(table: DataFrame) -> list[Row]:
    """All rows of a rule table; one with more than ``MAX_RULE_ROWS`` is refused, not cut."""
    rows = table.coalesce(1).take(MAX_RULE_ROWS + 1)
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"a rule set may have at most {MAX_RULE_ROWS} rows")
    return rows


def load_vocabulary(topic_keywords: DataFrame) -> Vocabulary:
    """The vocabulary in a table of ``keyword``, ``topic_id`` and ``topic``."""
    return _build_vocabulary(collect_rules(topic_keywords))


def load_ladder(tier_keywords: DataFrame) -> TierLadder:
    """The tiers in a table of ``keyword``, ``tier`` and ``multiplier``."""
    return _build_ladder(collect_rules(tier_keywords))


def load_rules(
    topic_keywords: DataFrame, tier_keywords: DataFrame, event_weights: DataFrame
) -> ScoringRules:
    """Vocabulary, tiers and the ``weight`` of each ``event_type``, fetched in a single job."""
    rows = collect_rules(
        topic_keywords.withColumn("kind", F.lit("topic"))
        .unionByName(
            tier_keywords.withColumn("kind", F.lit("tier")), allowMissingColumns=True
        )
        .unionByName(
            event_weights.withColumn("kind", F.lit("weight")), allowMissingColumns=True
        )
    )
    return ScoringRules(
        vocabulary=_build_vocabulary(row for row in rows if row.kind == "topic"),
        ladder=_build_ladder(row for row in rows if row.kind == "tier"),
        weights={row.event_type: row.weight for row in rows if row.kind == "weight"},
    )


def rules_to_rows(rules: ScoringRules) -> dict[str, list[dict]]:
    """The rows of the three tables from which :func:`load_rules` would load ``rules``."""
    return {
        "topic_keywords": vocabulary_to_rows(rules.vocabulary),
        "tier_keywords": [
            {"keyword": keyword, "tier": tier.name, "multiplier": tier.multiplier}
            for tier in rules.ladder.tiers
            for keyword in tier.keywords
        ],
        "event_weights": [
            {"event_type": event_type, "weight": weight}
            for event_type, weight in rules.weights.items()
        ],
    }


def vocabulary_to_rows(vocabulary: Vocabulary) -> list[dict]:
    """One row for each keyword of each topic."""
    return [
        {"keyword": keyword, "topic_id": topic.topic_id, "topic": topic.name}
        for topic in vocabulary.topics
        for keyword in topic.keywords
    ]


def _build_vocabulary(rows: Iterable[Row]) -> Vocabulary:
    return Vocabulary(
        tuple(Topic(*group) for group in _group_keywords_by(rows, "topic_id", "topic"))
    )


def _build_ladder(rows: Iterable[Row]) -> TierLadder:
    return TierLadder(
        tuple(Tier(*group) for group in _group_keywords_by(rows, "tier", "multiplier"))
    )


def _group_keywords_by(rows: Iterable[Row], *fields: str) -> list[tuple]:
    groups = defaultdict(set)
    for row in rows:
        groups[tuple(row[field] for field in fields)].add(row.keyword or "")
    return [(*key, tuple(sorted(keywords))) for key, keywords in sorted(groups.items())]

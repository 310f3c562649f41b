"""Scoring rules as plain Python values: AI repository keywords, tiers and event weights."""

from forgepulse.rules.builtin import BUILTIN_RULES
from forgepulse.rules.model import (
    BASE_TIER,
    DEFAULT_WEIGHT,
    ELITE_TIER,
    NO_TIER,
    ScoringRules,
    Tier,
    TierLadder,
    Topic,
    Vocabulary,
)

__all__ = [
    "BASE_TIER",
    "BUILTIN_RULES",
    "DEFAULT_WEIGHT",
    "ELITE_TIER",
    "NO_TIER",
    "ScoringRules",
    "Tier",
    "TierLadder",
    "Topic",
    "Vocabulary",
]

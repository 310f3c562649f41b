"""Value types for scoring rules.

Keywords are matched as literal substrings of a repository's lowercased ``owner/name``. There are
no word boundaries or wildcards, and punctuation is significant.
"""

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

BASE_TIER = "BASE"
ELITE_TIER = "ELITE"
NO_TIER = "NONE"
BASE_MULTIPLIER = 1.0
DEFAULT_WEIGHT = 1
MATCHERS = ("jvm", "arrow")


def _validate_keywords(label: str, keywords: tuple[str, ...]) -> None:
    if isinstance(keywords, str):
        raise ValueError(f"{label} needs a sequence of keywords, not one string")
    if not all(keywords):
        raise ValueError(
            f"{label} has an empty keyword, which would match every repository"
        )


@dataclass(frozen=True)
class Topic:
    """A technology category and the keywords that assign a repository to it."""

    topic_id: int
    name: str
    keywords: tuple[str, ...]

    def __post_init__(self) -> None:
        _validate_keywords(f"topic {self.name!r}", self.keywords)


@dataclass(frozen=True)
class Vocabulary:
    """The topics whose keywords classify a repository as an AI project.

    ``matcher`` selects the keyword matching engine. It only affects performance.
    """

    topics: tuple[Topic, ...]
    matcher: str = field(default="jvm", compare=False)

    def __post_init__(self) -> None:
        if self.matcher not in MATCHERS:
            raise ValueError(f"the matcher must be one of {', '.join(MATCHERS)}")
        if len(set(self.topic_names.values())) < len(self.topics):
            raise ValueError("every topic needs an id and a name of its own")

    @property
    def keywords(self) -> list[str]:
        """All distinct keywords, sorted by code point."""
        return sorted({keyword for topic in self.topics for keyword in topic.keywords})

    @property
    def topic_names(self) -> dict[int, str]:
        return {topic.topic_id: topic.name for topic in self.topics}


@dataclass(frozen=True)
class Tier:
    """A class of repositories whose event weights are scaled by ``multiplier``."""

    name: str
    multiplier: float
    keywords: tuple[str, ...]

    def __post_init__(self) -> None:
        _validate_keywords(f"tier {self.name!r}", self.keywords)
        if not (math.isfinite(self.multiplier) and self.multiplier > 0):
            raise ValueError(f"tier {self.name!r} needs a positive, finite multiplier")


@dataclass(frozen=True)
class TierLadder:
    """Tiers ranked by multiplier. Rank 0 is the base tier, which needs no keyword."""

    tiers: tuple[Tier, ...]

    @property
    def ranked(self) -> list[Tier]:
        """All tiers, including the base tier, indexed by rank."""
        sorted_tiers = sorted(self.tiers, key=lambda tier: (tier.multiplier, tier.name))
        return [Tier(BASE_TIER, BASE_MULTIPLIER, ()), *sorted_tiers]

    def keywords_of(self, name: str) -> list[str]:
        """Return the keywords of the named tier, or an empty list if it does not exist."""
        return [
            keyword
            for tier in self.tiers
            if tier.name == name
            for keyword in tier.keywords
        ]


@dataclass(frozen=True)
class ScoringRules:
    """Rules that score events on matching repositories as event weight times tier multiplier."""

    vocabulary: Vocabulary
    ladder: TierLadder
    weights: Mapping[str, int]

    @property
    def fingerprint(self) -> str:
        """A hash of the rules that affect scores, used to detect stale stored results."""
        tiers = [
            (tier.name, tier.multiplier, sorted(tier.keywords))
            for tier in self.ladder.ranked
        ]
        content = (self.vocabulary.keywords, tiers, sorted(self.weights.items()))
        return hashlib.sha256(repr(content).encode()).hexdigest()

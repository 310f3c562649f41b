"""Score developers' engagement with AI projects from code-hosting activity using Spark."""

from forgepulse.dataset import Dataset
from forgepulse.months import STUDY_PERIOD, MonthRange
from forgepulse.rules import BUILTIN_RULES, ScoringRules
from forgepulse.session import build_session

__all__ = [
    "BUILTIN_RULES",
    "STUDY_PERIOD",
    "Dataset",
    "MonthRange",
    "ScoringRules",
    "build_session",
]

"""Structured Streaming jobs that update tables as archive files or raw dumps arrive.

Events can arrive months late and must still be counted, so no job sets a watermark. State is kept
on disk, in RocksDB or in the job's own tables.
"""

from forgepulse.streaming.base import StreamJob
from forgepulse.streaming.corrections import ScoreCorrections
from forgepulse.streaming.distinct_events import DistinctEvents
from forgepulse.streaming.fork_to_pull import ForkToPull
from forgepulse.streaming.month_close import MonthClose
from forgepulse.streaming.monthly_scores import MonthlyScores
from forgepulse.streaming.promotions import TierPromotions
from forgepulse.streaming.scored_lines import ScoredLines
from forgepulse.streaming.sessions import WorkSessions
from forgepulse.streaming.topic_trends import TopicTrends

__all__ = [
    "DistinctEvents",
    "ForkToPull",
    "MonthClose",
    "MonthlyScores",
    "ScoreCorrections",
    "ScoredLines",
    "StreamJob",
    "TierPromotions",
    "TopicTrends",
    "WorkSessions",
]

"""Tests for scoring: hand-computed scores under the built-in rules, and the query plan."""

import re

import pytest

from forgepulse import BUILTIN_RULES, MonthRange
from forgepulse.operators.events import scored_events
from forgepulse.operators.monthly import total_by_user_month
from forgepulse.operators.scoring import (
    SCORED_COLUMNS,
    sort_by_time,
    explode_topics,
    score_archive,
)
from forgepulse.operators.skill_levels import assign_levels
from forgepulse.operators.users import assign_tiers, total_by_user
from forgepulse.sources.archive import read_archive
from tests.support import RULES, archive, event, get_executed_plan, rows, scored

MULTIPLIER_AND_TOPICS = {
    "HuggingFace/Transformers": (2.0, [1]),
    "langchain-ai/langgraph": (3.5, [2]),
    "acme/autogen": (1.0, [2]),
    "acme/aider": (1.5, [3]),
    "deepseek-ai/DeepSeek-V3": (1.0, [6]),
    "deepseek-ai/DeepSeek-R1": (5.0, [4, 6]),
    "huggingface/trl": (2.0, [1, 8]),
    "acme/cursor-mcp-server": (3.5, [3, 13]),
    "qdrant/website": (1.0, [15]),
    "acme/llama.cpp": (1.0, [12]),
    "acme/modify-headers": (3.5, [2]),
    "acme/unsloth-ollama": (5.0, [8, 12]),
}
UNMATCHED_REPOS = [
    "acme/llama-cpp-python",
    "run-llama/llama_index",
    "vercel/ai",
    "acme/web-shop",
    "",
    None,
]
GOLDEN_EVENTS = [
    event("ana", "vllm-project/vllm", "ReleaseEvent", "2021-01-01 00:00:00"),
    event("ana", "huggingface/trl", "PushEvent", "2021-01-31 23:59:59"),
    event("ana", "ollama/ollama", "WatchEvent", "2021-02-01 00:00:00"),
    event("bo", "langchain-ai/langgraph", "PullRequestReviewEvent", "2024-02-29 12:00"),
    event("bo", "langchain-ai/langgraph", "PullRequestReviewEvent", "2024-02-29 12:00"),
    event("ci[bot]", "acme/llama.cpp", "CreateEvent", "2026-03-31 23:59:59"),
    event(None, "acme/aider", "ForkEvent", "2024-02-10 08:00"),
    event("cy", "acme/ragas", "pushevent", None),
    event("cy", "acme/garak", None, "2020-12-31 23:59:59", shard="202101"),
    event("ed", "ollama/ollama", "IssuesEvent", "2024-02-12 07:00"),
    event("ana", "vllm-project/vllm", "ReleaseEvent", "2020-12-31 23:59:59"),
    event("ana", "vllm-project/vllm", "ReleaseEvent", "2026-04-01 00:00:00"),
    event("di", "acme/web-shop"),
    event("di", None),
]


@pytest.fixture(scope="module")
def golden(spark):
    return score_archive(archive(spark, GOLDEN_EVENTS), BUILTIN_RULES)


def test_repo_names_map_to_multiplier_and_topics(spark):
    events = [event(repo=name) for name in [*MULTIPLIER_AND_TOPICS, *UNMATCHED_REPOS]]
    scored_df = score_archive(archive(spark, events), BUILTIN_RULES)
    topic_rows = rows(
        explode_topics(scored_df, BUILTIN_RULES.vocabulary),
        "repo_name",
        "multiplier",
        "topic_id",
    )
    assert sorted(topic_rows) == sorted(
        (name, multiplier, topic)
        for name, (multiplier, topics) in MULTIPLIER_AND_TOPICS.items()
        for topic in topics
    )


def test_event_types_map_to_weights(spark):
    weights = {
        **{"ReleaseEvent": 30, "PullRequestReviewEvent": 25, "DeploymentEvent": 25},
        **{
            "PullRequestEvent": 20,
            "CheckRunEvent": 15,
            "PushEvent": 10,
            "WorkflowRunEvent": 10,
        },
        **{"MemberEvent": 10, "IssuesEvent": 5, "IssueCommentEvent": 4, "ForkEvent": 2},
        **{
            "WatchEvent": 1,
            "PullRequestReviewCommentEvent": 1,
            "pushevent": 1,
            None: 1,
        },
    }
    result_df = scored(spark, [event(kind=event_type) for event_type in weights])
    assert dict(rows(result_df, "event_type", "weight")) == weights


def test_scored_events_sort_by_time_with_nulls_first(golden):
    scores = [row.event_score for row in sort_by_time(golden).collect()]
    assert scores == [2.0, 1.0, 150.0, 20.0, 1.5, 3.0, 7.5, 87.5, 87.5, 1.0]


def test_user_totals(golden):
    columns = ("username", "total_score", "event_count", "repo_count", "active_months")
    assert sorted(rows(total_by_user(golden), *columns)) == [
        ("ana", 171.5, 3, 3, 2),
        ("bo", 175.0, 2, 1, 1),
        ("ci[bot]", 1.0, 1, 1, 1),
        ("cy", 3.0, 2, 2, 1),
        ("ed", 7.5, 1, 1, 1),
    ]


def test_user_tiers_and_bands(golden):
    tiers_df = assign_tiers(golden, BUILTIN_RULES.ladder, min_events=1, cuts=(3, 175))
    assert sorted(rows(tiers_df, "username", "tier", "score_band")) == [
        ("ana", "ELITE", 1),
        ("bo", "AGENTIC", 2),
        ("ci[bot]", "BASE", 0),
        ("cy", "BUILDER", 1),
        ("ed", "VIBE/USER", 1),
    ]


def test_late_arriving_row_counts_in_its_event_month(golden):
    monthly_df = total_by_user_month(golden).filter("username = 'cy'")
    assert rows(monthly_df) == [("cy", "2020-12", 1, 1, 1)]


def test_each_skill_level_is_assigned_by_its_criteria(spark):
    l6_events = [
        event("L6", "x/agent-hub", "ReleaseEvent", f"2024-0{n}-01") for n in (1, 2, 3)
    ]
    events = [
        *[event("L1", "x/agent-hub", "WatchEvent")] * 9,
        *[event("L2", "x/agent-hub")] * 2,
        *(event("L3", repo) for repo in ("x/tuner", "x/tify", "x/agent-hub")),
        *[event("L4", "x/tify")] * 3,
        *[event("L5", "x/agent-hub", "ReleaseEvent")] * 3,
    ]
    levels_df = assign_levels(scored(spark, events + l6_events), RULES.ladder)
    assert sorted(rows(levels_df, "username", "level")) == [
        (f"L{n}", f"L{n}") for n in range(1, 7)
    ]


def test_report_accepts_month_range_and_rules_and_stays_sorted(spark, sample_dir):
    months = MonthRange("202401", "202412")
    result_df = scored_events(spark, sample_dir, months=months, rules=BUILTIN_RULES)
    times = [row.created_at for row in result_df.collect()]
    assert (
        0 < len(times) < scored_events(spark, sample_dir, rules=BUILTIN_RULES).count()
    )
    assert times == [None] * times.count(None) + sorted(filter(None, times))


def test_scoring_prunes_partitions_and_columns_without_shuffle(spark, tmp_path):
    events = [
        event(time="2020-12-01"),
        event(time="2021-01-01"),
        event(time="2026-04-01"),
    ]
    archive(spark, events).write.partitionBy("shard").parquet(str(tmp_path / "archive"))
    result_df = score_archive(read_archive(spark, str(tmp_path / "archive")), RULES)
    assert rows(result_df, "shard") == [("202101",)]
    plan = get_executed_plan(result_df.select(*SCORED_COLUMNS))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 202101", plan)
    assert "actor:struct<login:string>,repo:struct<name:string>,created_at" in plan
    assert "Exchange" not in plan and "Python" not in plan

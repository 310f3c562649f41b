"""Hand-computed test cases for the analyses, mostly with different parameters than the reports."""

from datetime import date

import pytest

from forgepulse import MonthRange
from forgepulse.graph.affinity import propagate_affinity
from forgepulse.graph.forks import aggregate_fork_scores
from forgepulse.graph.influence import page_rank
from forgepulse.operators.adopters import compute_adoption_lead_times
from forgepulse.operators.archive_health import find_outages, summarise_shard_quality
from forgepulse.operators.drafts import build_draft_ladder, rescore_under_draft
from forgepulse.operators.keywords import compute_keyword_precision
from forgepulse.operators.mobility import retention_by_cohort, yearly_owner_totals
from forgepulse.operators.monthly import (
    activity_streaks,
    top_score_gains,
    monthly_leaders,
    total_by_user_month,
)
from forgepulse.operators.profiles import find_hireable_contributors, find_job_changes
from forgepulse.operators.pull_requests import summarise_reviewers
from forgepulse.operators.repos import (
    build_name_history,
    find_star_spikes,
    star_to_pull_funnel,
)
from forgepulse.operators.topics import summarise_topics, topic_inequality
from forgepulse.operators.working_hours import busiest_hours
from tests.support import (
    RULES,
    archive,
    at,
    delivery,
    event,
    flat,
    make_df,
    rows,
    scored,
    table,
)

WINTER = MonthRange("202311", "202403")


def make_monthly_events(login: str, *months: str) -> list[dict]:
    return [event(login, time=f"{month}-15") for month in months]


def test_streaks_stay_within_range_and_ties_pick_earliest(spark):
    events_df = flat(
        spark,
        make_monthly_events(
            "ana", "2023-10", "2023-11", "2023-12", "2024-02", "2024-03"
        ),
    )
    assert rows(activity_streaks(events_df, WINTER)) == [("ana", 2, 2, "2023-11", 2)]


def test_cohort_retention_includes_inactive_months(spark):
    events_df = flat(
        spark,
        make_monthly_events("ana", "2024-01", "2024-03")
        + make_monthly_events("bo", "2024-01"),
    )
    retention = rows(
        retention_by_cohort(events_df, WINTER), "months_since", "retention"
    )
    assert sorted(retention) == [(0, 1.0), (1, 0.0), (2, 0.5)]


def test_score_gains_compare_against_previous_period(spark):
    events = make_monthly_events(
        "old", "2023-01", "2024-02", "2024-03", "2024-03", "2024-03"
    )
    events += make_monthly_events("new", "2024-03") + make_monthly_events(
        "flat", "2024-02", "2024-03"
    )
    assert sorted(rows(top_score_gains(scored(spark, events), WINTER.latest(1)))) == [
        (1, "old", 30.0, 10.0, 20.0, False),
        (2, "new", 10.0, 0.0, 10.0, True),
    ]


def test_score_halves_with_each_half_life(spark):
    profile = {
        "login": "ana",
        "fetched_at": at("2024-01-01"),
        "is_open": True,
        "hireable": True,
    }
    scored_df = scored(
        spark, [event(time="2024-03-22 23:59"), event(time="2024-04-01")]
    )
    shortlist_df = find_hireable_contributors(
        scored_df, table(spark, "user_profiles", [profile]), WINTER, 5
    )
    assert rows(shortlist_df, "total_score", "fresh_score") == [(10.0, 2.5)]


def test_topic_inequality_for_four_users(spark):
    events = [event(login) for login in "abcddddd"]
    assert rows(
        topic_inequality(scored(spark, events), RULES.vocabulary, top_percent=50)
    ) == [("Tuning, evals", 4, 10.0, 0.75, 0.375)]


def test_funnel_steps_count_only_in_order(spark):
    event_types = ["PullRequestEvent", "ForkEvent", "WatchEvent"] * 3
    events = [
        event(kind=event_type, time=f"2024-02-0{day + 1}")
        for day, event_type in enumerate(event_types)
    ]
    events += [
        event("bo", kind=event_types[hour], time=f"2024-02-01 0{hour}:00")
        for hour in range(5)
    ]
    assert rows(star_to_pull_funnel(flat(spark, events))) == [
        ("acme/lora", 2, 2, 1, 4.0)
    ]


def test_star_spikes_use_trailing_window_as_baseline(spark):
    events = [
        event(f"fan{i}", kind="WatchEvent", time=f"2024-02-0{day}")
        for day, stars in {1: 3, 3: 3, 6: 3, 7: 6}.items()
        for i in range(stars)
    ]
    spikes_df = find_star_spikes(
        flat(spark, events * 2), min_stars=3, min_ratio=4, baseline_days=2
    )
    assert sorted(rows(spikes_df, "day", "prior_stars")) == [
        (date(2024, 2, day), prior_stars)
        for day, prior_stars in [(1, 0), (6, 0), (7, 3)]
    ]


def test_reused_repo_name_starts_new_period(spark):
    names = ["x/site", "x/site", "x/tuner", "x/site", "x/site", "x/lora"]
    times = [
        f"2024-02-0{suffix}"
        for suffix in ("1", "2 08:00", "2 09:00", "2 10:00", "3", "4")
    ]
    events_df = flat(
        spark, [event(repo=name, time=time) for name, time in zip(names, times)]
    )
    assert sorted(
        rows(build_name_history(events_df, RULES.vocabulary, RULES.ladder))
    ) == [
        (1, 1, "x/site", at(times[0]), at(times[2]), None),
        (1, 2, "x/tuner", at(times[2]), at(times[3]), 2.0),
        (1, 3, "x/site", at(times[3]), at(times[5]), None),
        (1, 4, "x/lora", at(times[5]), None, 1.0),
    ]


def test_outages_include_period_boundaries(spark):
    archive_df = archive(
        spark, [event(time="2024-02-01 06:59"), event(time="2024-02-01 12:00")]
    )
    deliveries = [
        delivery(n, event(time="2024-02-01 05:59", event_id=n // 2)) for n in range(3)
    ]
    outages_df = find_outages(
        archive_df,
        table(spark, "event_deliveries", deliveries),
        MonthRange("202402", "202402"),
    )
    assert sorted(rows(outages_df)) == [
        (at("2024-02-01 00:00"), at("2024-02-01 06:00"), 6, 2),
        (at("2024-02-01 13:00"), at("2024-03-01 00:00"), 29 * 24 - 13, 0),
    ]


def test_totals_that_differ_only_by_float_error_share_a_rank(spark):
    draft_df = table(
        spark, "draft_keywords", [{"rule_id": 1, "keyword": "web", "multiplier": 0.1}]
    )
    events = [event("ana", f"web/{i}", "WatchEvent") for i in range(10)]
    events = flat(spark, [*events, event("bo", "web/0"), event("cy")])
    rank_changes = rows(
        rescore_under_draft(events, RULES, build_draft_ladder(draft_df))
    )
    assert sorted(rank_changes) == [
        ("ana", 0, 1, 2, 1),
        ("bo", 0, 1, 2, 1),
        ("cy", 10, 0, 1, 3),
    ]


def test_shard_quality_issues_are_counted_by_type(spark):
    null_event = event(None, None, None, None, event_id=2)
    wrong_shard_events = [
        event(time=time, shard="202402") for time in ("2024-01-31", "2024-03-01")
    ]
    assert rows(
        summarise_shard_quality(
            archive(spark, [event(), null_event, null_event, *wrong_shard_events])
        )
    ) == [("202402", 5, 2, 2, 2, 2, 2, 1, 1, at("2024-01-31"), at("2024-03-01"))]


def test_leaders_are_ranked_per_month_with_login_tiebreaker(spark):
    events = [event(login) for login in ("bo", "Cy", "ana", "ana", None, None, None)]
    monthly_df = total_by_user_month(
        scored(spark, events + make_monthly_events("bo", "2024-03"))
    )
    assert sorted(rows(monthly_leaders(monthly_df, count=2))) == [
        ("2024-02", 1, "ana", 20.0),
        ("2024-02", 2, "Cy", 10.0),
        ("2024-03", 1, "bo", 10.0),
    ]


def test_multi_topic_event_counts_once_in_totals(spark):
    events = [event("ana", "x/agent-lora"), event("ana", time=None), event(None)]
    assert sorted(rows(summarise_topics(scored(spark, events), RULES.vocabulary))) == [
        ("all", "all", "all", 30.0, 3, 1, 2),
        ("month", "all", "2024-02", 20.0, 2, 1, 2),
        ("month", "all", "unknown", 10.0, 1, 1, 1),
        ("topic", "Agents", "all", 10.0, 1, 1, 1),
        ("topic", "Tuning, evals", "all", 30.0, 3, 1, 2),
        ("topic_month", "Agents", "2024-02", 10.0, 1, 1, 1),
        ("topic_month", "Tuning, evals", "2024-02", 20.0, 2, 1, 2),
        ("topic_month", "Tuning, evals", "unknown", 10.0, 1, 1, 1),
    ]


def test_page_rank_flows_to_reviewers_and_redistributes_from_dangling_nodes(spark):
    edges_df = make_df(spark, [("a", "b"), ("a", "c"), ("b", "c")], "source", "target")
    ranks = dict(rows(page_rank(edges_df, iterations=1, damping=0.5), "node", "rank"))
    # Each node gets 1/6 from teleportation and 1/18 from dangling node c.
    # Nodes b and c each get 1/12 from a, and c also gets 1/6 from b.
    assert ranks == pytest.approx({"a": 8 / 36, "b": 11 / 36, "c": 17 / 36})


def test_affinity_decays_with_each_hop_from_seed_repo(spark):
    pairs = [
        ("ana", "x/lora"),
        ("ana", "near"),
        ("bo", "near"),
        ("bo", "far"),
        ("cy", "apart"),
    ]
    edges_df = make_df(spark, pairs, "username", "repo_name")
    # After iteration 1, ana = 1/2 and "near" = 1/8; after iteration 2, ana = 9/16 and bo = 1/16.
    assert sorted(
        rows(propagate_affinity(edges_df, RULES.vocabulary, iterations=2, decay=0.5))
    ) == [
        ("apart", 1, 0.0),
        ("far", 1, 1 / 32),
        ("near", 2, 5 / 32),
    ]


def test_working_hours_wrap_around_midnight_and_include_low_activity_users(spark):
    times = ["01 22:00", "01 22:59", "02 22:30", "02 05:10", "02 12:00"]
    events = [event(time=f"2024-02-{time}") for time in times]
    events += [
        event("bo", time="2024-02-01 09:00"),
        event("cy", time=None),
        event("ci[bot]"),
    ]
    hours_df = busiest_hours(flat(spark, events))
    assert sorted(rows(hours_df)) == [("ana", 4, 22, 0.75), ("bo", 1, 2, 1.0)]


def test_keyword_precision_has_wilson_bound_and_ignores_holdout_labels(spark):
    labels = [
        {"repo_name": f"x/lora{i}", "about_ai": i < 5, "holdout": i == 10}
        for i in range(11)
    ]
    [actual] = rows(
        compute_keyword_precision(table(spark, "repo_labels", labels), RULES.vocabulary)
    )
    assert actual == ("lora", 10, 0.5, pytest.approx(0.7634, abs=1e-4))


def test_reactivated_user_is_neither_new_nor_retained(spark):
    events = make_monthly_events(
        "ana", "2021-03", "2022-03", "2024-03"
    ) + make_monthly_events("bo", "2022-05")
    events += [
        event("bo", "ACME/tuner", time="2022-06-01"),
        event("cy", kind="WatchEvent"),
    ]
    assert sorted(rows(yearly_owner_totals(scored(spark, events)))) == [
        ("acme", 2021, 1, 1, 0, 10.0),
        ("acme", 2022, 2, 1, 1, 40.0),
        ("acme", 2024, 1, 0, 0, 10.0),
    ]


def test_job_changes_skip_nulls_and_normalise_company_names(spark):
    company_by_year = {
        2021: "Acme",
        2022: " @acme",
        2023: None,
        2024: "Bolt",
        2025: "acme",
    }
    profiles = [
        {
            "login": login,
            "fetch_id": year,
            "fetched_at": at(f"{year}-06-01"),
            "company": company,
        }
        for year, company in company_by_year.items()
        for login in ("ana", "not engaged")
    ]
    job_changes_df = find_job_changes(
        scored(spark, [event()] * 2), table(spark, "user_profiles", profiles)
    )
    assert sorted(rows(job_changes_df)) == [
        (2024, "acme", "bolt", 1, 20.0),
        (2025, "bolt", "acme", 1, 20.0),
    ]


def test_nested_fork_scores_roll_up_to_root_repo(spark):
    events = [
        event(kind="ForkEvent", repo_id=parent_id, payload={"forkee": {"id": fork_id}})
        for parent_id, fork_id in [(1, 2), (2, 3), (1, 4)]
    ] + [event(repo_id=3), event(repo_id=9)]
    fork_scores_df = aggregate_fork_scores(flat(spark, events), scored(spark, events))
    assert sorted(rows(fork_scores_df)) == [
        (1, 2, 4.0, 12.0, 16.0),
        (9, 0, 10.0, 0.0, 10.0),
    ]


def test_reviewer_summary_measures_time_to_first_review_and_excludes_self_reviews(
    spark,
):
    def make_pr_event(login: str, pr_id: int, hour: int, **fields) -> dict:
        event_type = (
            "PullRequestReviewEvent" if "review" in fields else "PullRequestEvent"
        )
        payload = {"pull_request": {"id": pr_id, "user": {"login": "ana"}}, **fields}
        return event(
            login, kind=event_type, time=f"2024-02-01 {hour:02}:00", payload=payload
        )

    events = [make_pr_event("ana", pr_id, 1, action="opened") for pr_id in (1, 2)]
    reviews = [
        ("bo", 1, 3, "commented"),
        ("bo", 1, 9, "approved"),
        ("bo", 2, 6, "commented"),
    ]
    reviews += [("bo", 3, 2, "commented"), ("ana", 1, 2, "approved")]
    events += [
        make_pr_event(*review[:3], review={"state": review[3]}) for review in reviews
    ]
    assert rows(summarise_reviewers(flat(spark, events))) == [("bo", 3, 1, 3.5)]


def test_tied_adopters_get_same_early_adopter_status(spark):
    adoption_days = {"lora": [1, 2, 2, 5], "tuner": [1, 3, 6, 9]}
    events = [
        event(login, f"x/{keyword}", time=f"2024-02-0{day}")
        for keyword in adoption_days
        for login, day in zip(("ana", "bo", "cy", "dee"), adoption_days[keyword])
    ] + [event("dee", kind="WatchEvent", time="2024-01-01")]
    lead_times_df = compute_adoption_lead_times(
        flat(spark, events), RULES.vocabulary, WINTER, early_percent=50
    )
    assert sorted(rows(lead_times_df)) == [
        ("ana", 2, ["lora", "tuner"], 2.25),
        ("bo", 2, ["tuner"], 1.5),
        ("cy", 2, [], None),
        ("dee", 2, [], None),
    ]

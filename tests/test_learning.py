"""Tests for model accuracy on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forgepulse import Dataset, MonthRange
from forgepulse.functions.calendar import created_before
from forgepulse.learning.automation import automation_classifier, detect_automation
from forgepulse.learning.embeddings import embed_repos, most_similar, repo_embeddings
from forgepulse.learning.forecast import forecast_topics, topic_forecast
from forgepulse.learning.lapses import lapse_prediction, predict_churn
from forgepulse.learning.personas import cluster_people, user_personas
from forgepulse.learning.recommendations import recommend_repos, repo_recommendations
from forgepulse.learning.relevance import score_relevance, repo_relevance_classifier
from forgepulse.operators.scoring import flatten
from forgepulse.session import temporary_settings
from tests.support import (
    RULES,
    fetch_sql_rows,
    to_multiset,
    event,
    flat,
    largest_share,
    results_of,
    rows,
    scored,
    table,
)

INTERACTIONS_SQL = """SELECT DISTINCT username, repo_name FROM kept
            WHERE by_person AND created_at {} TIMESTAMP '2025-10-01'"""


def area_under_curve(scores: dict, labels: list[tuple]) -> float:
    ranks = pd.Series([scores[key] for key, _ in labels]).rank()
    is_positive = np.array([label for _, label in labels])
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def group_into_sets(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def with_holdout_flipped(labels, label_col: str):
    return labels.withColumn(label_col, F.col(label_col) != F.col("holdout"))


def test_automation_classifier_meets_holdout_auc_threshold(spark, large_dir, tmp_path):
    result = automation_classifier(spark, large_dir, output=str(tmp_path / "model"))
    held_out = fetch_sql_rows(
        large_dir, "SELECT login, automated FROM account_labels WHERE holdout"
    )
    assert (
        area_under_curve(dict(rows(result, "username", "probability")), held_out) >= 0.8
    )
    assert (tmp_path / "model" / "metadata").exists()


def test_automation_covers_all_accounts_and_ignores_holdout_labels(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    result = automation_classifier(spark, awkward_dir)
    flipped = with_holdout_flipped(data.table("account_labels"), "automated")
    rerun = detect_automation(flatten(data.archive()), flipped, str(tmp_path / "model"))
    expected = """SELECT username, count(event_id)
                  FROM (SELECT username FROM flat WHERE by_person
                        UNION SELECT login FROM account_labels)
                  LEFT JOIN flat USING (username) GROUP BY username"""
    assert to_multiset(result, "username", "event_count") == Counter(
        fetch_sql_rows(awkward_dir, expected)
    )
    probs = dict(rows(result, "username", "probability"))
    assert all(0 <= prob <= 1 for prob in probs.values())
    assert dict(rows(rerun, "username", "probability")) == pytest.approx(
        probs, abs=1e-5
    )


@pytest.mark.parametrize("verdicts", [[], [True]])
def test_training_without_both_classes_returns_constant_probability(
    spark, tmp_path, verdicts
):
    labels = [
        {"login": "ana", "automated": label, "holdout": False} for label in verdicts
    ]
    labels.append({"login": "cy", "automated": False, "holdout": True})
    events = flat(spark, [event("ana"), event("bo"), event("bo", time=None)])
    result = detect_automation(
        events, table(spark, "account_labels", labels), str(tmp_path / "m")
    )
    assert sorted(rows(result)) == [("ana", 1, 0.5), ("bo", 2, 0.5), ("cy", 0, 0.5)]


def test_relevance_classifier_meets_holdout_auc_threshold(spark, large_dir):
    probs = dict(
        rows(repo_relevance_classifier(spark, large_dir), "repo_name", "probability")
    )
    held_out = fetch_sql_rows(
        large_dir, "SELECT repo_name, about_ai FROM repo_labels WHERE holdout"
    )
    assert area_under_curve(probs, held_out) >= 0.9


def test_relevance_covers_all_repos_and_ignores_holdout_labels(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    result = repo_relevance_classifier(spark, awkward_dir)
    flipped = with_holdout_flipped(data.table("repo_labels"), "about_ai")
    rerun = score_relevance(
        flatten(data.archive()), flipped, data.vocabulary, str(tmp_path / "m")
    )
    expected = """SELECT repo_name, repo_name IN (SELECT repo_name FROM name_tiers)
                  FROM (SELECT repo_name FROM flat UNION SELECT repo_name FROM repo_labels)
                  WHERE repo_name IS NOT NULL"""
    assert to_multiset(result, "repo_name", "keyword_match") == Counter(
        fetch_sql_rows(awkward_dir, expected)
    )
    probs = dict(rows(result, "repo_name", "probability"))
    assert dict(rows(rerun, "repo_name", "probability")) == pytest.approx(
        probs, abs=1e-5
    )


def test_churn_prediction_meets_auc_threshold(spark, large_dir):
    result = lapse_prediction(spark, large_dir)
    probs = dict(rows(result, "username", "probability"))
    assert area_under_curve(probs, rows(result, "username", "lapsed")) >= 0.67


def test_churn_counts_and_labels_match_sql_without_future_leakage(
    spark, awkward_dir, tmp_path
):
    result = lapse_prediction(spark, awkward_dir)
    expected = """SELECT username,
                         count(*) FILTER (month BETWEEN '2025-07' AND '2025-12') AS recent,
                         count(*) FILTER (month BETWEEN '2026-01' AND '2026-03') = 0
                  FROM (SELECT *, strftime(created_at, '%Y-%m') AS month FROM kept WHERE by_person)
                  GROUP BY username HAVING recent > 0"""
    assert to_multiset(result, "username", "recent_events", "lapsed") == Counter(
        fetch_sql_rows(awkward_dir, expected)
    )
    past_df = Dataset(spark, awkward_dir).kept().where(created_before(date(2026, 1, 1)))
    rerun = predict_churn(
        past_df, MonthRange("202601", "202603"), str(tmp_path / "model")
    )
    past_only_probs = dict(rows(rerun, "username", "probability"))
    assert dict(rows(result, "username", "probability")) == pytest.approx(
        past_only_probs, abs=1e-5
    )


def test_personas_explain_most_of_the_variance(spark, sample_dir):
    users = pd.DataFrame(
        row.asDict() for row in user_personas(spark, sample_dir).collect()
    )
    shares = users.filter(like="_share")
    inertia = (
        ((shares - shares.groupby(users.persona).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.15 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    assert set(users.persona) == set(range(5))
    assert users.groupby(list(shares)).persona.nunique().max() == 1


def test_personas_handle_fewer_distinct_feature_vectors_than_clusters(spark):
    kinds = ["PushEvent", "PullRequestReviewEvent", "pushevent", None]
    events = [
        event(login, kind=kind) for login in ("a", "b", "c[bot]") for kind in kinds
    ]
    df = flat(spark, events)
    assert sorted(rows(cluster_people(df))) == [
        (login, 0.25, 0.25, 0, 0, 0) for login in "ab"
    ]


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    history = group_into_sets(fetch_sql_rows(large_dir, INTERACTIONS_SQL.format("<")))
    future = group_into_sets(fetch_sql_rows(large_dir, INTERACTIONS_SQL.format(">=")))
    user_counts = Counter(repo for repos in history.values() for repo in repos)
    popular = sorted(user_counts, key=lambda repo: (-user_counts[repo], repo))[:100]
    baseline = {
        login: set([repo for repo in popular if repo not in seen_repos][:10])
        for login, seen_repos in history.items()
    }
    model_recs = group_into_sets(
        rows(repo_recommendations(spark, large_dir), "username", "repo_name")
    )

    def count_hits(recs: dict) -> int:
        return sum(bool(recs[login] & future.get(login, set())) for login in history)

    assert count_hits(model_recs) > count_hits(baseline)


def test_recommends_ten_unseen_repos_per_user_or_all_remaining(spark, awkward_dir):
    history = group_into_sets(fetch_sql_rows(awkward_dir, INTERACTIONS_SQL.format("<")))
    all_repos = set().union(*history.values())
    result = rows(repo_recommendations(spark, awkward_dir))
    for login, seen_repos in history.items():
        recs = {rank: repo for username, rank, repo in result if username == login}
        assert sorted(recs) == list(range(1, min(10, len(all_repos - seen_repos)) + 1))
        assert len(set(recs.values()) & (all_repos - seen_repos)) == len(recs)
    past_df = (
        Dataset(spark, awkward_dir).kept().where(created_before(date(2025, 10, 1)))
    )
    assert to_multiset(
        recommend_repos(past_df, RULES.vocabulary, date(2025, 10, 1))
    ) == Counter(result)


def test_recommendation_joins_avoid_partition_skew(spark):
    df = flat(
        spark, [event(f"dev{n}", "x/lora" if n else "x/lora-2") for n in range(3000)]
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with (
        temporary_settings(spark, conf),
        results_of("forgepulse.learning.recommendations.spread_join") as joins,
    ):
        assert recommend_repos(df, RULES.vocabulary, date(2025, 1, 1)).count() == 3000
        assert len(joins) == 2 and max(map(largest_share, joins)) < 0.3


def test_forecast_error_is_comparable_to_last_quarter_mean_baseline(spark, large_dir):
    monthly = """SELECT topic, strftime(created_at, '%Y-%m'), sum(event_score)
                 FROM tagged GROUP BY ALL"""
    actuals = Counter(
        {
            (topic, month): score
            for topic, month, score in fetch_sql_rows(large_dir, monthly)
        }
    )
    result = rows(topic_forecast(spark, large_dir))
    assert len(result) == 17 * 3
    assert all(actual == actuals[topic, month] for topic, month, actual, _ in result)
    baseline_error = sum(
        abs(actual - sum(actuals[topic, f"2025-{month}"] for month in (10, 11, 12)) / 3)
        for topic, _, actual, _ in result
    )
    assert (
        sum(abs(actual - forecast) for _, _, actual, forecast in result)
        <= 1.25 * baseline_error
    )


def test_forecast_extrapolates_growth_without_future_leakage(spark):
    months = MonthRange("202401", "202503")
    history = [
        event(time=f"{month}-15")
        for step, month in enumerate(months.labels[:12])
        for _ in range(round(20 * 1.1**step))
    ]
    future_spike = [event(time="2025-02-01")] * 500
    without_spike, with_spike = (
        sorted(rows(forecast_topics(scored(spark, events), RULES.vocabulary, months)))
        for events in (history, history + future_spike)
    )
    assert [row[3] for row in with_spike] == pytest.approx(
        [row[3] for row in without_spike]
    )
    forecasts = [
        forecast for topic, _, _, forecast in without_spike if topic == "Tuning, evals"
    ]
    assert forecasts == pytest.approx(
        [200 * 1.1**step for step in (12, 13, 14)], rel=0.05
    )
    assert {
        forecast for topic, _, _, forecast in without_spike if topic == "Unused"
    } == {0.0}


def test_embeddings_place_future_repos_near_user_history(spark, large_dir):
    past_df = Dataset(spark, large_dir).kept().where(created_before(date(2025, 10, 1)))
    names, vectors = zip(*rows(embed_repos(past_df), "repo_name", "vector"))
    repo_index = {name: index for index, name in enumerate(names)}
    matrix = np.array(vectors)
    history = group_into_sets(fetch_sql_rows(large_dir, INTERACTIONS_SQL.format("<")))
    in_top_5_percent = []
    for login, repo in fetch_sql_rows(large_dir, INTERACTIONS_SQL.format(">=")):
        if login in history and repo in repo_index and repo not in history[login]:
            similarity = matrix @ sum(
                matrix[repo_index[seen_repo]] for seen_repo in history[login]
            )
            in_top_5_percent.append(
                (similarity > similarity[repo_index[repo]]).mean() < 0.05
            )
    assert np.mean(in_top_5_percent) > 4 * 0.05


def test_embeddings_cover_every_repository_with_a_unit_vector(spark, awkward_dir):
    result = repo_embeddings(spark, awkward_dir)
    names = fetch_sql_rows(awkward_dir, "SELECT DISTINCT repo_name FROM kept")
    assert to_multiset(result, "repo_name") == Counter(names)
    vectors = dict(rows(result, "repo_name", "vector"))
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)
    assert np.isfinite(rows(result, "map_x", "map_y")).all()
    query = vectors.pop("acme/lora")
    nearest = sorted(vectors, key=lambda name: -np.dot(vectors[name], query))[:3]
    assert [
        row.repo_name for row in most_similar(result, "acme/lora", 3).collect()
    ] == nearest


@pytest.mark.parametrize(
    "report",
    [
        automation_classifier,
        repo_relevance_classifier,
        lapse_prediction,
        user_personas,
        repo_recommendations,
        repo_embeddings,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []

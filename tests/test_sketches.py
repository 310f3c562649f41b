"""Tests that sketch estimates stay within their documented error bounds."""

import pytest

from forgepulse.operators.sketches import (
    USER_SUMMARY_SCHEMA,
    approx_active_users,
    approx_score_cuts,
    find_heavy_hitters,
    heavy_hitters,
    users_by_period,
)
from tests.support import fetch_sql_rows, to_multiset, rows


@pytest.fixture(params=["awkward_dir", "large_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users_are_within_five_percent(spark, data_dir, tmp_path):
    exact_sql = """SELECT topic, period, count(*), count(DISTINCT username)
               FROM (SELECT *, unnest([shard, shard[:4], 'all']) AS period FROM tagged)
               WHERE username IS NOT NULL GROUP BY ALL"""
    result_df = approx_active_users(spark, data_dir, output=str(tmp_path / "summaries"))
    for actual, expected in zip(
        sorted(rows(result_df)),
        sorted(fetch_sql_rows(data_dir, exact_sql)),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
    stored_df = spark.read.schema(USER_SUMMARY_SCHEMA).parquet(
        str(tmp_path / "summaries")
    )
    assert to_multiset(users_by_period(stored_df), "topic", "period") == to_multiset(
        result_df, "topic", "period"
    )
    assert all(len(sketch) <= 17_000 for (sketch,) in rows(stored_df, "users"))


def test_score_percentiles_are_observed_totals_within_rank_error(spark, data_dir):
    yearly_sql = """SELECT year, list(total)
                FROM (SELECT year(created_at) AS year, sum(event_score) AS total FROM kept
                      WHERE by_person AND created_at IS NOT NULL GROUP BY year, username)
                GROUP BY year"""
    totals = dict(fetch_sql_rows(data_dir, yearly_sql))
    result = sorted(rows(approx_score_cuts(spark, data_dir)))
    expected_keys = [
        (year, percentile)
        for year in sorted(totals)
        for percentile in (50, 75, 90, 95, 99)
    ]
    assert [row[:2] for row in result] == expected_keys
    for year, percentile, user_count, cutoff in result:
        assert user_count == len(totals[year]) and cutoff in totals[year]
        assert (
            100 * sum(total < cutoff for total in totals[year]) / user_count
            <= percentile + 0.2
        )
        assert (
            100 * sum(total <= cutoff for total in totals[year]) / user_count
            >= percentile - 0.2
        )


def test_heavy_hitters_are_found_with_counts_within_error_bound(spark, data_dir):
    exact_sql = """SELECT 'login', username, count(*) FROM filed GROUP BY ALL
               UNION ALL SELECT 'repo', repo_name, count(*) FROM filed GROUP BY ALL"""
    exact_counts = {
        (kind, name): count
        for kind, name, count in fetch_sql_rows(data_dir, exact_sql)
        if name is not None
    }
    [(total,)] = fetch_sql_rows(data_dir, "SELECT count(*) FROM filed")
    estimates = {
        (kind, name): count
        for kind, name, count in rows(heavy_hitters(spark, data_dir))
    }
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_heavy_hitters_stay_accurate_when_sketches_overflow(spark):
    events_df = spark.range(400_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 256 = 1 THEN 'just out' "
        "ELSE string(id) END AS username",
        "if(id % 3 = 0, NULL, string(id)) AS repo_name",
    )
    [(kind, name, estimate)] = rows(find_heavy_hitters(events_df))
    assert (kind, name) == ("login", "just in")
    assert abs(estimate - 2000) <= 400

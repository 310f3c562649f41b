"""Tests that skew-resistant query plans match naive single-machine implementations."""

import statistics
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from forgepulse.plans.joins import hot_keys, repeated_join, salted_join, tiled_join
from forgepulse.plans.lineage import (
    materialize,
    materialize_with_metrics,
    release,
    shared_folder,
)
from forgepulse.plans.ranking import (
    median_of_standings,
    number_rows,
    sort_globally,
    standings,
)
from forgepulse.plans.timelines import consecutive_pairs, merge_spans, totals_as_of
from forgepulse.session import temporary_settings
from tests.support import (
    at,
    to_multiset,
    make_df,
    largest_share,
    get_executed_plan,
    rows,
)

START = at("2024-03-09")


def test_materialized_tables_remain_in_checkpoint_dir_until_released(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    table_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    assert metrics == {"total": 10}
    assert table_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    release(materialized_df.filter("id > 1"), spark.read.parquet(str(table_dir)))
    assert table_dir.exists()
    release(materialized_df)
    assert not table_dir.exists()


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_rankings_and_medians_are_correct_across_distributions(spark):
    rng = Random(1)
    groups = {
        "ties": [float(rng.randrange(4)) for _ in range(200)],
        "close": [1000 + rng.random() for _ in range(101)],
        "wide": [rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-6, 9) for _ in range(200)],
        "single": [2.5],
    }
    values = make_df(
        spark, [(name, x) for name, group in groups.items() for x in group], "name", "x"
    )
    rankings = standings(values, ["name"], "x")
    for row in rankings.collect():
        higher = [x for x in groups[row.name] if x > row.x]
        assert (row.holders, row.rows_above) == (
            groups[row.name].count(row.x),
            len(higher),
        )
        assert row.sum_above == pytest.approx(sum(higher))
    medians = dict(rows(rankings.groupBy("name").agg(median_of_standings("x"))))
    assert medians == {name: statistics.median(group) for name, group in groups.items()}


def test_skewed_values_are_sorted_and_numbered_across_partitions(spark):
    values = spark.range(6000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 7, 6000 - id) AS x"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert largest_share(sort_globally(values, ["x"])) < 0.3
        numbered = sorted(rows(number_rows(values, ["x"], "position")))
    assert numbered == list(
        enumerate(sorted(row.x for row in values.collect()), start=1)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicate_rows_and_null_keys(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(6000, numPartitions=16).selectExpr(key_expr)
    lookup_df = spark.range(3000).toDF("key")
    skewed_keys = hot_keys(skewed_df, "key", 6000, min_rows=100)
    assert set(skewed_keys) == {0, None}
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, {**conf, "spark.sql.shuffle.partitions": "32"}):
        joined = salted_join(skewed_df, lookup_df, "key", skewed_keys, how)
        assert to_multiset(joined) == to_multiset(skewed_df.join(lookup_df, "key", how))
        assert largest_share(joined) < 0.25


def test_hot_keys_are_detected_without_row_count(spark):
    key_expr = "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    assert set(hot_keys(spark.range(1_000_000).selectExpr(key_expr), "key")) == {
        0,
        None,
    }
    for row_count in (0, 1000):
        assert hot_keys(spark.range(row_count).selectExpr(key_expr), "key") == []


def test_hot_keys_are_limited_to_most_frequent(spark):
    skewed_df = spark.range(30_000).selectExpr("least(id div 10, 2000) AS key")
    skewed_keys = hot_keys(skewed_df, "key", min_rows=5)
    assert len(skewed_keys) == 1000 and 2000 in skewed_keys


def test_repeated_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS other"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with repeated_join(skewed_df, "key", rows_per_task=100) as join:
        assert to_multiset(join(lookup_df)) == to_multiset(
            skewed_df.join(lookup_df, "key")
        )
        assert largest_share(join(lookup_df)) < 0.3


def test_tiled_join_distributes_single_key_across_partitions(spark):
    left = spark.range(4000).selectExpr("1 AS key", "4000 AS size", "id AS a")
    right = spark.range(3).selectExpr("1 AS key", "4000 AS size", "id AS b")
    joined = tiled_join(left, right, "key", "size")
    assert to_multiset(joined, "a", "b") == Counter(
        (a, b) for a in range(4000) for b in range(3)
    )
    assert largest_share(joined) < 0.5


def test_aqe_skew_join_applies_to_materialized_tables(spark):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    joined = materialize(facts).join(materialize(facts.groupBy("key").count()), "key")
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    with temporary_settings(spark, low_threshold_conf):
        assert len(joined.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined)


def test_totals_as_of_uses_point_in_time_state(spark):
    rng = Random(2)

    def sample_key_and_time() -> tuple:
        return rng.choice("ab"), START + timedelta(hours=6 * rng.randrange(60))

    changes = {sample_key_and_time(): rng.choice("xyz") for _ in range(25)}
    facts = [sample_key_and_time() for _ in range(300)]

    def get_state_as_of(key, time):
        prior_changes = [
            change for change in changes if change[0] == key and change[1] <= time
        ]
        return changes[max(prior_changes)] if prior_changes else None

    totals = totals_as_of(
        make_df(spark, [(*fact, 1) for fact in facts], "key", "at", "n"),
        make_df(
            spark,
            [(*change, value) for change, value in changes.items()],
            "key",
            "at",
            "state",
        ),
        "key",
        "state",
        ["n"],
    )
    actual = Counter(row[:3] for row in rows(totals) for _ in range(row[3]))
    assert actual == Counter(
        (key, time.date(), get_state_as_of(key, time)) for key, time in facts
    )


def test_merge_spans_handles_multi_day_and_nested_intervals(spark):
    hours = [(0, 60), (30, 31), (61, 61), (62.5, 63), (71.5, 71.5), (72.5, 80)]
    spans = [
        ("a", START + timedelta(hours=x), START + timedelta(hours=y), 1)
        for x, y in hours
    ]
    merged = merge_spans(
        make_df(spark, spans, "key", "started_at", "ended_at", "n"),
        "key",
        timedelta(hours=1),
        ["n"],
    )
    assert sorted(rows(merged)) == [
        ("a", START + timedelta(hours=x), START + timedelta(hours=y), n)
        for x, y, n in [(0, 61, 3), (62.5, 63, 1), (71.5, 80, 2)]
    ]


def test_consecutive_pairs_cross_day_boundaries(spark):
    hours = sorted(Random(3).sample(range(300), 40))
    visits = [("a", f"item{hour}", START + timedelta(hours=hour)) for hour in hours]
    pairs = consecutive_pairs(
        make_df(spark, visits * 2, "key", "item", "at"), "key", "item"
    )
    assert to_multiset(pairs, "item", "next_item") == Counter(
        pairwise(item for _, item, _ in visits)
    )

"""Tests for streaming jobs with late events, restarts and replayed batches."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forgepulse import streaming
from forgepulse.sources.tables import KeyedTable
from tests.support import (
    RULES,
    archive,
    arrow_table,
    at,
    to_multiset,
    delivery,
    dump_line,
    event,
    snapshot_files,
    make_df,
    rows,
    rows_written,
    stopping_at,
    table,
)


@pytest.fixture
def new_job(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return lambda kind, **kwargs: kind(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/job", RULES, **kwargs
    )


def deliver_file_and_run(job, *records: dict, kind: str = "archive_events") -> None:
    """Write the records to one Parquet file in the inbox and restart the job to process it."""
    pq.write_table(arrow_table(kind, records), f"{job.inbox}/{uuid.uuid4()}.parquet")
    job.catch_up()


def replay_last_batch(job) -> None:
    """Restart as if the job had stopped between writing and committing its last batch."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    job.catch_up()


def test_scored_lines_are_appended_exactly_once(new_job):
    job = new_job(streaming.ScoredLines, files_per_batch=1)
    lines = [dump_line(), dump_line(), dump_line(repo="a/b")]
    Path(job.inbox, "1.json").write_text("\n".join(lines))
    job.catch_up()
    # A synthetic truncated JSON line follows the valid event.
    Path(job.inbox, "2.json").write_text(
        dump_line("bo", time="2024-03-01T00:30:00+01:00") + "\n{"
    )
    job.catch_up()
    replay_last_batch(job)
    assert to_multiset(job.read(), "username", "created_at") == {
        ("ana", at("2024-02-10 12:00")): 2,
        ("bo", at("2024-02-29 23:30")): 1,
    }
    assert rows(job.quarantine.read()) == [("2.json", "{", "malformed")]
    assert all(
        name.startswith("shard=202402/") for name in snapshot_files(job.store.path)
    )


def test_late_event_updates_only_affected_user_month(new_job):
    job = new_job(streaming.MonthlyScores)
    deliver_file_and_run(
        job,
        event(time="2021-01-20"),
        event("bo", time="2021-01-05"),
        event(),
        event(time=None),
    )
    files_before = snapshot_files(job.table.path)
    deliver_file_and_run(job, event(time="2021-01-10", shard="202603"))
    [written_row] = rows_written(job.table.path, files_before)
    assert (written_row["username"], written_row["month"]) == ("ana", "2021-01")
    replay_last_batch(job)
    assert sorted(rows(job.read())) == [
        ("ana", "2021-01", 20.0, 2, at("2021-01-20")),
        ("ana", "2024-02", 10.0, 1, at("2024-02-10 12:00")),
        ("bo", "2021-01", 10.0, 1, at("2021-01-05")),
    ]


def test_deduplicates_across_restarts_and_shards_including_null_keys(new_job):
    job = new_job(streaming.DistinctEvents)
    event_with_nulls = event(None, kind=None, time=None, event_id=2)
    deliver_file_and_run(job, event(), event(), event_with_nulls)
    deliver_file_and_run(
        job,
        event(shard="202603", payload="{}"),
        event_with_nulls,
        event(event_id=3),
        event("Ana"),
    )
    replay_last_batch(job)
    assert to_multiset(job.read(), "event_id", "username") == dict.fromkeys(
        [(1, "ana"), (1, "Ana"), (2, None), (3, "ana")], 1
    )


def test_event_falls_in_four_sliding_windows_starting_on_mondays(new_job):
    job = new_job(streaming.TopicTrends)
    deliver_file_and_run(job, event(time="2024-03-11 00:00"), event(time=None))
    deliver_file_and_run(job, event(time="2024-03-10 23:59:59.999999"))
    replay_last_batch(job)
    counts = {
        str(window_start): count
        for window_start, count in rows(job.read(), "window_start", "event_count")
    }
    assert counts == {
        "2024-02-12": 1,
        "2024-02-19": 2,
        "2024-02-26": 2,
        "2024-03-04": 2,
        "2024-03-11": 1,
    }


def test_each_promotion_emits_one_alert(new_job):
    job = new_job(streaming.TierPromotions)
    deliver_file_and_run(
        job,
        event(shard="202401"),
        event(repo="x/tuner", shard="202402"),
        event("ci[bot]"),
    )
    deliver_file_and_run(job, event(repo="a/b", shard="202403"))
    promotion_events = [
        event(repo=repo, shard="202405") for repo in ("x/tify", "x/agent-hub")
    ]
    deliver_file_and_run(
        job, event(repo="x/serve-kit", shard="202404"), *promotion_events
    )
    replay_last_batch(job)
    assert sorted(rows(job.read())) == [
        ("ana", "202401", "NONE", "BASE", 10.0),
        ("ana", "202402", "BASE", "BUILDER", 30.0),
        ("ana", "202405", "BUILDER", "ELITE", 130.0),
    ]


def test_late_events_merge_and_extend_sessions_across_month_boundary(new_job):
    job = new_job(streaming.WorkSessions)
    times = ["2024-01-31 23:40", "2024-02-01 00:40", "2024-02-01 01:10:00.000001"]
    deliver_file_and_run(
        job, *(event(time=time) for time in times), event(time="2024-01-31 23:10")
    )
    deliver_file_and_run(job, event(time="2024-02-01 00:10"))
    deliver_file_and_run(job, event(time="2024-01-31 22:40"))
    replay_last_batch(job)
    assert sorted(rows(job.read())) == [
        ("ana", at("2024-01-31 22:40"), at(times[1]), 5, 50.0),
        ("ana", at(times[2]), at(times[2]), 1, 10.0),
    ]


@pytest.mark.parametrize("kind", [streaming.TierPromotions, streaming.WorkSessions])
def test_single_event_writes_one_row_to_large_table(new_job, kind):
    job = new_job(kind)
    deliver_file_and_run(
        job, *(event(f"dev{i}") for i in range(2000)), event("dev7", time="2024-02-20")
    )
    files_before = snapshot_files(job.folder)
    deliver_file_and_run(job, event("dev7", time="2024-02-10 12:10", shard="202403"))
    assert [row["username"] for row in rows_written(job.folder, files_before)] == [
        "dev7"
    ]


def test_keyed_table_compacts_small_layers_without_rewriting_large_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("forgepulse.sources.tables._MOST_LAYERS", 2)
    keyed_table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    expected = dict.fromkeys(range(100), 0)
    keyed_table.upsert(make_df(spark, expected.items(), "key", "value"))
    large_layer_files = snapshot_files(tmp_path)
    for changes in [
        {1: -1},
        {2: 5},
        {1: 6, 100: 7},
        {2: -1},
        dict.fromkeys(range(3, 90), -1),
    ]:
        assert large_layer_files.items() <= snapshot_files(tmp_path).items()
        keyed_table.upsert(
            make_df(spark, changes.items(), "key", "value"), deleted=F.col("value") < 0
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert sorted(rows(keyed_table.read())) == sorted(expected.items())
    assert (
        len(keyed_table.read().inputFiles()) == 1
        and len(list(tmp_path.glob("layer-*"))) == 4
    )


def test_corrections_retract_superseded_events_in_any_order(spark, new_job):
    job = new_job(streaming.ScoreCorrections)
    events = [event(), event(), event("bo", event_id=2), event("cy", event_id=3)]
    job.seed(archive(spark, events))
    batches = [
        [
            delivery(5, event("ana", "x/tuner", time="2024-03-01")),
            delivery(7, events[2], True),
        ],
        [
            delivery(4, event("stale")),
            delivery(6, events[2]),
            delivery(8, event("cy", event_id=9)),
        ],
        [
            delivery(9, event("dee")),
            delivery(10, event("cy", event_id=9), withdrawn=True),
        ],
    ]
    for batch in batches:
        deliver_file_and_run(job, *batch, kind="event_deliveries")
        job.seed(archive(spark, events))
    replay_last_batch(job)
    assert sorted(rows(job.movements())) == [
        ("ana", "2024-02", 20.0, 2, 0.0, 0),
        ("bo", "2024-02", 10.0, 1, 0.0, 0),
        ("cy", "2024-02", 10.0, 1, 10.0, 1),
        ("dee", "2024-02", 0.0, 0, 10.0, 1),
    ]


def test_correction_retry_is_idempotent_after_failure_between_upserts(spark, new_job):
    job = new_job(streaming.ScoreCorrections)
    with pytest.raises(RuntimeError, match="seed"):
        job.catch_up()
    job.seed(archive(spark, [event()]))
    batch_df = table(spark, "event_deliveries", [delivery(1, event(repo="x/tuner"))])
    with stopping_at("forgepulse.sources.tables.KeyedTable.upsert", call=2):
        job._correct(batch_df, 0)
    job._correct(batch_df, 0)
    assert rows(job.read()) == [("ana", "2024-02", 20.0, 1)]
    assert rows(job.delivered.read(), "delivery_id") == [(1,)]


def test_forks_match_pull_requests_regardless_of_arrival_order(new_job):
    job = new_job(streaming.ForkToPull)
    times = [
        "2024-01-31 23:59",
        "2024-02-01",
        "2024-03-02",
        "2024-03-02 00:00:00.000001",
    ]
    pull_requests = [event(kind="PullRequestEvent", time=time) for time in times]
    fork = event(kind="ForkEvent", time="2024-02-01")
    deliver_file_and_run(job, *pull_requests[:2], event("bo", kind="PullRequestEvent"))
    deliver_file_and_run(job, fork, fork, *pull_requests)
    assert sorted(rows(job.read())) == [
        ("ana", "acme/lora", at("2024-02-01"), at(time)) for time in times[1:3]
    ]


def test_late_events_do_not_change_closed_month_totals(new_job):
    job = new_job(streaming.MonthClose)
    deliver_file_and_run(
        job, event(time="2024-01-10"), event("early", time="2024-02-01", shard="202401")
    )
    deliver_file_and_run(job, event(), event("late", time="2024-01-31", shard="202402"))
    deliver_file_and_run(job, event("resent", time="2024-01-11"))
    replay_last_batch(job)
    assert sorted(rows(job.read())) == [
        ("2024-01", 1, 10.0, 2, 20.0),
        ("2024-02", 2, 20.0, 0, 0.0),
    ]
    assert sorted(rows(job.late_events.read(), "username")) == [("late",), ("resent",)]


def test_shard_closes_month_even_if_all_events_are_filtered_out(new_job):
    job = new_job(streaming.MonthClose)
    deliver_file_and_run(job, event(repo="web/shop"))
    deliver_file_and_run(job, event("resent"))
    assert rows(job.read()) == [("2024-02", 0, 0.0, 1, 10.0)]


def test_running_job_ingests_new_shard_directory_without_changing_spark_conf(
    spark, new_job
):
    job = new_job(streaming.DistinctEvents)
    conf_before = spark.conf.getAll
    staging_dir = Path(job.inbox).with_name("finished")
    archive(spark, [event()]).drop("shard").write.parquet(str(staging_dir))
    query = job.start("100 milliseconds")
    try:
        staging_dir.rename(Path(job.inbox, "shard=202402"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == 1
    assert spark.conf.getAll == conf_before


def test_jobs_requiring_complete_shards_reject_batch_limit(new_job):
    with pytest.raises(ValueError, match="split a shard"):
        new_job(streaming.MonthClose, files_per_batch=10)

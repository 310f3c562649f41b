"""Tests for table maintenance jobs: affected shards, crash recovery and idempotency."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forgepulse import MonthRange
from forgepulse.errors import ReconciliationError
from forgepulse.jobs.backfill import Backfill
from forgepulse.jobs.ingest import ingest_dumps
from forgepulse.jobs.merge import merge_deliveries, open_archive
from forgepulse.jobs.purge import get_closed_logins, purge_logins
from forgepulse.jobs.scored_store import open_store, refresh_shards
from forgepulse.jobs.user_table import UserTable
from forgepulse.plans.lineage import materialize
from forgepulse.session import temporary_settings
from tests.support import (
    RULES,
    archive,
    at,
    to_multiset,
    delivery,
    dump_line,
    event,
    snapshot_files,
    make_df,
    logins_on_disk,
    with_read_counter,
    results_of,
    rows,
    stopping_at,
    table,
)

QUARTER = MonthRange("202401", "202403")
EVENTS = [
    event("ana", time="2024-01-05", event_id=1),
    event("bo", time="2024-02-05", event_id=2),
    event("bo", time="2024-02-05", event_id=2),
    event("bo", "x/tuner", time="2024-03-05", event_id=3),
    event(None, time="2024-03-06", event_id=4),
]
DELIVERIES = [
    delivery(9, event("moved", time="2024-03-01", event_id=2)),
    delivery(2, event("superseded", time="2024-01-01", event_id=2)),
    delivery(3, event(event_id=3), withdrawn=True),
    delivery(4, event(event_id=7), withdrawn=True),
    delivery(5, event("new", time="2024-04-01", event_id=7)),
    delivery(6, event(time="2024-01-01", event_id=8), withdrawn=True),
]
EXPECTED_MERGED_ROWS = [
    (1, "202401", "ana", None),
    (2, "202403", "moved", 9),
    (4, "202403", None, None),
    (7, "202404", "new", 5),
]


@pytest.fixture
def store(spark, tmp_path):
    return open_store(spark, str(tmp_path / "store"))


@pytest.fixture
def stored_archive(spark, tmp_path):
    archive(spark, EVENTS).write.partitionBy("shard").parquet(str(tmp_path / "archive"))
    return open_archive(spark, str(tmp_path / "archive"))


def list_january_files(stored_table) -> dict:
    return snapshot_files(f"{stored_table.path}/shard=202401")


def read_merged_rows(stored_table) -> list[tuple]:
    return sorted(
        rows(stored_table.read(), "event_id", "shard", "actor.login", "delivery_id")
    )


def test_refresh_overwrites_or_clears_only_requested_shards(spark, store):
    refresh_shards(store, archive(spark, EVENTS), RULES, QUARTER.shards)
    january_files = list_january_files(store)
    updated_df = archive(
        spark, [event("cy", time="2024-01-01"), event("cy", time="2024-03-01")]
    )
    for _ in range(2):
        refresh_shards(store, updated_df, RULES, ["202402", "202403"])
        stored_rows = sorted(rows(store.read(), "shard", "username"))
        assert stored_rows == [("202401", "ana"), ("202403", "cy")]
    assert list_january_files(store) == january_files


def test_refresh_rejects_invalid_shard_name(spark, store):
    with pytest.raises(ValueError, match="yyyyMM"):
        refresh_shards(store, archive(spark, EVENTS), RULES, ["../elsewhere"])


def test_backfill_skips_completed_shards_and_overwrites_incomplete_ones(spark, store):
    Backfill(store, RULES, MonthRange("202312", "202401")).run(archive(spark, EVENTS))
    january_files = list_january_files(store)
    backfill = Backfill(store, RULES, MonthRange("202312", "202403"))
    with stopping_at("forgepulse.sources.ledger.Ledger.append"):
        backfill.run(archive(spark, EVENTS * 2), shards_per_step=1)
    assert backfill.pending() == ["202402", "202403"]
    with pytest.raises(ReconciliationError, match="not finished"):
        backfill.audit()
    backfill.run(archive(spark, [*EVENTS, event(repo="web/shop")]))
    assert rows(backfill.audit()) == [
        ("202312", 0, 0, 0.0),
        ("202401", 1, 1, 10.0),
        ("202402", 3, 2, 20.0),
        ("202403", 2, 2, 30.0),
    ]
    assert list_january_files(store) == january_files


def test_backfill_detects_missing_rows_and_changed_rules(spark, store):
    Backfill(store, RULES, QUARTER).run(archive(spark, EVENTS))
    assert (
        Backfill(store, replace(RULES, weights={}), QUARTER).pending() == QUARTER.shards
    )
    next(Path(store.path, "shard=202402").glob("part-*")).unlink()
    with pytest.raises(ReconciliationError, match="202402"):
        Backfill(store, RULES, QUARTER).audit()


def test_merge_applies_upserts_and_deletes_idempotently(spark, stored_archive):
    january_files = list_january_files(stored_archive)
    changed_shards = merge_deliveries(
        stored_archive, table(spark, "event_deliveries", DELIVERIES)
    )
    assert changed_shards == ["202402", "202403", "202404"]
    assert read_merged_rows(stored_archive) == EXPECTED_MERGED_ROWS
    assert list_january_files(stored_archive) == january_files
    files_after_merge = snapshot_files(stored_archive.path)
    for replayed_batch in (DELIVERIES, DELIVERIES[1:2], DELIVERIES[3:4]):
        assert (
            merge_deliveries(
                stored_archive, table(spark, "event_deliveries", replayed_batch)
            )
            == []
        )
    assert snapshot_files(stored_archive.path) == files_after_merge


def test_tombstone_blocks_older_delivery_in_later_merge(spark, stored_archive):
    def event_exists_after_merge(record: dict) -> bool:
        merge_deliveries(stored_archive, table(spark, "event_deliveries", [record]))
        return not stored_archive.read().filter("event_id = 1").isEmpty()

    assert not event_exists_after_merge(delivery(5, EVENTS[0], withdrawn=True))
    assert not event_exists_after_merge(delivery(4, EVENTS[0]))
    assert event_exists_after_merge(delivery(6, EVENTS[0]))


def test_merge_finds_hot_key_and_its_shard_in_two_scans(
    spark, stored_archive, monkeypatch
):
    skewed_df = spark.range(100_000).crossJoin(archive(spark, EVENTS[1:2])).drop("id")
    skewed_df.write.parquet(stored_archive.path, "append", "shard")
    original_read = stored_archive.read
    read_counter = spark.sparkContext.accumulator(0)

    def read_with_counter(shards=None):
        return (
            original_read(shards)
            if shards
            else with_read_counter(original_read(), read_counter)
        )

    monkeypatch.setattr(stored_archive, "read", read_with_counter)
    with results_of("forgepulse.jobs.merge.hot_keys") as hot_key_results:
        merge_deliveries(stored_archive, table(spark, "event_deliveries", DELIVERIES))
    assert hot_key_results == [[2]]
    assert read_counter.value == 2 * (100_000 + len(EVENTS))
    assert read_merged_rows(stored_archive) == EXPECTED_MERGED_ROWS


def test_merge_scans_latest_deliveries_only_to_match_and_apply(
    spark, stored_archive, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)

    def materialize_with_counter(df):
        materialized_df = materialize(df)
        return (
            with_read_counter(materialized_df, read_counter)
            if "withdrawn" in df.columns
            else materialized_df
        )

    monkeypatch.setattr("forgepulse.jobs.merge.materialize", materialize_with_counter)
    merge_deliveries(stored_archive, table(spark, "event_deliveries", DELIVERIES))
    assert read_counter.value == 2 * len({record["event_id"] for record in DELIVERIES})
    assert read_merged_rows(stored_archive) == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_merge_handles_empty_batches_duplicates_and_nulls(
    spark, stored_archive, broadcast_bytes
):
    def merge(*deliveries: dict) -> list[str]:
        with temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
        ):
            return merge_deliveries(
                stored_archive, table(spark, "event_deliveries", list(deliveries))
            )

    duplicate_df = archive(spark, [event("bo", time="2024-05-05", event_id=2)])
    duplicate_df.write.parquet(stored_archive.path, "append", "shard")
    files_before = snapshot_files(stored_archive.path)
    assert merge() == [] and snapshot_files(stored_archive.path) == files_before
    null_login = delivery(1, event(None, time="2024-02-05", event_id=2))
    assert merge(null_login, null_login) == ["202402", "202405"]
    assert merge(null_login) == []
    null_event_id = delivery(2, event("cy", time="2024-04-01", event_id=None))
    null_withdrawn = delivery(3, event(time="2024-06-01", event_id=3), withdrawn=None)
    assert merge(null_login, null_event_id, null_withdrawn) == ["202403", "202404"]
    assert to_multiset(
        stored_archive.read(), "event_id", "shard", "actor.login", "delivery_id"
    ) == {
        (1, "202401", "ana", None): 1,
        (2, "202402", None, 1): 1,
        (4, "202403", None, None): 1,
        (None, "202404", "cy", 2): 1,
    }


def test_update_with_null_shard_fails_before_any_shard_changes(spark, stored_archive):
    files_before = snapshot_files(stored_archive.path)
    null_shard = delivery(1, EVENTS[0] | {"shard": None})
    with pytest.raises(TypeError):
        merge_deliveries(stored_archive, table(spark, "event_deliveries", [null_shard]))
    assert snapshot_files(stored_archive.path) == files_before


def test_merge_populates_empty_archive(spark, tmp_path):
    empty_archive = open_archive(spark, str(tmp_path))
    changed_shards = merge_deliveries(
        empty_archive, table(spark, "event_deliveries", DELIVERIES)
    )
    assert changed_shards == ["202403", "202404"]
    assert read_merged_rows(empty_archive) == [
        (2, "202403", "moved", 9),
        (7, "202404", "new", 5),
    ]


def test_merge_interrupted_during_shard_swap_loses_no_rows(spark, stored_archive):
    deliveries_df = table(spark, "event_deliveries", DELIVERIES)
    with stopping_at("forgepulse.sources.tables.PartitionedTable._swap"):
        merge_deliveries(stored_archive, deliveries_df)
    # Simulate the worst case: a shard's old files are deleted but the new ones are not yet in place.
    for file in Path(stored_archive.path, "shard=202403").glob("part-*"):
        file.unlink()
    merge_deliveries(stored_archive, deliveries_df)
    assert read_merged_rows(stored_archive) == EXPECTED_MERGED_ROWS


def test_merge_writes_unchanged_rows_in_changed_shards_only_once(spark, stored_archive):
    with stopping_at("forgepulse.sources.tables.PartitionedTable._swap"):
        merge_deliveries(stored_archive, table(spark, "event_deliveries", DELIVERIES))
    staged_files = {
        file.name for file in Path(stored_archive.path, "_redo").rglob("part-*")
    }
    stored_archive.recover()
    event_files = rows(stored_archive.read(), "event_id", F.input_file_name())
    assert [
        event_id for event_id, file in event_files if Path(file).name in staged_files
    ] == [4]
    assert read_merged_rows(stored_archive) == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize(
    ("step", "call"),
    [
        *(("ledger.Ledger.append", call) for call in range(1, 5)),
        *(("files.Location.move_to", call) for call in (1, 2)),
        ("tables.PartitionedTable._swap", 1),
    ],
)
def test_merge_is_atomic_when_interrupted_at_any_step(
    spark, stored_archive, step, call
):
    late_events = [
        event("cy", time=f"2024-0{month}-09", event_id=10 + month) for month in (1, 2)
    ]
    deliveries_df = table(
        spark, "event_deliveries", [*map(delivery, (1, 2), late_events)]
    )
    rows_before = read_merged_rows(stored_archive)
    rows_after = [*rows_before, (11, "202401", "cy", 1), (12, "202402", "cy", 2)]
    with stopping_at(f"forgepulse.sources.{step}", call):
        merge_deliveries(stored_archive, deliveries_df)
    assert read_merged_rows(stored_archive) in (rows_before, rows_after)
    merge_deliveries(open_archive(spark, stored_archive.path), deliveries_df)
    assert read_merged_rows(stored_archive) == rows_after
    assert spark.read.parquet(stored_archive.path).count() == len(rows_after)


@pytest.mark.parametrize("shard", ["202405", "May/24 = 100%"])
def test_merge_preserves_duplicates_and_nulls_in_changed_shards(
    spark, stored_archive, shard
):
    edge_case_events = [event(None, event_id=None), event("cy", event_id=5)] * 2
    sharded_events = [
        row | {"shard": name} for row in edge_case_events for name in (shard, "202403")
    ]
    archive(spark, sharded_events).write.parquet(stored_archive.path, "append", "shard")
    expected = to_multiset(stored_archive.read(), "event_id", "shard", "actor.login")
    shard_update = delivery(1, EVENTS[3] | {"shard": shard})
    assert merge_deliveries(
        stored_archive, table(spark, "event_deliveries", [shard_update])
    ) == [
        "202403",
        shard,
    ]
    expected[3, shard, "bo"] = expected.pop((3, "202403", "bo"))
    assert (
        to_multiset(stored_archive.read(), "event_id", "shard", "actor.login")
        == expected
    )


def test_rows_ingested_between_interrupted_merge_and_retry_are_preserved(
    spark, stored_archive, tmp_path
):
    deliveries_df = table(
        spark, "event_deliveries", [delivery(1, event("late", event_id=999))]
    )
    with stopping_at("forgepulse.sources.tables.PartitionedTable._swap"):
        merge_deliveries(stored_archive, deliveries_df)
    (tmp_path / "dump.json").write_text("\n".join([dump_line()] * 100))
    ingest_dumps(spark, f"{tmp_path}/dump.json", stored_archive.path, f"{tmp_path}/bad")
    merge_deliveries(stored_archive, deliveries_df)
    assert stored_archive.read(["202402"]).count() == 101


@pytest.mark.parametrize(
    ("step", "call"),
    [
        *(("ledger.Ledger.append", call) for call in range(1, 5)),
        ("tables.PartitionedTable._swap", 1),
        ("files.Location.discard", 1),
    ],
)
def test_retrying_interrupted_purge_leaves_no_purged_logins_on_disk(
    spark, store, step, call
):
    archive_df = archive(spark, [event(login) for login in ("ana", "bo", "cy")])
    refresh_shards(store, archive_df, RULES, QUARTER.shards)
    ana_df, bo_df = (make_df(spark, [(login,)], "username") for login in ("ana", "bo"))
    with stopping_at(f"forgepulse.sources.{step}", call):
        purge_logins(store, ana_df)
    for closed_logins_df in (ana_df, bo_df):
        purge_logins(open_store(spark, store.path), closed_logins_df)
    assert logins_on_disk(store.path) == {"cy"}


def test_purge_hard_deletes_closed_accounts(spark, store):
    refresh_shards(store, archive(spark, EVENTS), RULES, QUARTER.shards)
    january_files = list_january_files(store)
    profile_fetches = [
        ("ana", 1, 9, False),
        ("ana", 2, 1, True),
        ("bo", 1, 2, True),
        ("bo", 1, 3, False),
    ]
    profiles = [
        {
            "login": login,
            "fetched_at": at(f"2025-01-0{day}"),
            "fetch_id": fetch_id,
            "is_open": is_open,
        }
        for login, day, fetch_id, is_open in profile_fetches
    ]
    closed_logins_df = get_closed_logins(table(spark, "user_profiles", profiles))
    assert sorted(rows(purge_logins(store, closed_logins_df))) == [
        ("202401", 0, 1, 10.0),
        ("202402", 2, 0, 0.0),
        ("202403", 1, 1, 10.0),
    ]
    files_after_purge = snapshot_files(store.path)
    on_disk_df = spark.read.parquet(
        *(f"{store.path}/{name}" for name in files_after_purge)
    )
    assert on_disk_df.filter(F.col("username") == "bo").isEmpty()
    purge_logins(store, closed_logins_df)
    assert (
        snapshot_files(store.path) == files_after_purge
        and list_january_files(store) == january_files
    )


def test_purge_and_merge_raise_on_missing_path(spark, store):
    with pytest.raises(FileNotFoundError):
        purge_logins(store, get_closed_logins(table(spark, "user_profiles", [])))
    with pytest.raises(FileNotFoundError):
        merge_deliveries(
            open_archive(spark, store.path), table(spark, "event_deliveries", [])
        )


def test_user_table_applies_each_shard_exactly_once_despite_interruption(
    spark, tmp_path
):
    user_table = UserTable(spark, str(tmp_path), RULES)
    user_table.apply(archive(spark, EVENTS), ["202401", "202402"])
    march_df = archive(
        spark, EVENTS[3:] + [event(login, time="2024-03-09") for login in ("bo", "cy")]
    )
    with stopping_at("forgepulse.sources.tables.VersionedTable.publish"):
        user_table.apply(march_df, ["202403"])
    assert user_table.apply(march_df, ["202402", "202403"]) == ["202403"]
    assert user_table.apply(march_df, ["202403"]) == []
    assert sorted(rows(user_table.read())) == [
        ("ana", 10.0, 1, 1, "202401", "202401"),
        ("bo", 50.0, 4, 2, "202402", "202403"),
        ("cy", 10.0, 1, 1, "202403", "202403"),
    ]
    with pytest.raises(ValueError, match="other rules"):
        UserTable(spark, str(tmp_path), replace(RULES, weights={})).apply(
            march_df, ["202404"]
        )

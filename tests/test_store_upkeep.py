"""Tests for store appends, audits, compaction and reports. The malformed line is synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forgepulse import Dataset
from forgepulse.catalog import REPORTS
from forgepulse.dataset import STORE_SETTING
from forgepulse.errors import ReconciliationError
from forgepulse.jobs.append import DumpLoader
from forgepulse.jobs.audit import audit_store
from forgepulse.jobs.compaction import compact_store
from forgepulse.jobs.ingest import Quarantine
from forgepulse.jobs.purge import purge_logins
from forgepulse.jobs.scored_store import open_store
from forgepulse.jobs.store_reports import publish_reports
from forgepulse.session import temporary_settings
from tests.support import (
    RULES,
    archive,
    to_multiset,
    dump_line,
    event,
    snapshot_files,
    make_df,
    logins_on_disk,
    get_executed_plan,
    rows,
    rows_written,
    scored,
    stopping_at,
)

EVENTS = [
    event("ana", time="2024-01-05"),
    event("bo"),
    event("bo"),
    event(None, time=None),
]
LOADED = [
    ("202401", 1, 0, 1, 10.0),
    ("202402", 5, 2, 5, 50.0),
    ("203001", 1, 1, 0, 0.0),
]


@pytest.fixture
def store(spark, tmp_path):
    populated_store = open_store(spark, str(tmp_path / "store"))
    populated_store.replace(scored(spark, EVENTS))
    return populated_store


@pytest.fixture
def loader(spark, store, tmp_path):
    archive(spark, EVENTS).write.partitionBy("shard").parquet(f"{tmp_path}/archive")
    return DumpLoader(
        f"{tmp_path}/archive", store, Quarantine(spark, f"{tmp_path}/bad"), RULES
    )


@pytest.fixture
def dumps(tmp_path):
    (dump_dir := tmp_path / "dumps").mkdir()
    month_boundary_line = dump_line(time="2024-03-01T00:30:00+01:00")
    (dump_dir / "march[1].json").write_text(
        "\n".join([month_boundary_line, month_boundary_line, "{"])
    )
    out_of_range_line = dump_line(time="2030-01-01T00:00:00Z")
    (dump_dir / "far.json.gz").write_bytes(gzip.compress(out_of_range_line.encode()))
    return str(dump_dir)


def test_each_dump_is_loaded_once_without_modifying_existing_files(loader, dumps):
    archive_files = snapshot_files(loader.archive_path)
    january_files = snapshot_files(f"{loader.store.path}/shard=202401")
    assert loader.load(dumps) == ["far.json.gz", "march[1].json"]
    assert len(rows_written(loader.archive_path, archive_files)) == 3
    assert snapshot_files(f"{loader.store.path}/shard=202401") == january_files
    files_after_load = snapshot_files(Path(dumps).parent)
    assert loader.load(dumps) == []
    assert snapshot_files(Path(dumps).parent) == files_after_load
    assert sorted(rows(loader.summary())) == LOADED
    Path(dumps, "march[1].json").write_text(dump_line())
    with pytest.raises(ValueError, match="have changed"):
        loader.load(dumps)


@pytest.mark.parametrize(
    ("step", "call"),
    [
        ("sources.ledger.Ledger.append", 2),
        ("sources.files.Location.move_to", 2),
        ("jobs.append.refresh_shards", 1),
    ],
)
def test_interrupted_load_neither_loses_nor_duplicates_rows(loader, dumps, step, call):
    with stopping_at(f"forgepulse.{step}", call):
        loader.load(dumps)
    loader.load(dumps)
    assert sorted(rows(loader.summary())) == LOADED
    assert rows(loader.quarantine.read(), "line") == [("{",)]


def test_audit_compares_rows_as_multisets_without_modifying_store(
    spark, store, tmp_path
):
    files_before = snapshot_files(store.path)
    updated_events = [
        *EVENTS[:2],
        EVENTS[3],
        event("Bo", "x/tuner"),
        event("cy", time="2024-03-01"),
    ]
    audit_df = audit_store(
        store, archive(spark, updated_events), RULES, f"{tmp_path}/audit"
    )
    assert sorted(rows(audit_df)) == [
        ("202401", 1, 0, 0, 0.0, False),
        ("202402", 3, 1, 1, 10.0, True),
        ("202403", 0, 1, 0, 10.0, True),
    ]
    differences = rows(spark.read.parquet(f"{tmp_path}/audit"), "username", "copies")
    assert sorted(differences) == [("Bo", 1), ("bo", -1), ("cy", 1)]
    assert snapshot_files(store.path) == files_before
    clean_audit_df = audit_store(
        store, archive(spark, EVENTS), RULES, f"{tmp_path}/audit"
    )
    assert clean_audit_df.filter("stale").isEmpty()


def test_compaction_recovers_from_interruption_and_skips_compacted_shards(spark, store):
    for _ in range(2):
        store.append(scored(spark, EVENTS[1:]))
    rows_before = to_multiset(store.read())
    january_files = snapshot_files(f"{store.path}/shard=202401")
    with stopping_at("forgepulse.sources.ledger.Ledger.append", call=2):
        compact_store(store)
    assert sorted(rows(compact_store(store).drop("bytes_after"))) == [
        ("202401", 1, 10.0, 1, 1),
        ("202402", 9, 90.0, 3, 1),
    ]
    compacted_files = snapshot_files(store.path)
    compact_store(store)
    assert snapshot_files(store.path) == compacted_files and len(compacted_files) == 2
    assert (
        to_multiset(store.read()) == rows_before
        and snapshot_files(f"{store.path}/shard=202401") == january_files
    )


def test_large_shard_is_compacted_to_multiple_files_near_target_size(spark, store):
    id_col = F.explode(F.sequence(F.lit(1), F.lit(8000)))
    large_df = scored(spark, [event()]).withColumn("id", id_col).repartition(20)
    unique_logins_df = large_df.withColumn(
        "username", F.sha1(F.col("id").cast("string"))
    )
    unique_logins_df.select(store.read().columns).write.parquet(
        store.path, "append", "shard"
    )
    compact_store(store, target_bytes=100_000)
    sizes = store.file_sizes()["202402"]
    assert len(sizes) > 1 and all(50_000 <= size <= 110_000 for size in sizes)
    assert store.read().count() == 8004


def test_compaction_keeps_original_files_when_reconciliation_fails(
    spark, store, monkeypatch
):
    store.append(scored(spark, EVENTS))
    files_before = snapshot_files(store.path)
    original_stage = store._stage
    monkeypatch.setattr(
        store, "_stage", lambda df, check: original_stage(df.limit(7), check)
    )
    with pytest.raises(ReconciliationError):
        compact_store(store)
    assert snapshot_files(store.path) == files_before


def test_purged_login_is_removed_from_all_published_reports(spark, store, tmp_path):
    output_path = f"{tmp_path}/reports"
    leaderboard_df = publish_reports(store, RULES.vocabulary, output_path)[
        "leaderboard"
    ]
    assert sorted(rows(leaderboard_df)) == [
        ("2024-01", 1, "ana", 10.0, 1),
        ("2024-02", 1, "bo", 20.0, 2),
    ]
    purge_logins(store, make_df(spark, [("bo",)], "username"))
    topic_month_df = publish_reports(store, RULES.vocabulary, output_path)[
        "topic_month"
    ]
    assert rows(topic_month_df) == [("Tuning, evals", "2024-01", 1, 10.0)]
    assert logins_on_disk(output_path) == {"ana"}


@pytest.fixture(scope="module")
def awkward_store(spark, awkward_dir, tmp_path_factory):
    populated_store = open_store(spark, str(tmp_path_factory.mktemp("store")))
    populated_store.replace(Dataset(spark, awkward_dir).scored())
    return {STORE_SETTING: populated_store.path}


def test_totals_from_store_skip_keyword_matching(spark, awkward_dir, awkward_store):
    with temporary_settings(spark, awkward_store):
        assert "RLIKE" not in get_executed_plan(
            REPORTS["user_leaderboard"](spark, awkward_dir)
        )

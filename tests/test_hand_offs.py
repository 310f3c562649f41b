"""Tests for writing and loading exports and for publishing the dashboard."""

import csv
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forgepulse import STUDY_PERIOD
from forgepulse.errors import ReconciliationError
from forgepulse.jobs import dashboard
from forgepulse.jobs.export import export_archive
from forgepulse.jobs.talent_tables import TalentTables
from forgepulse.operators.scoring import SCORED_COLUMNS
from forgepulse.session import temporary_settings
from forgepulse.sources.exports import Export
from tests.support import (
    RULES,
    archive,
    at,
    to_multiset,
    event,
    snapshot_files,
    rows,
    scored,
)

# Synthetic logins that a naive CSV round trip would corrupt.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\slash\\",
        '\\"',
        "#hash",
    ),
    *(
        "line\nfeed",
        "carriage\rreturn",
        "both\r\n",
        "\n",
        "\r",
        "null",
        "\\N",
        "設定 😀",
        "﻿bom",
    ),
    *("nul\x00inside", "\x00", "x" * 70_000),
]


def test_csv_and_parquet_exports_round_trip_losslessly(spark, tmp_path):
    times = [
        None,
        "2024-03-10 02:30:00.000001",
        "0001-01-01",
        "9999-12-31 23:59:59.999999",
    ]
    events = [
        event(text, f"{text}/lora", text, time, shard="202402")
        for text in EDGE_CASE_TEXTS
        for time in times
    ]
    export = export_archive(archive(spark, events), RULES, str(tmp_path))
    expected = to_multiset(scored(spark, events), *SCORED_COLUMNS)
    assert to_multiset(export.read_csv()) == expected
    assert to_multiset(export.read_parquet()) == expected


def test_export_files_are_sorted_by_time_and_overwritten_on_rerun(spark, tmp_path):
    times = [at("2024-01-01") + timedelta(hours=step * 37 % 500) for step in range(500)]
    events = [event(time=str(time)) for time in times] + [event(time=None)]
    export_archive(archive(spark, [event("stale")]), RULES, str(tmp_path))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export = export_archive(archive(spark, events), RULES, str(tmp_path))
    assert export.csv_path.endswith("_202101_202603")
    files = sorted(Path(export.csv_path).glob("part-*"))
    csv_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [at(row["created_at"]) for row in csv_rows] == [None, *sorted(times)]


def test_csv_preserves_row_order_when_parquet_files_are_read_in_splits(spark, tmp_path):
    string_cols = ("string(id) AS username", "'' AS event_type", "'' AS repo_name")
    other_cols = ("CAST(NULL AS timestamp_ntz) AS created_at", "1D AS event_score")
    export = Export(spark, str(tmp_path), STUDY_PERIOD)
    small_split_conf = {
        "parquet.block.size": "4096",
        "spark.sql.files.maxPartitionBytes": "8192",
    }
    with temporary_settings(spark, small_split_conf):
        assert (
            export.write(
                spark.range(0, 9000, 1, 2).selectExpr(*string_cols, *other_cols)
            ).rows
            == 9000
        )
    files = sorted(Path(export.csv_path).glob("part-*"))
    csv_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 2
    assert [int(row["username"]) for row in csv_rows] == list(range(9000))


def test_loading_export_is_idempotent(spark, tmp_path):
    events = [
        event("ana", "x/tuner"),
        event("ana", time=None),
        event("bo", time=None),
        event(None),
    ]
    export = export_archive(archive(spark, events), RULES, f"{tmp_path}/export")
    tables = TalentTables(spark, f"{tmp_path}/tables")
    tables.load(export, RULES)
    after_first_load = snapshot_files(tmp_path / "tables")
    tables.load(export, RULES)
    assert snapshot_files(tmp_path / "tables") == after_first_load
    assert tables.events.read().count() == 4
    assert sorted(rows(tables.users.read())) == [
        ("ana", 30.0, 2, "BUILDER", at("2024-02-10 12:00")),
        ("bo", 10.0, 1, "BASE", None),
    ]


def test_load_rejects_missing_or_incomplete_export(spark, tmp_path):
    tables = TalentTables(spark, f"{tmp_path}/tables")
    with pytest.raises(FileNotFoundError):
        tables.load(Export(spark, f"{tmp_path}/export", STUDY_PERIOD), RULES)
    export = export_archive(archive(spark, [event()]), RULES, f"{tmp_path}/export")
    max(
        Path(export.parquet_path).glob("part-*"), key=lambda file: file.stat().st_size
    ).unlink()
    with pytest.raises(ReconciliationError):
        tables.load(export, RULES)
    assert rows(tables.events.read()) == []


def test_failed_reconciliation_preserves_previous_dashboard(
    spark, tmp_path, monkeypatch
):
    published = dashboard.open_dashboard(spark, str(tmp_path))
    dashboard.publish_headlines(
        published, archive(spark, [event(), event(repo="a/b")]), RULES
    )
    original_fn = dashboard.monthly_headlines
    monkeypatch.setattr(
        dashboard,
        "monthly_headlines",
        lambda *tables: original_fn(*tables).withColumn(
            "total_score", F.col("total_score") + 1
        ),
    )
    with pytest.raises(ReconciliationError):
        dashboard.publish_headlines(published, archive(spark, [event()] * 3), RULES)
    assert rows(published.read()) == [("202402", 2, 1, 0.5, 10.0, 0.0, 1, 1, 0)]

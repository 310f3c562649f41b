"""Tests for the CLI commands, including an end-to-end workflow."""

import re
from pathlib import Path

import pytest

from forgepulse.catalog import REPORTS
from forgepulse.cli import main
from forgepulse.jobs.dashboard import open_dashboard
from forgepulse.jobs.scored_store import open_store
from forgepulse.jobs.talent_tables import TalentTables
from tests.support import archive, at, delivery, dump_line, event, rows, write_dataset


def test_list_describes_every_report(capsys):
    main(["list"])
    listed = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert listed == list(REPORTS)


def test_documentation_lists_every_report():
    text = (Path(__file__).parent.parent / "REPORTS.md").read_text()
    assert re.findall(r"^\| \[`(\w+)`\]", text, re.MULTILINE) == list(REPORTS)


def test_report_saves_all_rows(spark, awkward_dir, tmp_path):
    main(
        ["report", "keyword_hits", "--data", awkward_dir, "--save", f"{tmp_path}/hits"]
    )
    assert spark.read.parquet(f"{tmp_path}/hits").count() == 8


def test_report_uses_saved_rules_and_custom_month_range(spark, tmp_path):
    events = [event(repo="x/vllm", time=time) for time in ("2026-03-01", "2026-06-01")]
    archive(spark, events).write.partitionBy("shard").parquet(
        f"{tmp_path}/archive_events.parquet"
    )
    main(["save-rules", f"--data={tmp_path}"])
    options = [f"--data={tmp_path}", "--months=202604-202607", f"--save={tmp_path}/out"]
    main(["report", "user_rolling_scores", *options])
    assert sorted(rows(spark.read.parquet(f"{tmp_path}/out"))) == [
        ("ana", "2026-06", 50.0, 50.0, 50.0),
        ("ana", "2026-07", 0.0, 50.0, 50.0),
    ]


def test_invalid_month_range_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "monthly-run",
                "--dumps",
                "a",
                "--output",
                "b",
                "--months",
                "202403-202401",
            ]
        )
    assert "after its end" in capsys.readouterr().err


def test_report_requiring_archive_rejects_store_option(capsys):
    with pytest.raises(SystemExit):
        main(["report", "topic_tags", "--data", "a", "--store", "b"])
    assert "--store works with" in capsys.readouterr().err


def test_end_to_end_pipeline_from_dumps_to_tables(spark, tmp_path):
    def run(command: str, *options: str, **paths: str) -> None:
        main(
            [
                command,
                *options,
                *(f"--{name}={tmp_path}/{path}" for name, path in paths.items()),
            ]
        )

    profile = {
        "fetch_id": 1,
        "login": "ana",
        "fetched_at": at("2025-01-01"),
        "is_open": False,
    }
    write_dataset(
        tmp_path / "side",
        event_deliveries=[delivery(1, event("bo", "x/vllm", event_id=2))],
        user_profiles=[profile],
    )
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "a.json").write_text(dump_line(repo="x/ollama"))
    run("ingest", "--months=202402", dumps="dumps", archive="archive", quarantine="bad")
    run("backfill", "--months=202402", archive="archive", store="store")
    run("merge", deliveries="side/event_deliveries.parquet", archive="archive")
    run("refresh", "--months=202402", archive="archive", store="store")
    run("purge", profiles="side/user_profiles.parquet", store="store")
    run("audit", archive="archive", store="store", output="audit")
    run("compact", store="store")
    run("store-reports", store="store", output="reports")
    run("report", "user_leaderboard", data="side", store="store", save="leaders")
    for report_path in ("reports/leaderboard", "leaders"):
        assert rows(spark.read.parquet(f"{tmp_path}/{report_path}"), "username") == [
            ("bo",)
        ]
    run("append", dumps="dumps", archive="other", quarantine="bad", store="other-store")
    assert open_store(spark, f"{tmp_path}/other-store").read().count() == 1
    run("export", archive="archive", export="export")
    run("load", export="export", output="tables")
    run("publish", archive="archive", output="dashboard", rules="side")
    assert rows(open_store(spark, f"{tmp_path}/store").read(), "username") == [("bo",)]
    users = TalentTables(spark, f"{tmp_path}/tables").users.read()
    assert sorted(rows(users, "username", "tier")) == [
        ("ana", "VIBE/USER"),
        ("bo", "ELITE"),
    ]
    headlines = open_dashboard(spark, f"{tmp_path}/dashboard").read()
    assert rows(headlines, "archive_rows", "kept_events") == [(2, 0)]

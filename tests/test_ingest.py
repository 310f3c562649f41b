"""Tests for raw dump ingestion and monthly scoring. The invalid lines are synthetic."""

import gzip
from collections import Counter
from dataclasses import replace

import pytest

from forgepulse import STUDY_PERIOD, Dataset, MonthRange
from forgepulse.jobs.ingest import Quarantine, ingest_dumps
from forgepulse.jobs.monthly_run import run_monthly_scoring
from forgepulse.operators.scoring import EVENT_COLUMNS, flatten
from forgepulse.session import temporary_settings
from forgepulse.sources.archive import read_archive
from forgepulse.sources.dumps import select_valid_events, parse_lines, read_dumps
from tests.support import (
    RULES,
    fetch_sql_rows,
    at,
    to_multiset,
    dump_line,
    snapshot_files,
    make_df,
    rows,
    stopping_at,
)

TRUNCATED_LINE = '{"type":"PushEvent","actor":'


@pytest.fixture
def dumps(tmp_path):
    dumps_dir = tmp_path / "dumps"
    dumps_dir.mkdir()
    plain_lines = [
        dump_line(payload={"size": 2}),
        TRUNCATED_LINE,
        "",
        dump_line(time=None),
    ]
    gzip_lines = [
        dump_line("zoë", time="2024-03-01T01:00:00.5+02:00"),
        dump_line(time="2024-03-05T00:00:00Z"),
    ]
    (dumps_dir / "2019-01.json").write_text("\n".join(plain_lines) + "\n")
    (dumps_dir / "2024-03.json.gz").write_bytes(
        gzip.compress("\n".join(gzip_lines).encode())
    )
    return dumps_dir


def test_parsed_lines_match_reference_sql(spark, awkward_dir):
    events = flatten(
        select_valid_events(
            parse_lines(Dataset(spark, awkward_dir).table("archive_lines"))
        )
    )
    expected = Counter(fetch_sql_rows(awkward_dir, "FROM line_events"))
    assert to_multiset(events, "event_id", *EVENT_COLUMNS, "shard") == expected


def test_every_line_is_archived_or_quarantined(spark, dumps, tmp_path):
    ingest_dumps(spark, str(dumps), f"{tmp_path}/archive", f"{tmp_path}/bad")
    events = flatten(read_archive(spark, f"{tmp_path}/archive"))
    assert sorted(rows(events, "created_at", "shard", "username", "payload")) == [
        (at("2024-02-10 12:00"), "202402", "ana", '{"size":2}'),
        (at("2024-02-29 23:00:00.5"), "202402", "zoë", None),
        (at("2024-03-05"), "202403", "ana", None),
    ]
    rejects = Quarantine(spark, f"{tmp_path}/bad").read()
    assert sorted(rows(rejects, "reason", "line", "file_name")) == [
        ("blank", "", "2019-01.json"),
        ("malformed", TRUNCATED_LINE, "2019-01.json"),
        ("undated", dump_line(time=None), "2019-01.json"),
    ]


def test_large_gzip_file_is_repartitioned(spark, dumps, monkeypatch):
    numbers = [str(n) for n in range(5000)]
    (dumps / "huge.json.gz").write_bytes(gzip.compress("\n".join(numbers).encode()))
    monkeypatch.setattr("forgepulse.sources.dumps._HUGE_GZIP_BYTES", 1000)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines = rows(
            read_dumps(spark, str(dumps)).selectExpr("*", "spark_partition_id()")
        )
    assert len(lines) == 5000 + 6
    assert (
        len({partition_id for name, _, partition_id in lines if name == "huge.json.gz"})
        == 8
    )


def test_rerun_overwrites_only_affected_partitions_and_rejects(spark, dumps, tmp_path):
    paths = (str(dumps), f"{tmp_path}/archive", f"{tmp_path}/bad")
    ingest_dumps(spark, *paths)
    march_snapshot = snapshot_files(tmp_path / "archive" / "shard=202403")
    (dumps / "2019-01.json").write_text(dump_line("bo"))
    (dumps / "2024-03.json.gz").write_bytes(gzip.compress(b""))
    ingest_dumps(spark, *paths)
    events = flatten(read_archive(spark, paths[1]))
    assert sorted(rows(events, "shard", "username")) == [
        ("202402", "bo"),
        ("202403", "ana"),
    ]
    assert snapshot_files(tmp_path / "archive" / "shard=202403") == march_snapshot
    assert rows(Quarantine(spark, paths[2]).read()) == []


@pytest.fixture
def two_months(tmp_path) -> dict[str, tuple[str, MonthRange]]:
    """Write dumps for February (100 events) and March (two, one of them in February in UTC)."""
    february = [dump_line(id=str(n // 2)) for n in range(100)]
    march = [
        dump_line(time=time)
        for time in ("2024-03-01T00:30:00+01:00", "2024-03-02T00:00:00Z")
    ]
    lines_by_shard = {"202402": february, "202403": march}
    for shard, lines in lines_by_shard.items():
        (tmp_path / shard).mkdir()
        (tmp_path / shard / "dump.json").write_text("\n".join(lines))
    return {
        shard: (str(tmp_path / shard), MonthRange(shard, shard))
        for shard in lines_by_shard
    }


def test_late_event_is_added_to_its_month_once_across_reruns(
    spark, two_months, tmp_path
):
    def score_month(month: str) -> list[tuple]:
        source, months = two_months[month]
        scores = run_monthly_scoring(spark, source, f"{tmp_path}/out", months, RULES)
        return rows(scores, "event_count")

    assert score_month("202402") == [(100,)]
    for month, expected_count in [("202403", 1), ("202402", 101), ("202403", 1)]:
        assert score_month(month) == [(expected_count,)]
        shard_counts = to_multiset(
            read_archive(spark, f"{tmp_path}/out/archive"), "shard"
        )
        assert shard_counts == {("202402",): 101, ("202403",): 1}
    assert rows(Quarantine(spark, f"{tmp_path}/out/quarantine").read()) == []


def test_archived_events_are_not_duplicated_as_late_events(spark, two_months, tmp_path):
    paths = (two_months["202402"][0], f"{tmp_path}/archive", f"{tmp_path}/bad")
    ingest_dumps(spark, *paths)
    assert ingest_dumps(spark, *paths, two_months["202403"][1]) == []
    (tmp_path / "202402" / "more.json").write_text(dump_line(id="0"))
    with stopping_at("forgepulse.sources.files.Location.move_to", call=2):
        ingest_dumps(spark, *paths, two_months["202403"][1])
    ingest_dumps(spark, *paths, two_months["202403"][1])
    assert read_archive(spark, paths[1]).count() == 101


def test_line_with_injected_end_marker_is_malformed(spark):
    prefix = '{"created_at":"2024-02-10T12:00:00Z"},{"_end_of_text":'
    crafted_rows = [
        ("a.json", f"{prefix}{marker}}}] junk") for marker in ("true", '"1"')
    ]
    lines = make_df(spark, crafted_rows, "file_name", "line")
    assert rows(parse_lines(lines), "reason") == [("malformed",)] * 2


def test_interrupted_run_resumes_and_skips_completed_stages(spark, dumps, tmp_path):
    args = (spark, str(dumps), f"{tmp_path}/out", STUDY_PERIOD, RULES)
    assert rows(run_monthly_scoring(*args, until="ingest")) == []
    after_ingest = snapshot_files(tmp_path / "out")
    with stopping_at("forgepulse.jobs.monthly_run.total_by_user_month"):
        run_monthly_scoring(*args)
    after_scoring = snapshot_files(tmp_path / "out")
    assert sorted(rows(run_monthly_scoring(*args))) == [
        ("ana", "2024-02", 10.0, 1, 1),
        ("ana", "2024-03", 10.0, 1, 1),
        ("zoë", "2024-02", 10.0, 1, 1),
    ]
    after_completion = snapshot_files(tmp_path / "out")
    run_monthly_scoring(*args)
    assert after_ingest.items() < after_scoring.items() < after_completion.items()
    assert snapshot_files(tmp_path / "out") == after_completion


def test_changed_rules_or_dumps_rerun_downstream_stages(spark, dumps, tmp_path):
    args = (spark, str(dumps), f"{tmp_path}/out")
    march = MonthRange("202403", "202403")
    run_monthly_scoring(*args, march, RULES)
    archive_snapshot = snapshot_files(tmp_path / "out" / "archive")
    updated_rules = replace(RULES, weights={"PushEvent": 3})
    assert rows(run_monthly_scoring(*args, march, updated_rules), "total_score") == [
        (3.0,)
    ]
    assert snapshot_files(tmp_path / "out" / "archive") == archive_snapshot
    (dumps / "more.json").write_text(dump_line(time="2024-03-06T00:00:00Z"))
    assert rows(run_monthly_scoring(*args, march, updated_rules), "total_score") == [
        (6.0,)
    ]

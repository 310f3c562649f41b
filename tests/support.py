"""Test data builders and result comparison helpers. All names and texts are synthetic."""

import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from pkgutil import resolve_name
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from forgepulse.definitions import with_shared_views
from forgepulse.operators.scoring import flatten, score_archive
from forgepulse.rules import (
    BUILTIN_RULES,
    ScoringRules,
    Tier,
    TierLadder,
    Topic,
    Vocabulary,
)
from forgepulse.sources.rule_tables import rules_to_rows

RULES = ScoringRules(
    vocabulary=Vocabulary(
        (
            Topic(1, "Serving", ("fast.cpp", "serve-kit")),
            Topic(2, "Agents", ("agent", "agent-hub", "tify")),
            Topic(3, "Tuning, evals", ("tuner", "lora")),
            Topic(4, "Unused", ("nowhere",)),
        )
    ),
    ladder=TierLadder(
        (
            Tier("ELITE", 5.0, ("agent-hub",)),
            Tier("AGENTIC", 3.5, ("tify",)),
            Tier("BUILDER", 2.0, ("tuner",)),
            Tier("VIBE/USER", 1.5, ("serve-kit",)),
        )
    ),
    weights=BUILTIN_RULES.weights,
)

_TEXT = pa.string()
_ID = pa.int64()
_FLAG = pa.bool_()
_REAL = pa.float64()
_TIMESTAMP = pa.timestamp("us")
_ACCOUNT = pa.struct({"id": _ID, "login": _TEXT})
_EVENT_FIELDS = {
    "event_id": _ID,
    "type": _TEXT,
    "actor": _ACCOUNT,
    "repo": pa.struct({"id": _ID, "name": _TEXT}),
    "org": _ACCOUNT,
    "payload": _TEXT,
    "created_at": _TIMESTAMP,
    "shard": _TEXT,
}
_TABLE_SCHEMAS = {
    "archive_events": _EVENT_FIELDS,
    "archive_lines": {"line_id": _ID, "file_name": _TEXT, "line": _TEXT},
    "event_deliveries": {
        "delivery_id": _ID,
        "delivered_at": _TIMESTAMP,
        "withdrawn": _FLAG,
        **_EVENT_FIELDS,
    },
    "event_weights": {"event_type": _TEXT, "weight": pa.int32()},
    "topic_keywords": {"keyword": _TEXT, "topic_id": _ID, "topic": _TEXT},
    "tier_keywords": {"keyword": _TEXT, "tier": _TEXT, "multiplier": _REAL},
    "draft_keywords": {"rule_id": _ID, "keyword": _TEXT, "multiplier": _REAL},
    "user_profiles": {
        "fetch_id": _ID,
        "login": _TEXT,
        "fetched_at": _TIMESTAMP,
        "is_open": _FLAG,
        "company": _TEXT,
        "location_text": _TEXT,
        "hireable": _FLAG,
        "followers": pa.int32(),
        "bio": _TEXT,
    },
    "places": {
        "spelling": _TEXT,
        "city": _TEXT,
        "country": _TEXT,
        "latitude": _REAL,
        "longitude": _REAL,
    },
    "account_labels": {"login": _TEXT, "automated": _FLAG, "holdout": _FLAG},
    "repo_labels": {"repo_name": _TEXT, "about_ai": _FLAG, "holdout": _FLAG},
}


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def event(
    login="ana",
    repo="acme/lora",
    kind="PushEvent",
    time="2024-02-10 12:00",
    *,
    shard=None,
    event_id=1,
    account_id=1,
    repo_id=1,
    payload=None,
) -> dict:
    """Build an archive event row. ``shard`` defaults to the year and month of ``time``."""
    return {
        "event_id": event_id,
        "type": kind,
        "actor": {"id": account_id, "login": login},
        "repo": {"id": repo_id, "name": repo},
        "org": None,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "created_at": at(time),
        "shard": shard or (time[:7].replace("-", "") if time else "202402"),
    }


def delivery(delivery_id: int, row: dict, withdrawn: bool = False) -> dict:
    metadata = {"delivery_id": delivery_id, "delivered_at": at("2026-04-01")}
    return {**metadata, "withdrawn": withdrawn, **row}


def dump_line(
    login="ana", repo="acme/lora", time="2024-02-10T12:00:00Z", **more
) -> str:
    """Build one JSON line of a raw event dump."""
    fields = {
        "id": "1",
        "type": "PushEvent",
        "actor": {"login": login},
        "repo": {"name": repo},
    }
    return json.dumps({**fields, "created_at": time, **more})


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(_TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return _to_spark(spark, arrow_table(name, rows))


def archive(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, "archive_events", rows)


def flat(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return flatten(archive(spark, rows))


def scored(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return score_archive(archive(spark, rows), RULES)


def make_df(spark: SparkSession, rows, *columns: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to infer the schema."""
    data = pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows])
    return _to_spark(spark, data)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are filled from ``RULES`` or left empty."""
    rows_by_table = rules_to_rows(RULES) | tables
    folder.mkdir(parents=True, exist_ok=True)
    for name in _TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def to_multiset(result: DataFrame, *columns: str) -> Counter:
    """Collect the result as a multiset of tuples."""
    return Counter(rows(result, *columns))


def snapshot_files(folder: str | Path) -> dict[str, int]:
    """Map each data file under ``folder`` to its modification time, to detect a job's changes."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*")
    }


def logins_on_disk(folder: str | Path) -> set[str | None]:
    """Return every ``username`` in the data files under ``folder``, even if no table exposes it."""
    tables = (pq.ParquetFile(file).read() for file in Path(folder).rglob("part-*"))
    return {login for data in tables for login in data.to_pydict().get("username", ())}


def rows_written(folder: str | Path, previous_files: dict[str, int]) -> list[dict]:
    """Return rows from files added since :func:`snapshot_files`; assert old files are unchanged."""
    current_files = snapshot_files(folder)
    assert previous_files.items() <= current_files.items()
    new_tables = (
        pq.ParquetFile(Path(folder, name)).read()
        for name in current_files.keys() - previous_files.keys()
    )
    return [row for data in new_tables for row in data.to_pylist()]


@contextmanager
def stopping_at(function: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash by aborting the block on the ``call``-th call to the named function."""
    original = resolve_name(function)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError
        return original(*args, **kwargs)

    with mock.patch(function, inject_failure), pytest.raises(InterruptedError):
        yield


@contextmanager
def results_of(function: str) -> Iterator[list]:
    """Capture the return values of the function at this dotted path while the block runs."""
    original, results = resolve_name(function), []

    def record_result(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    with mock.patch(function, record_result):
        yield results


def with_read_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, adding their count to ``accumulator`` each time a job reads them."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def largest_share(result: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = to_multiset(result.selectExpr("spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir``; return column names, types and rows."""
    with duckdb.connect() as connection:
        for name in _TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        relation = connection.sql(statement)
        return (
            list(relation.columns),
            [str(dtype) for dtype in relation.types],
            relation.fetchall(),
        )


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement with the shared views available and return its rows."""
    return run_sql(with_shared_views(statement), data_dir)[2]


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert schema and rows match the SQL result, ignoring row order; compare floats to 9 digits."""
    names, types, expected = run_sql(statement, data_dir)
    assert result.dtypes == [
        (name, _SPARK_TYPES[dtype]) for name, dtype in zip(names, types)
    ]
    actual = sorted(rows(result), key=_sort_key)
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def _to_spark(spark: SparkSession, data: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        data, from_arrow_schema(data.schema, prefer_timestamp_ntz=True)
    )


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return mine == theirs

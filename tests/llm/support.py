"""Helpers for building small test corpora. All text is synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ID, _TEXT = pa.int64(), pa.string()
_TABLE_SCHEMAS = {
    "documents": {"doc_id": _ID, "text": _TEXT, "source": _TEXT},
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT, "answer": _TEXT},
    "conversations": {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT},
}
_SYLLABLES = "ba be ka ko la li ma me na nu ra re sa se ta to ve vi é ü".split()

EDGE_CASE_TEXTS = [None, "", " \t\n\v\f\r", "\n\n", "one", "Two words"]
EDGE_CASE_TEXTS += ["é\u00a0😀 \u2003İß\x00 x\x1cy", "x" * 5000]


def words(dice: Random, count: int) -> list[str]:
    return [
        "".join(dice.choices(_SYLLABLES, k=dice.randint(1, 4))) for _ in range(count)
    ]


def prose(dice: Random, lines: int = 6) -> str:
    """Generate prose-like text with one sentence per line."""
    sentences = (
        " ".join(words(dice, dice.randint(9, 16))).capitalize() for _ in range(lines)
    )
    return "\n".join(f"{sentence}." for sentence in sentences)


def junk(dice: Random, lines: int = 6) -> str:
    """Generate low-quality text: all caps, navigation menus, symbol spam or repeated words."""
    corrupt_word = dice.choice(
        [
            lambda w: f"{w.upper()}!!",
            lambda w: f"{w} |",
            lambda w: f"{w}$$$",
            lambda w: f"{w} {w}",
        ]
    )
    return "\n".join(" ".join(map(corrupt_word, words(dice, 12))) for _ in range(lines))


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema, padding short rows with nulls."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "documents", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to ``mine`` to test name collisions with an operator's own columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet. Tables that are not provided are written empty."""
    for name in _TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(_TABLE_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

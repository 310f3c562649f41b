"""A durable commit log that tracks a job's progress."""

import json
from typing import Any

from pyspark.sql import SparkSession

from forgepulse.sources.files import Location


class Ledger:
    """An append-only directory of numbered JSON records, each written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Location(spark, path)
        self._known = sum(name.endswith(".json") for name in self._folder.names())

    def records(self) -> list[dict[str, Any]]:
        """Return all records, oldest first."""
        return [self._read(index) for index in range(self._size())]

    def last(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if there is none."""
        size = self._size()
        return self._read(size - 1) if size else {}

    def append(self, **record: Any) -> None:
        self._file(self._size()).create_text(json.dumps(record))

    def _size(self) -> int:
        """Count records incrementally, so a long-running stream never relists the directory."""
        while self._file(self._known).exists():
            self._known += 1
        return self._known

    def _file(self, index: int) -> Location:
        return self._folder.child(f"{index:09d}.json")

    def _read(self, index: int) -> dict[str, Any]:
        return json.loads(self._file(index).read_text())

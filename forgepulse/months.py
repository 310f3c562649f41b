"""Ranges of calendar months, the unit by which the archive is sharded and scored.

Shard names use the ``yyyyMM`` format. Arithmetic uses a month *index*, the number of months
since January of year 0, so that consecutive months differ by one across year boundaries.
"""

import re
from dataclasses import dataclass
from datetime import date

_SHARD_PATTERN = re.compile(r"[0-9]{4}(0[1-9]|1[0-2])")


def shard_to_index(shard: str) -> int:
    """Convert a ``yyyyMM`` month to its index, raising ``ValueError`` for any other input."""
    if not isinstance(shard, str) or not _SHARD_PATTERN.fullmatch(shard):
        raise ValueError(f"a month must be written yyyyMM, got {shard!r}")
    return int(shard[:4]) * 12 + int(shard[4:]) - 1


def index_to_shard(index: int) -> str:
    """Format a month index as ``yyyyMM``."""
    return f"{index // 12:04d}{index % 12 + 1:02d}"


def first_day(index: int) -> date:
    """Return the first day of the month with the given index."""
    return date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``first`` to ``last``, both in ``yyyyMM`` format."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if self.first_index > self.last_index:
            raise ValueError(
                f"month range starts at {self.first}, after its end {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"

    @classmethod
    def parse(cls, text: str) -> "MonthRange":
        """Parse ``yyyyMM-yyyyMM``, or ``yyyyMM`` for a single month."""
        first, dash, last = text.partition("-")
        return cls(first, last if dash else first)

    @property
    def first_index(self) -> int:
        return shard_to_index(self.first)

    @property
    def last_index(self) -> int:
        return shard_to_index(self.last)

    @property
    def start(self) -> date:
        """The first day of the range."""
        return first_day(self.first_index)

    @property
    def end(self) -> date:
        """The first day after the range."""
        return first_day(self.last_index + 1)

    @property
    def shards(self) -> list[str]:
        """The shard name of every month in the range, in ascending order."""
        return [
            index_to_shard(index)
            for index in range(self.first_index, self.last_index + 1)
        ]

    @property
    def labels(self) -> list[str]:
        """Every month in the range, formatted as ``yyyy-MM`` for reports."""
        return [f"{shard[:4]}-{shard[4:]}" for shard in self.shards]

    def latest(self, count: int) -> "MonthRange":
        """Return the trailing ``count`` months, ending at this range's last month."""
        return MonthRange(index_to_shard(self.last_index - count + 1), self.last)

    def shifted(self, count: int) -> "MonthRange":
        """Return this range shifted ``count`` months later, or earlier if negative."""
        return MonthRange(
            index_to_shard(self.first_index + count),
            index_to_shard(self.last_index + count),
        )


STUDY_PERIOD = MonthRange("202101", "202603")

"""Calendar arithmetic on timezone-naive UTC timestamps (``timestamp_ntz``).

Nothing here converts to a zoned timestamp, so results do not depend on the session time zone.
Months are represented as indexes (see :mod:`forgepulse.months`) and only formatted for output.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.months import MonthRange

EPOCH = date(1970, 1, 1)


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def month_index(timestamp: Column | str) -> Column:
    """Return the index of the calendar month containing ``timestamp``."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def shard_index(shard: Column | str) -> Column:
    """Convert a ``yyyyMM`` string to a month index, or null if it cannot be parsed."""
    year, month = (
        F.substring(shard, *part).try_cast("int") for part in ((1, 4), (5, 2))
    )
    return year * 12 + month - 1


def month_label(index: Column, separator: str = "-") -> Column:
    """Format a month index as ``yyyy-MM``, preserving nulls."""
    year = F.lpad(F.floor(index / 12).cast("string"), 4, "0")
    month = F.lpad((index % 12 + 1).cast("string"), 2, "0")
    return F.concat(year, F.lit(separator), month)


def month_of(timestamp: Column | str) -> Column:
    """Return the calendar month of ``timestamp`` as ``yyyy-MM``."""
    return month_label(month_index(timestamp))


def shard_of(timestamp: Column | str) -> Column:
    """Return the ``yyyyMM`` shard for an event at ``timestamp``."""
    return month_label(month_index(timestamp), separator="")


def day_index(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp`` as days since 1970-01-01."""
    return F.unix_date(F.to_date(timestamp))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time from ``start_col`` to ``end_col`` in fractional seconds."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)").cast("double")


def shard_in_months(months: MonthRange) -> Column:
    """Return whether ``shard`` is within ``months``. Enables partition pruning."""
    return F.col("shard").between(months.first, months.last)


def created_in_months(months: MonthRange) -> Column:
    """Return whether ``created_at`` is within ``months``, regardless of the row's shard."""
    created_at = F.col("created_at")
    return (created_at >= midnight(months.start)) & (created_at < midnight(months.end))


def created_before(day: date) -> Column:
    """Return whether ``created_at`` is before ``day``."""
    return F.col("created_at") < midnight(day)

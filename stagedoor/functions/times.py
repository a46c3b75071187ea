"""Date and time arithmetic on timezone-naive (TIMESTAMP_NTZ) values in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, unix_micros, year

from stagedoor.functions import ColumnOrName, column


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def start_of_day(day: ColumnOrName) -> Column:
    return column(day).cast("timestamp_ntz")


def timestamp_at_offset(day: ColumnOrName, seconds: Column | int) -> Column:
    """Return the timestamp ``seconds`` after the start of ``day``."""
    return start_of_day(day) + expr("INTERVAL 1 SECOND") * seconds


def epoch_millis(time: ColumnOrName) -> Column:
    return ((column(time) - _epoch()) * 1000).cast("bigint")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


def year_of(time: ColumnOrName) -> Column:
    return year(time).cast("bigint")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start).cast("bigint")

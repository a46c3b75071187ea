"""Strict parsers for string values. Invalid input becomes null.

Spark's casts alone are too lenient: they accept '2012' as a date and ' 7 ' as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, ltrim, when

from stagedoor.functions import ColumnOrName, column

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
NUMBER_PATTERN = r"-?[0-9]+"


def _read(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def read_date(text: ColumnOrName) -> Column:
    """Parse a valid year-month-day date; zero-padding of the month and day is optional."""
    return _read(text, DATE_PATTERN, "date")


def read_time(text: ColumnOrName) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as TIMESTAMP_NTZ."""
    return _read(text, TIME_PATTERN, "timestamp_ntz")


def read_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional leading minus sign as a 64-bit integer."""
    return _read(text, NUMBER_PATTERN, "bigint")


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether the string is neither null nor empty. Never returns null, so it is safe to negate."""
    text = column(text)
    return text.isNotNull() & (text != "")


def is_blank(line: ColumnOrName) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return ltrim(line) == ""


def zero_if_null(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))

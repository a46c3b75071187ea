"""Column expressions for the IDs, labels and measures shared by events and profiles."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    md5,
    reverse,
    split,
    trim,
    when,
    year,
)

from stagedoor.functions import ColumnOrName, column

EraRule = tuple[Callable[[Column, date], Column], date, str]

# The band's eras; the first matching rule applies. The last boundary date itself matches no era.
ERAS: tuple[EraRule, ...] = (
    (operator.lt, date(2000, 10, 7), "1.0"),
    (operator.lt, date(2004, 8, 15), "2.0"),
    (operator.lt, date(2020, 2, 23), "3.0"),
    (operator.gt, date(2020, 2, 23), "4.0"),
)
UNKNOWN_ERA = "unknown"

# Maps setlist marks to song transition labels; any other mark ends the set.
TRANSITIONS = {",": "pause (,)", ">": "segue (>)", "->": "jam (->)"}
CLOSING_TRANSITION = "closer (.)"


def era(day: ColumnOrName, rules: Sequence[EraRule] = ERAS) -> Column:
    day = column(day)
    return coalesce(
        *(when(compare(day, boundary), label) for compare, boundary, label in rules),
        lit(UNKNOWN_ERA),
    )


def transition(mark: ColumnOrName) -> Column:
    mark = trim(mark)
    return coalesce(
        *(when(mark == symbol, label) for symbol, label in TRANSITIONS.items()),
        lit(CLOSING_TRANSITION),
    )


def minutes(milliseconds: ColumnOrName) -> Column:
    """Convert milliseconds to minutes with two decimals. Rounding applies to the scaled double, so 8,700 ms is 0.14."""
    return F.round(column(milliseconds) / 60000 * 100) / 100


def performance_id(
    day: ColumnOrName,
    set_name: ColumnOrName,
    position: ColumnOrName,
    slug: ColumnOrName,
) -> Column:
    """Build the join key between a heard-song event and its performance profile, skipping null components."""
    return concat_ws("-", day, set_name, position, slug)


def format_location(
    venue: ColumnOrName, city: ColumnOrName, state: ColumnOrName
) -> Column:
    """Format a location as 'venue - city, state', or return null if any component is null."""
    return concat(venue, lit(" - "), city, lit(", "), state)


def format_day_first(day: ColumnOrName) -> Column:
    """Format a date as dd/MM/yyyy."""
    return array_join(reverse(split(column(day).cast("string"), "-")), "/")


def format_member_since(joined_at: ColumnOrName) -> Column:
    """Format a fan's join year as a subtitle, such as 'since 2009'."""
    return concat(lit("since "), lpad(year(joined_at).cast("string"), 4, "0"))


def stable_id(*parts: ColumnOrName) -> Column:
    """Return a deterministic MD5 hash of the parts, length-prefixing each to keep the concatenation unambiguous."""
    string_parts = (column(part).cast("string") for part in parts)
    return md5(
        concat(
            *(
                coalesce(concat(length(text), lit(":"), text), lit("-"))
                for text in string_parts
            )
        )
    )

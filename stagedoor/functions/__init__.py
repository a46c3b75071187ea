"""Column expressions. All use built-in Spark functions and are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once even if ``func`` references it repeatedly."""
    return transform(array(expr), func)[0]


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots or other special characters."""
    return "`" + name.replace("`", "``") + "`"

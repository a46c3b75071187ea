"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagedoor.models.event_names import EVENT_KEY
from stagedoor.sources.feeds import FEEDS
from stagedoor.sources.tables import SCHEMAS
from stagedoor.sql_specs import to_standalone_sql


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named source table's schema, filling omitted fields with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def raw(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def feed(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return FEEDS[name].typed(raw(spark, name, *rows))


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def query_event_keys(data_dir: str, cutoff: date | None = None) -> list[tuple]:
    """Return the key of each event with a fan id and a timestamp, using the reference SQL.

    If a cutoff is given, include only the events of a run with that cutoff.
    """
    cutoff_directive = f"-- feeds after: {cutoff}" if cutoff else ""
    events = run_sql(
        data_dir,
        to_standalone_sql(f"{cutoff_directive}\n-- uses: all_events\nFROM all_events"),
    )
    return [
        (name, fan_id, time, key)
        for name, fan_id, time, key in to_sorted_rows(events, *EVENT_KEY)
        if fan_id and time
    ]


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, digits: int = 17
) -> None:
    """Assert that both tables have the same rows, counting duplicates and ignoring order.

    Only the columns of `expected` are compared. Doubles are rounded to `digits` significant digits.
    """

    def to_multiset(table: DataFrame | pa.Table) -> Counter:
        rows = to_sorted_rows(table, *expected.column_names)
        return Counter(
            tuple(f"{v + 0.0:.{digits}g}" if isinstance(v, float) else v for v in row)
            for row in rows
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

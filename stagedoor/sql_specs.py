"""SQL specs: reference DuckDB queries over the stored tables that define each job's expected output.

Specs live in each package's ``sql`` folder. They favor obvious correctness over performance,
and the tests compare job output against them. A ``-- uses:`` line lists other specs to include
as CTEs. ``-- feeds after:`` filters the feeds to the rows that a run with that cutoff would
process. ``-- partial:`` explains why a spec does not determine every output value.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}

# Macros available to specs; '@' is the placeholder for the column argument.
_SQL_MACROS = {
    "read_date": r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d?-\d\d?') AND @ >= '0001' THEN try_cast(@ AS DATE) END",
    "read_time": r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND @ >= '0001'"
    " THEN try_cast(@ AS TIMESTAMP) END",
    "read_number": r"CASE WHEN regexp_full_match(@, '-?\d+') THEN try_cast(@ AS BIGINT) END",
    "json_object_in": "CASE WHEN json_valid(@) THEN CASE WHEN json_type(@) = 'OBJECT' THEN @ END END",
    "minutes_in": "round(@::DOUBLE / 60000 * 100) / 100",
    "era_of": "CASE WHEN @ < '2000-10-07' THEN '1.0' WHEN @ < '2004-08-15' THEN '2.0'"
    " WHEN @ < '2020-02-23' THEN '3.0' WHEN @ > '2020-02-23' THEN '4.0' ELSE 'unknown' END",
    "transition_of": "CASE trim(@, ' ') WHEN ',' THEN 'pause (,)' WHEN '>' THEN 'segue (>)'"
    " WHEN '->' THEN 'jam (->)' ELSE 'closer (.)' END",
    "id_part": "coalesce(length(@::VARCHAR) || ':' || @::VARCHAR, '-')",
}

_FEEDS_AFTER_CUTOFF_SQL = """WITH users AS (SELECT * FROM users WHERE read_time(date_joined) > '{cutoff}'),
shows AS (SELECT * FROM shows WHERE read_date(showdate) > '{cutoff}'),
notes AS (SELECT * FROM notes WHERE read_date(showdate) > '{cutoff}'),
performances AS (SELECT * FROM performances WHERE read_date(showdate) IN (SELECT read_date(showdate) FROM shows)),
metadata AS (SELECT * FROM metadata WHERE date IN (SELECT read_date(showdate) FROM shows)),
attendance AS (SELECT * FROM attendance WHERE showid IN (SELECT showid FROM shows)),
reviews AS (SELECT * FROM reviews WHERE showid IN (SELECT showid FROM shows))
SELECT * FROM ({statement})"""


def list_spec_names() -> list[str]:
    return sorted(_SQL_FILES)


def has_full_spec(name: str) -> bool:
    """Return whether the named spec exists and determines every value of every column."""
    return name in _SQL_FILES and "-- partial:" not in _read_sql(name)


def get_spec_sql(name: str) -> str:
    return to_standalone_sql(_read_sql(name))


def to_standalone_sql(statement: str) -> str:
    """Inline dependencies as CTEs and expand macros so the statement depends only on the stored tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _find_dependencies(statement)
    )
    sql = f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
    if cutoff_match := re.search(r"^-- feeds after: (.*)", statement, re.MULTILINE):
        sql = _FEEDS_AFTER_CUTOFF_SQL.format(cutoff=cutoff_match[1], statement=sql)
    macro_pattern = rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern,
        lambda match: f"({_SQL_MACROS[match[1]].replace('@', match[2])})",
        sql,
    )


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _find_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.*)", statement, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_find_dependencies(_read_sql(dep)), dep)
        )
    )

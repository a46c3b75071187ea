"""Names, insert ids and timestamps for the three event types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit

from stagedoor.functions import ColumnOrName, column
from stagedoor.functions.labels import stable_id
from stagedoor.functions.times import timestamp_at_offset

ATTENDED, HEARD, REVIEWED = EVENT_NAMES = (
    "attended show",
    "heard song",
    "reviewed show",
)

# Deduplication key for events. insert_id alone is not unique: everyone who heard a song shares it.
EVENT_KEY = ("event", "distinct_id", "time", "insert_id")

# Parquet write options for event tables. Consecutive fans of a show repeat the same long strings, which zstd handles
# more cheaply than dictionary encoding. Only event and time keep min/max statistics for data skipping.
_TRACK_STRING_COLUMNS = (
    "performance_id",
    "track_slug",
    "song_name",
    "url",
    "insert_id",
)
EVENT_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "2000000",
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{name}": "true"
        for name in ("event", "time")
    },
    **{f"parquet.enable.dictionary#{name}": "false" for name in _TRACK_STRING_COLUMNS},
}

# The feeds have no time of day, so songs are spaced 4m20s apart and reviews are timestamped one day after the show.
SECONDS_PER_SONG = 260
REVIEW_OFFSET_SECONDS = 24 * 60 * 60


def visit_insert_id(event: str | Column, fan_col: str, date_col: str) -> Column:
    """Return the insert_id for an attendance or review event, one per fan and date."""
    return stable_id(lit(event), fan_col, date_col)


def heard_song_insert_id(performance_id: ColumnOrName) -> Column:
    return stable_id(lit(HEARD), performance_id)


def song_time(date_col: str, song_number: ColumnOrName) -> Column:
    return timestamp_at_offset(date_col, column(song_number) * SECONDS_PER_SONG)


def review_time(date_col: str) -> Column:
    return timestamp_at_offset(date_col, REVIEW_OFFSET_SECONDS)

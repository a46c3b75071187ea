"""Registry of streaming jobs, which either read from inbox folders or replay stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from stagedoor.sources.tables import read_raw_table, read_typed_feeds
from stagedoor.storage.scratch import create_scratch_folder
from stagedoor.streaming.events import EventStream, LateRecordings
from stagedoor.streaming.figures import FanTotals, FetchHealth, NewClaims
from stagedoor.streaming.history import ProfileHistory
from stagedoor.streaming.inbox import read_inbox, replay
from stagedoor.streaming.reviews import ReviewWeeks


class Stream(Protocol):
    """Maintains a table incrementally. Constructed from a session, its own root folder and its static feeds."""

    def catch_up(self, *sources: DataFrame) -> None: ...

    def rows(self) -> DataFrame: ...


@dataclass(frozen=True)
class StreamJob:
    """A stream with the names of its streaming sources (``arriving``) and static feeds (``standing``)."""

    stream: Callable[..., Stream]
    arriving: tuple[str, ...]
    standing: tuple[str, ...] = ()

    def follow(
        self, spark: SparkSession, data_dir: str, inbox_dir: str, root: str
    ) -> DataFrame:
        """Process new files in ``inbox_dir/<table>``, storing the output table and checkpoint in ``root``."""
        stream = self._open(spark, data_dir, root)
        stream.catch_up(
            *(read_inbox(spark, f"{inbox_dir}/{name}", name) for name in self.arriving)
        )
        return stream.rows()

    def replay(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Rebuild the table from the stored tables over several runs, each resuming from the last checkpoint."""
        stream = self._open(spark, data_dir, create_scratch_folder(spark, "stream"))
        replay(
            {name: read_raw_table(spark, data_dir, name) for name in self.arriving},
            stream.catch_up,
        )
        return stream.rows()

    def _open(self, spark: SparkSession, data_dir: str, root: str) -> Stream:
        return self.stream(
            spark, root, *read_typed_feeds(spark, data_dir, *self.standing)
        )


STREAMS = {
    "events": StreamJob(
        EventStream, ("attendance", "reviews"), standing=("shows", "metadata")
    ),
    "late_recordings": StreamJob(
        LateRecordings, ("attendance", "metadata"), standing=("shows",)
    ),
    "new_attendance": StreamJob(
        NewClaims, ("api_responses",), standing=("attendance",)
    ),
    "profile_history": StreamJob(ProfileHistory, ("api_responses",)),
    "fan_totals": StreamJob(FanTotals, ("attendance",)),
    "review_weeks": StreamJob(ReviewWeeks, ("reviews",)),
    "fetch_health": StreamJob(FetchHealth, ("api_responses",)),
}

"""Build events from the attendance and review streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, when
from pyspark.sql.types import StructType

from stagedoor.functions.labels import era
from stagedoor.functions.times import start_of_day
from stagedoor.functions.values import is_non_empty
from stagedoor.models.event_names import (
    ATTENDED,
    EVENT_WRITE_OPTIONS,
    HEARD,
    REVIEWED,
    review_time,
    song_time,
    visit_insert_id,
)
from stagedoor.models.events import get_recorded_shows
from stagedoor.models.hearings import build_track_attributes
from stagedoor.operators.combine import union_by_name
from stagedoor.operators.ordering import ascending
from stagedoor.operators.sizing import broadcast_if_small
from stagedoor.operators.survivors import first_per_key
from stagedoor.storage import files
from stagedoor.storage.buckets import BUCKET_ROWS
from stagedoor.storage.scratch import materialize, create_scratch_folder
from stagedoor.storage.whole_files import read_whole_files
from stagedoor.streaming.tables import (
    StreamTable,
    catch_up,
    deduplicate_stream,
    with_disk_state_store,
)


class EventStream:
    """Writes the events for each fan and date exactly once, even when claims are late or duplicated.

    Claims are deduplicated before they fan out to songs, so the streaming state holds visits, not
    events. The table has the same columns as the batch event log, populated from the first claim to arrive.
    """

    SCHEMA = """event string, distinct_id string, time timestamp_ntz, insert_id string, show_id string,
        venue_id string, username string, latitude double, longitude double, duration_mins double, era string,
        show_date timestamp_ntz, performance_id string, track_slug string, song_name string, url string,
        song_number bigint, review_id string, rating bigint, review string"""

    def __init__(
        self, spark: SparkSession, root: str, shows: DataFrame, metadata: DataFrame
    ):
        self._table = StreamTable(spark, root, self.SCHEMA)
        self._venues = shows.groupBy("showid").agg(F.min("venueid").alias("show_venue"))
        self._programme = broadcast_if_small(materialize(_programme(metadata)))

    def catch_up(self, attendance: DataFrame, reviews: DataFrame) -> None:
        def build_claims(
            rows: DataFrame, claim_type: str, *extra_exprs: str
        ) -> DataFrame:
            valid_rows = rows.filter(
                is_non_empty("uid") & col("showdate").isNotNull()
            ).join(self._venues, "showid")
            return valid_rows.selectExpr(
                f"'{claim_type}' AS claim",
                "uid",
                "showdate",
                "showid AS show_id",
                *extra_exprs,
            )

        review_exprs = [
            "reviewid AS review_id",
            "username",
            "score AS rating",
            "review_text AS review",
        ]
        visits = build_claims(attendance, ATTENDED, "venueid AS venue_id", "username")
        all_claims = union_by_name(
            [
                build_claims(
                    reviews, REVIEWED, "show_venue AS venue_id", *review_exprs
                ),
                visits,
            ]
        )
        new_claims = deduplicate_stream(all_claims, ["claim", "uid", "showdate"])
        catch_up(with_disk_state_store(new_claims), self._table.root, self._handle)

    def rows(self) -> DataFrame:
        return self._table.rows()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        """Write events clustered by date, so that adjacent rows share values and encode efficiently."""
        spark = self._table.spark
        staging_dir = create_scratch_folder(spark, "claims")
        try:
            # Write the sorted rows out, because Spark optimizes away a sort that only feeds a join.
            batch.sortWithinPartitions("showdate").write.mode("append").parquet(
                staging_dir
            )
            claims = read_whole_files(
                spark,
                lambda session: session.read.schema(batch.schema).parquet(staging_dir),
            )
            self._table.write(self._events_of(claims), batch_id, **EVENT_WRITE_OPTIONS)
        finally:
            files.delete_if_owned(spark, staging_dir)

    def _events_of(self, claims: DataFrame) -> DataFrame:
        joined = claims.join(self._programme, ["claim", "showdate"], "left")
        # Keep reviews even when the date has no recording.
        events = joined.filter(
            (col("claim") == REVIEWED) | col("event").isNotNull()
        ).withColumns(
            {
                "event": coalesce("event", "claim"),
                "distinct_id": col("uid"),
                "time": coalesce("time", review_time("showdate")),
                "insert_id": coalesce(
                    "insert_id", visit_insert_id(col("claim"), "uid", "showdate")
                ),
                "era": era("showdate"),
            }
        )
        return events.select(*StructType.fromDDL(self.SCHEMA).names)


class LateRecordings:
    """Buffers attendance until the recording for its date arrives, then releases it exactly once.

    A stream-stream join would keep all of a show's attendees under one state key. Instead, pending
    claims are stored in a table that is queried only for dates whose first recording is in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        shows: DataFrame,
        bucket_rows: int = BUCKET_ROWS,
    ):
        self._root, self._shows = root, shows
        self._recordings = StreamTable(
            spark,
            f"{root}/recordings",
            "show_date date, duration_ms bigint, batch bigint",
        )
        claims_schema = "distinct_id string, show_date date, state string"
        self._claims = StreamTable(
            spark,
            f"{root}/claims",
            claims_schema,
            partition_by=["state"],
            bucket_by="show_date",
            bucket_rows=bucket_rows,
        )

    def catch_up(self, attendance: DataFrame, metadata: DataFrame) -> None:
        recordings = metadata.selectExpr("date AS show_date", "duration AS duration_ms")
        catch_up(
            union_by_name(
                [deduplicate_stream(_claims(attendance, self._shows)), recordings]
            ),
            self._root,
            self._handle,
        )

    def rows(self) -> DataFrame:
        """Return every claim with its ``state`` and the maximum recording duration for its date."""
        claims = self._claims.rows().join(self._recorded_dates(), "show_date", "left")
        current = claims.filter("state = 'released' OR first_batch IS NULL")
        return current.select("distinct_id", "show_date", "state", "duration_ms")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch)
        recordings = incoming.filter("distinct_id IS NULL").drop("distinct_id")
        self._recordings.write(
            recordings.withColumn("batch", lit(batch_id).cast("bigint")).distinct(),
            batch_id,
        )

        recorded_dates = self._recorded_dates()
        new_dates = recorded_dates.filter(col("first_batch") == batch_id).select(
            "show_date"
        )
        ready_claims = self._claims.rows_matching(new_dates).filter("state = 'waiting'")
        claims = union_by_name(
            [incoming.filter("distinct_id IS NOT NULL"), ready_claims]
        ).select("distinct_id", "show_date")
        state = (
            when(col("first_batch").isNull(), "waiting")
            .otherwise("released")
            .alias("state")
        )
        self._claims.write(
            claims.join(recorded_dates, "show_date", "left").select(
                *claims.columns, state
            ),
            batch_id,
        )

    def _recorded_dates(self) -> DataFrame:
        by_date = self._recordings.rows().groupBy("show_date")
        return by_date.agg(
            F.max("duration_ms").alias("duration_ms"),
            F.min("batch").alias("first_batch"),
        )


def _claims(rows: DataFrame, shows: DataFrame) -> DataFrame:
    """Select the fan ID and show date from rows that have both and reference a known show."""
    valid_rows = rows.filter(is_non_empty("uid") & col("showdate").isNotNull())
    return valid_rows.join(shows, "showid", "left_semi").selectExpr(
        "uid AS distinct_id", "showdate AS show_date"
    )


def _programme(metadata: DataFrame) -> DataFrame:
    """Build the event templates for each ``claim`` type and recorded date, without fan-specific columns."""
    tracks = first_per_key(
        build_track_attributes(metadata),
        ["showdate", "set_name", "position", "track_slug"],
    ).drop("era")
    setlist_window = Window.partitionBy("showdate").orderBy(
        *ascending("position", "performance_id")
    )
    numbered_tracks = tracks.withColumn(
        "song_number", row_number().over(setlist_window).cast("bigint")
    )
    recorded_shows = first_per_key(get_recorded_shows(metadata), ["showdate"])

    def with_event_columns(
        rows: DataFrame, claim_type: str, event_name: str, event_time: Column
    ) -> DataFrame:
        return rows.withColumns(
            {"claim": lit(claim_type), "event": lit(event_name), "time": event_time}
        )

    return union_by_name(
        [
            with_event_columns(
                recorded_shows, ATTENDED, ATTENDED, start_of_day("showdate")
            ),
            with_event_columns(
                numbered_tracks, ATTENDED, HEARD, song_time("showdate", "song_number")
            ),
            with_event_columns(
                recorded_shows, REVIEWED, REVIEWED, review_time("showdate")
            ),
        ]
    )

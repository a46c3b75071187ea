"""Jobs that read individual feeds from raw API responses or archived landing folders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    posexplode,
    when,
)

from stagedoor.functions.times import to_utc_ntz
from stagedoor.functions.values import is_non_empty, zero_if_null
from stagedoor.sources import archive
from stagedoor.sources.csv_files import read_csv, read_csv_by_header
from stagedoor.sources.feeds import (
    ATTENDANCE,
    METADATA,
    PERFORMANCES,
    REVIEWS,
    SHOWS,
    USERS,
    Feed,
)
from stagedoor.sources.json_lines import (
    BAD_LINE_COLUMN,
    read_json_lines,
    scan_json_lines,
)
from stagedoor.sources.landing import (
    LandingFolder,
    ingest,
    build_ingest_report,
    list_landed_files,
)
from stagedoor.sources.responses import (
    feed_records,
    parse_responses,
    explode_records,
    filter_responses,
)
from stagedoor.sources.selection import (
    BACKFILL_CUTOFF,
    filter_after_cutoff,
    get_request_keys,
)
from stagedoor.sources.tables import LAST_CUTOFF, read_raw_table
from stagedoor.storage.commits import CommitFolder
from stagedoor.storage.scratch import write_and_reload, create_scratch_folder

_RECORD_POSITION_COLUMNS = ("response_id", "record_no")


def extract_new_users(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_CUTOFF,
    work_dir: str | None = None,
) -> DataFrame:
    """Parse users from the raw API responses and land the accounts created since the cutoff."""
    records_df = _extract_feed(spark, data_dir, USERS, cutoff, work_dir)
    return USERS.typed(records_df).select(*_RECORD_POSITION_COLUMNS, *USERS.fields)


def extract_attendance(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKFILL_CUTOFF,
    work_dir: str | None = None,
) -> DataFrame:
    """Land the attendees of every show after the cutoff, keeping the feed's seven fields."""
    return _extract_feed(spark, data_dir, ATTENDANCE, cutoff, work_dir).select(
        *_RECORD_POSITION_COLUMNS, *ATTENDANCE.fields
    )


def extract_setlists(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKFILL_CUTOFF,
    work_dir: str | None = None,
) -> DataFrame:
    """Land the setlist of every show date after the cutoff and return the typed setlist entries."""
    setlists_df = PERFORMANCES.typed(
        _extract_feed(spark, data_dir, PERFORMANCES, cutoff, work_dir)
    )
    columns = [
        "uniqueid",
        "showid",
        "showdate",
        "set_code",
        "position",
        "songid",
        "slug",
        "trans_mark",
        "gap",
        "reviews",
    ]
    return setlists_df.withColumnRenamed("set", "set_code").select(
        *_RECORD_POSITION_COLUMNS, *columns
    )


def extract_recording_tracks(
    spark: SparkSession, data_dir: str, cutoff: date = BACKFILL_CUTOFF
) -> DataFrame:
    """Land the recording of every show date after the cutoff and flatten the documents to one row per track."""
    landing = LandingFolder(spark, create_scratch_folder(spark, "extract"))
    keys_df = _get_request_keys_after(spark, data_dir, METADATA, cutoff)
    landing.land(
        METADATA,
        feed_records(
            read_raw_table(spark, data_dir, "api_responses"), METADATA, keys_df
        ),
        ["response_id"],
    )

    recordings_df = read_json_lines(
        spark, [landing.folder(METADATA)], f"{METADATA.schema}, response_id bigint"
    )
    tracks_df = recordings_df.select(
        "response_id", "date", "venue", posexplode("tracks").alias("index", "track")
    )
    return tracks_df.select(
        "response_id",
        (col("index") + 1).cast("bigint").alias("track_no"),
        col("date").alias("show_date"),
        "venue.latitude",
        "venue.longitude",
        *(
            f"track.{name}"
            for name in (
                "position",
                "set_name",
                "slug",
                "title",
                "duration",
                "likes_count",
            )
        ),
        to_utc_ntz("track.updated_at").alias("updated_at"),
        zero_if_null(array_size("track.tags")).cast("bigint").alias("tag_count"),
        concat_ws(",", "track.songs.slug").alias("song_slugs"),
    )


def ingest_landing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived landing folders, register each feed as a temp view, and return the ingest report."""
    folders = archive.restore_files(
        read_raw_table(spark, data_dir, "landing_lines"),
        create_scratch_folder(spark, "landing"),
    )
    return build_ingest_report(spark, ingest(spark, folders))


def scan_ndjson_tolerant(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load landed attendance files into a typed table, quarantine malformed lines, and return both sets of rows."""
    work_dir = work_dir or create_scratch_folder(spark, "scan")
    scanned_df = scan_json_lines(
        spark,
        _restore_landed_files(spark, data_dir, "attendance.json", work_dir),
        ATTENDANCE.schema,
    )
    typed_df = ATTENDANCE.typed(scanned_df).withColumnRenamed(
        BAD_LINE_COLUMN, "bad_line"
    )
    return _write_with_quarantine(
        typed_df, col("bad_line").isNull(), f"{work_dir}/attendance"
    )


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed review CSV files, which contain quoted multiline fields, into a typed table."""
    work_dir = create_scratch_folder(spark, "scan")
    raw_df = read_csv(
        spark,
        _restore_landed_files(spark, data_dir, "reviews.csv", work_dir),
        list(REVIEWS.fields),
    )
    table = CommitFolder(spark, f"{work_dir}/reviews")
    table.replace(REVIEWS.typed(raw_df))
    return table.read_latest().drop(
        "showyear", "permalink", "artistid", "artist_name", "venue", "state"
    )


def scan_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed user CSV files, mapping columns by header because they differ between files."""
    lines_df = _read_archived_lines(spark, data_dir, "users.csv")
    return archive.parse_csv_lines_by_header(lines_df, list(USERS.fields)).drop(
        "file_name"
    )


def merge_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the user CSV files of all landing folders into one row per account. File schemas may differ."""
    paths = _restore_landed_files(
        spark, data_dir, "users.csv", create_scratch_folder(spark, "scan")
    )
    users_df = USERS.typed(read_csv_by_header(spark, paths, list(USERS.fields))).filter(
        is_non_empty("uid")
    )
    return users_df.groupBy("uid").agg(
        count("*").alias("records"),
        count_distinct("username").alias("usernames"),
        F.min("username").alias("username"),
        F.min("date_joined").alias("date_joined"),
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the landed JSON feeds: added fields, removed fields and type changes."""
    return archive.detect_schema_drift(read_raw_table(spark, data_dir, "landing_lines"))


def _get_request_keys_after(
    spark: SparkSession, data_dir: str, feed: Feed, cutoff: date
) -> DataFrame:
    return get_request_keys(
        filter_after_cutoff(read_raw_table(spark, data_dir, SHOWS.name), SHOWS, cutoff),
        feed,
    )


def _extract_feed(
    spark: SparkSession, data_dir: str, feed: Feed, cutoff: date, work_dir: str | None
) -> DataFrame:
    """Land and return one feed's records. Also write the parsed responses, quarantining the failed ones."""
    work_dir = work_dir or create_scratch_folder(spark, "extract")
    keys_df = (
        _get_request_keys_after(spark, data_dir, feed, cutoff)
        if feed.requested_by
        else None
    )
    parsed_df = parse_responses(
        filter_responses(
            read_raw_table(spark, data_dir, "api_responses"), feed, keys_df
        ),
        feed,
    )
    stored_df = _write_with_quarantine(
        parsed_df, col("records").isNotNull(), f"{work_dir}/responses"
    )
    records_df = filter_after_cutoff(explode_records(stored_df), feed, cutoff)
    LandingFolder(spark, f"{work_dir}/landing").land(feed, records_df)
    return records_df


def _write_with_quarantine(df: DataFrame, is_valid: Column, folder: str) -> DataFrame:
    """Write valid rows to the 'table' partition and the rest to the 'quarantine' partition in a single pass."""
    labeled_df = df.withColumn(
        "kept_in", when(is_valid, "table").otherwise("quarantine")
    )
    return write_and_reload(labeled_df, folder, partition_by=["kept_in"]).drop(
        "kept_in"
    )


def _read_archived_lines(
    spark: SparkSession, data_dir: str, file_name: str
) -> DataFrame:
    return read_raw_table(spark, data_dir, "landing_lines").filter(
        col("file_name") == file_name
    )


def _restore_landed_files(
    spark: SparkSession, data_dir: str, file_name: str, work_dir: str
) -> list[str]:
    folders = archive.restore_files(
        _read_archived_lines(spark, data_dir, file_name), f"{work_dir}/landing"
    )
    return list_landed_files(spark, folders).get(file_name, [])

"""Jobs that each write one type of import record and return the written data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stagedoor.delivery import records
from stagedoor.delivery.annotations import replace_annotations
from stagedoor.delivery.destinations import FolderDestination
from stagedoor.delivery.routes import EVENT, ROUTES
from stagedoor.delivery.validation import deliverable, held_back
from stagedoor.models.catalog import PROFILE_MODELS
from stagedoor.models.events import EVENT_FEEDS, event_log, build_event_models
from stagedoor.models.profiles import user_profiles
from stagedoor.operators.combine import union_by_name
from stagedoor.sinks.exports import write_records_bulk, write_records
from stagedoor.storage import files
from stagedoor.sources.tables import read_raw_table, read_typed_feed, read_typed_feeds
from stagedoor.storage.scratch import (
    materialize,
    write_and_reload,
    create_scratch_folder,
)


def event_records(
    spark: SparkSession,
    data_dir: str,
    transform: records.DataFrameTransform = records.reserve_coordinates,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every deliverable event as an import record, then read the output back and summarize each record."""
    models = build_event_models(*read_typed_feeds(spark, data_dir, *EVENT_FEEDS))
    records_dir = output_dir or create_scratch_folder(spark, "event-records")
    transformed_dfs = [transform(deliverable(model, EVENT)) for model in models]
    property_names = {"distinct_id", "time", "$latitude", "$longitude"}
    property_names.update(
        *(records.get_property_columns(df, "event") for df in transformed_dfs)
    )
    # Existing records in the output folder may have arbitrary properties.
    known_names = None if files.list_children(spark, records_dir) else property_names
    write_records_bulk(
        union_by_name(
            records.event_records(df).select("record") for df in transformed_dfs
        ),
        records_dir,
    )

    properties = col("properties")
    return records.read_event_records(spark, records_dir, known_names).select(
        "event",
        properties["distinct_id"].alias("distinct_id"),
        properties["time"].cast("bigint").alias("time_ms"),
        properties["$latitude"].cast("double").alias("geo_latitude"),
        properties["$longitude"].cast("double").alias("geo_longitude"),
        "property_names",
    )


def rejected_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine events that fail validation, writing each full row with its rejection reason."""
    rejected_df = held_back(
        event_log(*read_typed_feeds(spark, data_dir, *EVENT_FEEDS)), EVENT
    )
    quarantined_df = write_and_reload(
        rejected_df, output_dir or create_scratch_folder(spark, "quarantine")
    )
    return quarantined_df.select(
        "event",
        "distinct_id",
        "time",
        "show_id",
        "performance_id",
        "review_id",
        "reason",
    )


def user_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one profile update per fan."""
    profiles = records.deduplicate_profiles(
        user_profiles(read_typed_feed(spark, data_dir, "users"))
    )
    updates = materialize(records.build_profile_records(profiles))
    write_records(updates, output_dir or create_scratch_folder(spark, "user-records"))
    return updates.withColumnRenamed("_source_rows", "source_rows")


def group_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one profile update per performance, show and song, partitioned by the group key that events reference."""
    group_dfs = []
    for model in PROFILE_MODELS:
        if group_key := ROUTES[model.name].group_key:
            feeds = {
                name: read_typed_feed(spark, data_dir, name) for name in model.reads
            }
            profiles = records.deduplicate_profiles(model.build(feeds))
            group_dfs.append(
                records.build_profile_records(profiles, group_key).select(
                    lit(group_key).alias("group_key"),
                    "distinct_id",
                    "name",
                    "email",
                    col("_source_rows").alias("source_rows"),
                    records.populated_property_names(profiles).alias("property_names"),
                    "record",
                )
            )
    updates = materialize(union_by_name(group_dfs))
    write_records(
        updates,
        output_dir or create_scratch_folder(spark, "group-records"),
        partition_by=["group_key"],
    )
    return updates


def annotation_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the annotations twice, so the second load replaces the first, and return the result for each entry."""
    work_dir = output_dir or create_scratch_folder(spark, "annotations")
    destination = FolderDestination(spark, f"{work_dir}/destination")
    annotations_df = read_raw_table(spark, data_dir, "annotations")
    replace_annotations(annotations_df, destination, f"{work_dir}/quarantine")
    return replace_annotations(
        annotations_df, destination, f"{work_dir}/quarantine"
    ).drop("reason")

"""Jobs that export a feed and read the exported files back as a DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    desc_nulls_last,
    from_json,
    json_object_keys,
)

from stagedoor.functions.values import read_date
from stagedoor.models.catalog import OPTIONAL_MODELS, STANDARD_MODELS
from stagedoor.operators.ordering import ascending, sort_with_row_number
from stagedoor.sinks.capped_files import TARGET_FILE_MIB
from stagedoor.sinks.exports import export_sized, replace_export, write_json_lines
from stagedoor.sources.csv_files import read_csv_by_header
from stagedoor.sources.feeds import REVIEWS
from stagedoor.sources.json_lines import read_json_lines
from stagedoor.sources.tables import LAST_CUTOFF, read_raw_table, read_typed_feed
from stagedoor.storage.commits import CommitFolder
from stagedoor.storage.scratch import create_scratch_folder


def export_sized_files(
    spark: SparkSession, data_dir: str, target_mib: float = TARGET_FILE_MIB
) -> DataFrame:
    """Export attendance to numbered Parquet files by descending show date, then replace that export."""
    tiebreakers = ["showid", "uid", "username", "venueid", "venue", "tour_name"]
    sort_order = [desc_nulls_last("showdate"), *ascending(*tiebreakers)]
    numbered_df = sort_with_row_number(
        read_typed_feed(spark, data_dir, "attendance"), "row_no", sort_order
    )
    export_df = numbered_df.select("row_no", "showdate", *tiebreakers)

    root = create_scratch_folder(spark, "export")
    replace_export(export_df, root, "parquet", target_mib)
    paths = replace_export(export_df, root, "parquet", target_mib).paths
    return (
        spark.read.schema(export_df.schema)
        .parquet(*paths)
        .select("*", "_metadata.file_name")
    )


def export_ndjson_append(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_CUTOFF
) -> DataFrame:
    """Export reviews of shows up to the cutoff as JSON Lines, then append reviews of later shows."""
    reviews_df = read_raw_table(spark, data_dir, REVIEWS.name)
    is_new = (read_date("showdate") > cutoff).eqNullSafe(True)
    export = CommitFolder(spark, create_scratch_folder(spark, "export"))
    with export.replacing() as folder:
        write_json_lines(reviews_df.filter(~is_new), folder)
    write_json_lines(reviews_df.filter(is_new), export.latest())

    parsed_df = spark.read.text(export.latest()).select(
        from_json("value", REVIEWS.schema).alias("review"),
        array_size(json_object_keys("value")).cast("bigint").alias("field_count"),
    )
    output_columns = [
        "reviewid",
        "uid",
        "username",
        "review_text",
        "posted_at",
        "score",
        "showid",
        "showdate",
        "state",
    ]
    return parsed_df.select(
        *(f"review.{name}" for name in output_columns), "field_count"
    )


def export_model_json(
    spark: SparkSession, data_dir: str, model: str = "review_events"
) -> DataFrame:
    """Export a model as JSON for tools that cannot read Parquet. All typed values round-trip losslessly."""
    selected_model = {
        candidate.name: candidate for candidate in STANDARD_MODELS + OPTIONAL_MODELS
    }[model]
    model_df = selected_model.build(
        {name: read_typed_feed(spark, data_dir, name) for name in selected_model.reads}
    )
    paths = export_sized(
        model_df, f"{create_scratch_folder(spark, 'export')}/{model}", "json"
    )
    return read_json_lines(spark, paths, model_df.schema)


def export_feed_csv(
    spark: SparkSession, data_dir: str, feed: str = REVIEWS.name
) -> DataFrame:
    """Export a flat feed as large CSV files and read each back with multiple tasks. Empty strings become null."""
    feed_df = read_raw_table(spark, data_dir, feed)
    return read_csv_by_header(
        spark,
        export_sized(
            feed_df, f"{create_scratch_folder(spark, 'export')}/{feed}", "csv"
        ),
    )

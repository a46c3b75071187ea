"""Serialization of models to the destination's JSON import format.

Serialization adds a ``record`` column. The JSON omits null properties and metadata columns
(names starting with '_'), which remain in the DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    map_keys,
    sort_array,
    struct,
    when,
)

from stagedoor.functions import quoted
from stagedoor.functions.json_text import to_json_without_nulls
from stagedoor.functions.times import epoch_millis
from stagedoor.functions.values import is_non_empty
from stagedoor.operators.survivors import first_per_key

# A transform applied to a model's rows just before serialization.
DataFrameTransform = Callable[[DataFrame], DataFrame]

# Reserved property names that the destination uses to geolocate an event.
RESERVED_COORDINATES = {"latitude": "$latitude", "longitude": "$longitude"}


def reserve_coordinates(rows: DataFrame) -> DataFrame:
    """Move coordinates to their reserved names (the default transform). Zeros mean 'unknown' and are not moved."""
    coordinate_columns = {}
    for name, reserved_name in RESERVED_COORDINATES.items():
        if name in rows.columns:
            value = col(name)
            coordinate_columns |= {
                reserved_name: when(value != 0, value),
                name: when(value == 0, value),
            }
    return rows.withColumns(coordinate_columns)


def event_records(events: DataFrame) -> DataFrame:
    """Serialize events as ``{"event": ..., "properties": {...}}``, with the time in epoch milliseconds."""
    property_names = get_property_columns(events, "event")
    properties = struct(
        *(
            epoch_millis(name).alias(name) if name == "time" else name
            for name in property_names
        )
    )
    return events.withColumn(
        "record", to_json_without_nulls("event", properties.alias("properties"))
    )


def read_event_records(
    spark: SparkSession, records_dir: str, known_names: Collection[str] | None = None
) -> DataFrame:
    """Read each record's ``event``, string-valued ``properties`` and sorted ``property_names``.

    Passing every possible property name as ``known_names`` avoids decoding and sorting the keys of each record.
    """
    properties = col("properties")
    # Spark cannot read fields whose names differ only by case.
    if known_names and len(set(map(str.lower, known_names))) == len(known_names):
        fields = ", ".join(f"{quoted(name)} string" for name in sorted(known_names))
        properties_type = f"struct<{fields}>"
        name_exprs = [
            when(properties[name].isNotNull(), name) for name in sorted(known_names)
        ]
    else:
        properties_type = "map<string, string>"
        name_exprs = [sort_array(map_keys(properties))]
    records_df = spark.read.schema(f"event string, properties {properties_type}").json(
        records_dir
    )
    return records_df.withColumn("property_names", concat_ws(",", *name_exprs))


def build_profile_records(
    profiles: DataFrame, group_key: str | None = None
) -> DataFrame:
    """Serialize profiles as ``{"distinct_id": ..., "properties": {...}}``, adding ``group_key`` for groups."""
    properties = struct(*get_property_columns(profiles, "distinct_id")).alias(
        "properties"
    )
    group_key_col = lit(group_key).cast("string").alias("group_key")
    return profiles.withColumn(
        "record", to_json_without_nulls(group_key_col, "distinct_id", properties)
    )


def build_annotation_records(annotations: DataFrame) -> DataFrame:
    """Serialize validated annotations as ``{"date": ..., "message": ..., "context": ...}``."""
    date_col = col("annotation_date").alias("date")
    return annotations.withColumn(
        "record", to_json_without_nulls(date_col, "message", "context")
    )


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Keep the first row per non-empty ID, ordered by the other columns; ``_source_rows`` counts input rows per ID."""
    return first_per_key(
        profiles.filter(is_non_empty("distinct_id")),
        ["distinct_id"],
        count="_source_rows",
    )


def get_property_columns(rows: DataFrame, key: str) -> list[str]:
    return [name for name in rows.columns if name != key and not name.startswith("_")]


def populated_property_names(profiles: DataFrame) -> Column:
    """Return each profile's non-null property names as a sorted, comma-separated string."""
    property_names = sorted(get_property_columns(profiles, "distinct_id"))
    return concat_ws(
        ",", *(when(col(name).isNotNull(), name) for name in property_names)
    )

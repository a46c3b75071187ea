"""Readers for JSON Lines (NDJSON) files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from stagedoor.functions.json_text import JSON_OPTIONS, parse_json_object
from stagedoor.functions.values import is_blank
from stagedoor.operators.combine import make_names_unique

BAD_LINE_COLUMN = "_bad_line"


def read_json_lines(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read files known to be well formed, such as this library's output. Malformed records raise an error."""
    options = JSON_OPTIONS | {"mode": "FAILFAST", "allowNonNumericNumbers": "true"}
    return spark.read.schema(schema).options(**options).json(list(paths))


def scan_json_lines(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None = None
) -> DataFrame:
    """Parse each non-blank line into the schema's fields plus ``BAD_LINE_COLUMN``.

    If a line is not a single complete JSON object, its raw text goes in ``BAD_LINE_COLUMN`` and all
    other fields are null. If no schema is given, it is inferred from all records. Column names are
    case-insensitive, so names that differ only in case are suffixed with '_1', '_2' and so on.
    """
    lines_df = spark.read.text(list(paths), lineSep="\n").filter(~is_blank("value"))
    if schema is None:
        case_sensitive_session = spark.newSession()
        case_sensitive_session.conf.set("spark.sql.caseSensitive", "true")
        schema = case_sensitive_session.read.json(
            list(paths), lineSep="\n", mode="DROPMALFORMED"
        ).schema
        record = parse_json_object(col("value"), schema).cast(
            _make_field_names_unique(schema)
        )
    else:
        record = parse_json_object(col("value"), schema)
    # The explode stops predicate pushdown from duplicating the parse expression in downstream filters.
    parsed_df = lines_df.withColumn("parsed", explode(array(record)))
    return parsed_df.select(
        "parsed.*", when(col("parsed").isNull(), col("value")).alias(BAD_LINE_COLUMN)
    )


def filter_valid_rows(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.filter(col(BAD_LINE_COLUMN).isNull()).drop(BAD_LINE_COLUMN)


def _make_field_names_unique(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_make_field_names_unique(data_type.elementType))
    if isinstance(data_type, StructType):
        field_types = (
            _make_field_names_unique(field.dataType) for field in data_type.fields
        )
        return StructType(
            list(map(StructField, make_names_unique(data_type.names), field_types))
        )
    return data_type

"""Column expressions for validating, parsing, inspecting and serializing JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    expr,
    from_json,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from stagedoor.functions import ColumnOrName, evaluate_once

# Accept only standard JSON. Timestamps without an offset are UTC, and partial dates are rejected.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
    "dateFormat": "yyyy-M-d",
    "enableDateTimeParsingFallback": "false",
}

# Write options that preserve every value, including null fields and microsecond precision.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_END_SENTINEL = "stagedoor_end_of_text"
_FRAME = "stagedoor_frame"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLOAT_VALUE_PATTERN = r":\s*+-?\d++[.eE]"
# Integers and short decimals without a trailing zero round-trip through the parser unchanged.
_LOSSY_NUMBER_PATTERN = r"(?!-?(?:\d++|[1-9]\d{0,6}\.\d{0,7}[1-9])[\s,}])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+:\s*+)({_LOSSY_NUMBER_PATTERN})'

# Maps Spark variant type names to JSON type names; unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether the entire string is a single valid JSON object. Never returns null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the string
    is parsed as the first of two array elements and must be followed by only the end sentinel.
    """
    return _is_single_object(
        from_json(
            _append_end_sentinel(text),
            f"array<struct<{_END_SENTINEL}:boolean>>",
            JSON_OPTIONS,
        )
    )


def parse_json_object(text: Column, schema: StructType | str) -> Column:
    """Parse a single valid JSON object into a struct, or return null. Input matching the schema is parsed only once.

    One type mismatch can make Spark's fast parser misread the rest of the input. Such objects fall
    back to the slower variant parser, which casts only the mismatched value or sets it to null.
    With an all-string schema, mismatches cannot occur and numbers are preserved exactly as written.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if schema.fields and all(field.dataType == StringType() for field in schema.fields):
        lossless_json = _quote_lossy_numbers(text)
        return evaluate_once(
            lossless_json,
            lambda value: _read(value, schema, from_json(value, schema, JSON_OPTIONS)),
        )
    variant_fallback = try_variant_get(
        try_parse_json(text), "$", f"struct<{schema.toDDL()}>"
    )
    return _read(
        text, schema, coalesce(variant_fallback, from_json(text, schema, JSON_OPTIONS))
    )


def parse_json_list(text: Column, array_field: str, element_ddl: str) -> Column:
    """Like ``parse_json_object``, for an object whose ``array_field`` is an array of records.

    ``element_ddl`` declares the records' string fields. Non-object elements become null and keep their
    position: an array containing them is split into one string per element, and each is parsed separately.
    """
    schema = StructType.fromDDL(f"{array_field} array<struct<{element_ddl}>>")

    def extract_elements(json_col: Column) -> Column:
        array_json = from_json(json_col, f"{array_field} string", JSON_OPTIONS)[
            array_field
        ]
        return from_json(array_json, "array<string>", JSON_OPTIONS)

    def parse_element(element: Column, masked_element: Column) -> Column:
        return when(
            masked_element.startswith("{"),
            from_json(element, element_ddl, JSON_OPTIONS),
        )

    def parse(lossless_json: Column) -> Column:
        # Mask string contents to distinguish real objects from strings that look like objects.
        masked_json = regexp_replace(
            lossless_json, f'"({array_field})"|{_STRING_PATTERN}', '"$1"'
        )
        parsed_elements = zip_with(
            extract_elements(lossless_json),
            extract_elements(masked_json),
            parse_element,
        )
        return _read(lossless_json, schema, struct(parsed_elements.alias(array_field)))

    return evaluate_once(_quote_lossy_numbers(text), parse)


def json_type(value: ColumnOrName) -> Column:
    """Return a variant value's JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    spark_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return coalesce(try_element_at(type_map, spark_type), lit("number"))


def to_json_without_nulls(*fields: ColumnOrName) -> Column:
    """Serialize the fields as a JSON object, omitting null fields at every depth and keeping empty strings."""
    return to_json(struct(*fields), {"ignoreNullFields": "true", "timeZone": "UTC"})


def _read(text: Column, schema: StructType, fallback: Column) -> Column:
    schema_with_sentinel = StructType(
        [*schema.fields, StructField(_END_SENTINEL, BooleanType())]
    )
    wrapper_schema = (
        StructType()
        .add(_FRAME, ArrayType(schema_with_sentinel))
        .add("trouble", StringType())
    )
    wrapped_json = concat(lit(f'{{"{_FRAME}":'), _append_end_sentinel(text), lit("}"))

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["trouble"].isNull() & _is_single_object(parsed[_FRAME])
        fields = (
            parsed[_FRAME][0].dropFields(_END_SENTINEL) if schema.fields else struct()
        )
        return when(is_valid, fields).when(is_json_object(text), fallback)

    return evaluate_once(
        from_json(
            wrapped_json,
            wrapper_schema,
            JSON_OPTIONS | {"columnNameOfCorruptRecord": "trouble"},
        ),
        unwrap,
    )


def _quote_lossy_numbers(text: Column) -> Column:
    """Quote numeric values whose representation would change in a round trip through a double."""
    return when(
        text.rlike(_FLOAT_VALUE_PATTERN),
        regexp_replace(text, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(text)


def _append_end_sentinel(text: ColumnOrName) -> Column:
    return concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))


def _is_single_object(elements: Column) -> Column:
    sentinel_flags = transform(
        elements,
        lambda element: when(element.isNotNull(), element[_END_SENTINEL].isNotNull()),
    )
    return sentinel_flags.eqNullSafe(expr("array(false, true)"))

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, to_timestamp

from stagedoor.functions import labels, times, values
from stagedoor.functions.geo import haversine_km
from stagedoor.functions.json_text import is_json_object, parse_json_object
from stagedoor.operators.combine import create_small_dataframe
from tests.rough_tables import INVALID_DATES, INVALID_NUMBERS, INVALID_TIMESTAMPS


def evaluate(spark, function, inputs, data_type="string") -> list:
    df = create_small_dataframe(spark, zip(inputs), f"value {data_type}")
    return df.select(function("value")).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            values.read_date,
            {"2012-7-4": date(2012, 7, 4), "2024-02-29": date(2024, 2, 29)},
            INVALID_DATES,
        ),
        (
            values.read_time,
            {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)},
            INVALID_TIMESTAMPS,
        ),
        (
            values.read_number,
            {"007": 7, "-9223372036854775808": -(2**63)},
            INVALID_NUMBERS,
        ),
    ],
)
def test_parsers_accept_only_their_expected_format(spark, reader, readable, unreadable):
    assert evaluate(spark, reader, [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


def test_era_end_date_is_exclusive(spark):
    days = [
        date(2000, 10, 6),
        date(2000, 10, 7),
        date(2004, 8, 15),
        date(2020, 2, 23),
        date(2020, 2, 24),
        None,
    ]
    assert evaluate(spark, labels.era, days, "date") == [
        "1.0",
        "2.0",
        "3.0",
        "unknown",
        "4.0",
        "unknown",
    ]


def test_unknown_transition_marks_default_to_set_closer(spark):
    actual = evaluate(spark, labels.transition, [", ", " > ", " -> ", "\t>", "", None])
    assert actual == ["pause (,)", "segue (>)", "jam (->)", *["closer (.)"] * 3]


def test_minutes_rounds_half_up_on_the_scaled_double(spark):
    assert evaluate(
        spark, labels.minutes, [8_700, 90_000, 300, -300, None], "bigint"
    ) == [0.14, 1.5, 0.01, -0.01, None]


def test_stable_ids_do_not_collide_on_ambiguous_concatenations(spark):
    rows = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ("-", "ab"),
        ("1:a", "b"),
        (None, None),
    ]
    ids = create_small_dataframe(spark, rows, "first string, second string").select(
        labels.stable_id("first", "second")
    )
    assert ids.dropna().distinct().count() == len(rows)


def test_timestamps_are_unaffected_by_dst_gap(spark):
    dst_gap_time = datetime(2021, 3, 14, 2, 30)
    assert evaluate(
        spark,
        lambda day: times.timestamp_at_offset(day, 9_000),
        [dst_gap_time.date()],
        "date",
    ) == [dst_gap_time]
    assert evaluate(spark, times.epoch_millis, [dst_gap_time], "timestamp_ntz") == [
        1_615_689_000_000
    ]
    with_offset = "2021-03-13T21:30:00-05:00"
    assert evaluate(
        spark, lambda text: times.to_utc_ntz(to_timestamp(text)), [with_offset]
    ) == [dst_gap_time]


def test_haversine_handles_identical_and_antipodal_points(spark):
    def distance_from_origin(column):
        return haversine_km(
            expr("struct(10.0D AS latitude, 20.0D AS longitude)"), col(column)
        )

    points = [
        {"latitude": 10.0, "longitude": 20.0},
        {"latitude": -10.0, "longitude": -160.0},
    ]
    distances = evaluate(
        spark, distance_from_origin, points, "struct<latitude double, longitude double>"
    )
    assert distances == [0.0, pytest.approx(20015.087)]


def _parses_as_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


# Fragments are concatenated at random to generate synthetic JSON, most of it malformed.
_JSON_FRAGMENTS = [
    *'{}[],: \nx1"\\',
    '"a"',
    '"a":',
    "'a'",
    "01",
    "NaN",
    "null",
    "{}",
    '{"a":1}',
    '"\t"',
]


@pytest.mark.parametrize(
    "schema", ["a string", "a bigint", "a array<struct<a string>>", "struct<>"]
)
@settings(max_examples=2, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_json_object_detection_matches_strict_parser(spark, schema, rng):
    samples = [
        "".join(rng.choices(_JSON_FRAGMENTS, k=rng.randrange(5))) for _ in range(2_000)
    ]
    texts = [
        *samples,
        *(f'{{"a":{text}}}' for text in samples),
        *("{}" + text for text in samples),
    ]
    expected = [*map(_parses_as_object, texts), False]
    assert evaluate(spark, is_json_object, [*texts, None]) == expected
    assert (
        evaluate(
            spark,
            lambda text: parse_json_object(col(text), schema).isNotNull(),
            [*texts, None],
        )
        == expected
    )

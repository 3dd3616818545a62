"""Tests for the column expressions, mostly against their plain Python equivalents."""

import math
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dewline.functions import geo, numbers, rule, times, topics
from tests.garden import NOW, at, make_df

fast_settings = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def large_lists(elements):
    return st.lists(elements, min_size=100, max_size=200)


def apply_column_function(spark, function, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


@fast_settings
@given(large_lists(st.floats() | st.integers(-(10**6), 10**6).map(lambda n: n / 1000)))
@example(
    [
        2.675,
        0.125,
        0.375,
        1234.5,
        29.996,
        0.005,
        0.995,
        -0.001,
        -0.0,
        1e22,
        2.0**62,
        1.7e308,
    ]
)
def test_format_value_matches_python_two_decimal_format(spark, values):
    assert apply_column_function(spark, numbers.format_value, "double", values) == [
        f"{v:.2f}" for v in values
    ]


@fast_settings
@given(large_lists(st.floats(1e-4, 1e16, exclude_max=True)))
@example([25.0, 0.5, 15934280.0, 0.0001, 0.00025, 0.0, -0.0, -1e7, 9999999999999998.0])
def test_shortest_text_matches_python_repr(spark, values):
    assert apply_column_function(
        spark, numbers.shortest_text, "double", values
    ) == list(map(repr, values))


@fast_settings
@given(large_lists(st.datetimes()))
@example(
    [datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 1), datetime.min]
)
def test_timestamps_round_trip_and_floor_in_any_session_time_zone(spark, timestamps):
    def format_parse_and_floor(ts):
        text = times.format_iso_timestamp(ts)
        return F.struct(
            text, times.parse_timestamp(text), times.floor_time(ts, times.HOUR)
        )

    expected = [
        (dt.isoformat(), dt, dt.replace(minute=0, second=0, microsecond=0))
        for dt in timestamps
    ]
    assert (
        apply_column_function(
            spark, format_parse_and_floor, "timestamp_ntz", timestamps
        )
        == expected
    )


def test_parses_only_complete_and_valid_timestamps(spark):
    invalid = [
        "",
        "2025-02-30T00:00:00",
        "2025-06-01T10:00",
        "2025-06-01T10:00:00Z",
        "1/6/2025",
    ]
    parsed = apply_column_function(
        spark, times.parse_timestamp, "string", [*invalid, "2024-01-01 11:00:00.0"]
    )
    assert parsed == [None] * len(invalid) + [NOW]


def test_staleness_uses_strict_comparison_on_whole_seconds(spark):
    def is_stale(ts):
        return times.is_stale(ts, times.timestamp_literal(at("11:00:00.9")))

    last_seen = [at("10:29:59.999999"), at("10:30"), at("12:00"), None]
    assert apply_column_function(spark, is_stale, "timestamp_ntz", last_seen) == [
        True,
        False,
        False,
        None,
    ]


def test_missing_timestamp_defaults_to_current_utc_time(spark):
    preserved, defaulted = apply_column_function(
        spark, times.stamp_arrival, "timestamp_ntz", [NOW, None]
    )
    assert preserved == NOW
    assert abs(defaulted.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


TOPICS = ["a/b", "a/b/", "a/b/c", "a/b/c/d", "a/bc", "A/b/c", "a/x/c", "$SYS/b/c", None]


@pytest.mark.parametrize(
    ("subscription", "admitted"),
    [
        ("a/b/#", ["a/b", "a/b/", "a/b/c", "a/b/c/d"]),
        ("a/b", ["a/b"]),
        ("a/+/c", ["a/b/c", "a/x/c"]),
        ("+/b/c/#", ["a/b/c", "a/b/c/d", "A/b/c"]),
        ("#", TOPICS[:-2]),
    ],
)
def test_subscription_follows_mqtt_topic_matching_rules(spark, subscription, admitted):
    matches = apply_column_function(
        spark, lambda t: topics.matches_subscription(t, subscription), "string", TOPICS
    )
    assert [
        topic for topic, match in zip(TOPICS, matches, strict=True) if match
    ] == admitted


@pytest.mark.parametrize("subscription", ["", "a/#/b", "a#", "a/b+"])
def test_malformed_subscription_is_rejected(spark, subscription):
    with pytest.raises(ValueError, match="topic filter"):
        topics.matches_subscription(F.col("topic"), subscription)


def test_watering_command_is_on_strictly_below_threshold(spark):
    commands = apply_column_function(
        spark, rule.watering_command, "double", [29.996, 30.0, -999.0, math.inf, None]
    )
    assert commands == ["ON", "OFF", "ON", "OFF", None]


def test_haversine_distance_handles_antimeridian(spark):
    def distance_from_origin(longitude):
        origin = F.struct(F.lit(0.0).alias("latitude"), F.lit(179.5).alias("longitude"))
        return geo.haversine_distance_m(
            origin, origin.withField("longitude", longitude)
        )

    meters_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    distances = apply_column_function(
        spark, distance_from_origin, "double", [179.5, -179.5, -0.5]
    )
    assert distances == pytest.approx([0, meters_per_degree, 180 * meters_per_degree])

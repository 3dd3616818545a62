"""Tests that incremental jobs do work proportional to the new data and match a full run."""

from datetime import date

import pytest

from dewline.jobs import cleanup
from dewline.operators import activity
from dewline.plans.inputs import INGEST_CONFIG, create_seeded_store
from dewline.plans.retirement_sql import SENSORS_AFTER_LAST_CLEANUP
from dewline.sources.tables import (
    CLEANUP_RUNS,
    MEASUREMENTS,
    MESSAGES,
    SENSORS,
)
from dewline.streaming.feed import collect_with_cleanups
from dewline.streaming.replay import Replay
from tests.compare import assert_matches_sql, assert_rows
from tests.garden import at, make_df


def test_every_cleanup_commits_while_collector_is_running(spark, sample_dir):
    store = create_seeded_store(spark, sample_dir)
    cleanup_times = activity.cleanup_times(CLEANUP_RUNS.load(spark, sample_dir))
    feed = Replay(MESSAGES, MESSAGES.load(spark, sample_dir), "seq")
    collect_with_cleanups(feed, store, cleanup_times, INGEST_CONFIG)

    runs = store.read(cleanup.CLEANUP_LOG).orderBy("version").collect()
    assert [run.as_of for run in runs] == cleanup_times and len(cleanup_times) == 7
    sensors = store.read(SENSORS)
    retained_sensors = activity.with_activity(sensors, store.read(MEASUREMENTS)).drop(
        "type", "first_seq"
    )
    assert_matches_sql(retained_sensors, SENSORS_AFTER_LAST_CLEANUP, sample_dir)
    # An existing sensor can only be re-registered if its deletion took effect during the day.
    initial_sensors = SENSORS.load(spark, sample_dir).selectExpr(
        "id", "first_seq AS old_seq"
    )
    assert (
        not sensors.join(initial_sensors, "id").filter("first_seq > old_seq").isEmpty()
    )


def test_day_without_readings_has_zero_availability(spark):
    measurements = make_df(
        spark, MEASUREMENTS, [(1, "a", at("10:00"), 0.0), (2, "a", at("10:00", 3), 0.0)]
    )
    expected = [("a", date(2024, 1, day), 1800.0 * (day % 2)) for day in (1, 2, 3, 4)]
    assert_rows(activity.sensor_availability(measurements, at("00:00", 5)), expected)

"""Queries on inactive sensors and the cleanup that removes them from the registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions import times
from dewline.jobs import cleanup
from dewline.operators import activity, selection, statistics
from dewline.operators.selection import FilterValues
from dewline.plans.inputs import (
    INGEST_CONFIG,
    LOG_END,
    feed,
    load_sensors_and_measurements,
    create_seeded_store,
)
from dewline.sources.tables import CLEANUP_RUNS, MEASUREMENTS, MESSAGES, SENSORS
from dewline.streaming.feed import collect_with_cleanups
from dewline.streaming.replay import Replay


def measured_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sensor IDs that have measurements, whether registered or not."""
    return statistics.measured_sensor_ids(MEASUREMENTS.load(spark, data_dir))


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measurement timestamp for each sensor in the log."""
    return activity.last_seen(MEASUREMENTS.load(spark, data_dir))


def is_stale(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Flag whether each sensor's latest measurement is older than the inactivity period."""
    stale = times.is_stale(F.col("last_seen"), times.timestamp_literal(as_of))
    return last_seen(spark, data_dir).select("sensor_id", stale.alias("is_stale"))


def sensors_without_data(
    spark: SparkSession,
    data_dir: str,
    types: FilterValues = None,
    ids: FilterValues = None,
) -> DataFrame:
    """Return the selected sensors that have no measurements."""
    sensors, measurements = load_sensors_and_measurements(spark, data_dir)
    return statistics.sensors_without_data(
        selection.selected_sensors(sensors, types, ids), measurements
    )


def inactive_sensors(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Return the registered sensors that are inactive, with their last-seen timestamps."""
    return activity.inactive_sensors(
        *load_sensors_and_measurements(spark, data_dir), as_of
    )


def prune_unmeasured_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry, excluding sensors that have no measurements."""
    return activity.prune_unmeasured_sensors(
        *load_sensors_and_measurements(spark, data_dir)
    )


def prune_inactive_sensors(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Return the registry, excluding inactive sensors."""
    return activity.prune_inactive_sensors(
        *load_sensors_and_measurements(spark, data_dir), as_of
    )


def cleanup_registry(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Delete unmeasured and inactive sensors in one commit and return the stored registry."""
    store = create_seeded_store(spark, data_dir)
    cleanup.cleanup_registry(store, as_of)
    return store.read(SENSORS)


def replay_with_cleanups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after replaying a day of sensor deletions and re-registrations."""
    store = create_seeded_store(spark, data_dir)
    cleanup_times = activity.cleanup_times(CLEANUP_RUNS.load(spark, data_dir))
    cleanup.replay_with_cleanups(
        store, feed(spark, data_dir), cleanup_times, INGEST_CONFIG
    )
    return store.read(cleanup.REPLAY_REPORT)


def cleanup_during_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the day's cleanups concurrently with the collector and return their deletion counts.

    The snapshot each cleanup reads, and therefore its count, depends on which job commits first.
    """
    store = create_seeded_store(spark, data_dir)
    cleanup_times = activity.cleanup_times(CLEANUP_RUNS.load(spark, data_dir))
    replay = Replay(MESSAGES, MESSAGES.load(spark, data_dir), "seq")
    collect_with_cleanups(replay, store, cleanup_times, INGEST_CONFIG)
    return store.read(cleanup.CLEANUP_LOG)


def orphan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the measurements orphaned by registry cleanup, which no view displays."""
    return activity.orphan_measurements(*load_sensors_and_measurements(spark, data_dir))


def cleanup_period_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Count sensors each inactivity period would delete and those that resumed after such a gap."""
    return activity.cleanup_period_sweep(
        *load_sensors_and_measurements(spark, data_dir), as_of
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a sensor's consecutive readings that exceed the inactivity period."""
    return activity.sensor_outages(MEASUREMENTS.load(spark, data_dir))


def sensor_availability(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Compute daily uptime per sensor to identify poor connections and weak batteries."""
    return activity.sensor_availability(MEASUREMENTS.load(spark, data_dir), as_of)

"""Queries that populate and maintain a store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions import times
from dewline.jobs import collector, cycle, loading, upkeep
from dewline.jobs.dashboard import DashboardView
from dewline.operators import activity, ingest, registry
from dewline.plans.inputs import (
    FEED_END,
    INGEST_CONFIG,
    create_empty_store,
    feed,
    load_readings,
    load_sensors_and_measurements,
    create_seeded_store,
    write_and_read_back,
)
from dewline.runtime import cached
from dewline.sources.store import Store
from dewline.sources.tables import MEASUREMENT_DUMPS, MEASUREMENTS, SENSORS
from dewline.streaming.replay import split_into_ranges


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for both tables in a new store, and again after loading and reopening it."""
    store = create_empty_store(spark)
    loading.create_tables(store)
    initial_counts = loading.get_table_counts(store.snapshot())
    loading.load_tables(store, *load_sensors_and_measurements(spark, data_dir))

    reopened_store = Store(spark, store.root)
    loading.create_tables(reopened_store)
    reopened_counts = loading.get_table_counts(reopened_store.snapshot())
    return initial_counts.selectExpr("'created' AS stage", "*").unionByName(
        reopened_counts.selectExpr("'reopened' AS stage", "*")
    )


def scan_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full sensor registry from a seeded store."""
    return create_seeded_store(spark, data_dir).read(SENSORS)


def scan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full measurement log from a seeded store."""
    return create_seeded_store(spark, data_dir).read(MEASUREMENTS)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the import, returning each raw timestamp and its parsed value (null if invalid)."""
    raw_timestamps = (
        MEASUREMENT_DUMPS.load(spark, data_dir).select("id", "timestamp").distinct()
    )
    return raw_timestamps.withColumn("ts", times.parse_timestamp(F.col("timestamp")))


def import_measurement_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import dumps from a legacy store and return the typed measurement log."""
    store = create_empty_store(spark)
    loading.import_dumps(store, MEASUREMENT_DUMPS.load(spark, data_dir))
    return store.read(MEASUREMENTS)


def upsert_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sensors from the feed and return the registry with each sensor's outcome."""
    store = create_seeded_store(spark, data_dir)
    merged = registry.upsert_sensors(
        store.read(SENSORS), load_readings(spark, data_dir)
    )
    report = write_and_read_back(merged, "registry-changes")
    store.transact(lambda txn: txn.replace(SENSORS, report))
    return report


def append_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one measurement per accepted message and return the updated log."""
    store = create_seeded_store(spark, data_dir)
    with cached(
        ingest.to_measurements(load_readings(spark, data_dir))
    ) as new_measurements:
        store.transact(lambda txn: loading.append_measurements(txn, new_measurements))
    return store.read(MEASUREMENTS)


def collect_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return the registry with an activity summary for each sensor."""
    store = create_seeded_store(spark, data_dir)
    collector.collect_messages(store, feed(spark, data_dir), INGEST_CONFIG)
    snapshot = store.snapshot()
    return activity.with_activity(snapshot.read(SENSORS), snapshot.read(MEASUREMENTS))


def run_full_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = FEED_END,
    view: DashboardView = DashboardView(),
) -> DataFrame:
    """Run collector, cleanup and dashboard; report sensors, statistics and commands per type."""
    store = create_seeded_store(spark, data_dir)
    initial_snapshot = store.snapshot()
    cycle.run_full_cycle(store, feed(spark, data_dir), as_of, view=view)
    return cycle.build_cycle_report(initial_snapshot, store.snapshot())


def compact_measurement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the measurement log into daily partitions and return the totals per day."""
    store = create_seeded_store(spark, data_dir)
    upkeep.compact_measurement_log(store)
    return upkeep.compute_daily_totals(store.read(MEASUREMENTS))


def merge_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build and return the hourly rollup for each sensor."""
    store = create_empty_store(spark)
    for batch in split_into_ranges(MEASUREMENTS.load(spark, data_dir), "id"):
        upkeep.merge_hourly_rollup(store, batch)
    return upkeep.read_hourly_rollup(store)

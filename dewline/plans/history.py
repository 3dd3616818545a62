"""Queries that analyze or aggregate the full measurement log."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import estimates, quality, series, statistics
from dewline.plans.inputs import load_sensors_and_measurements, write_and_read_back
from dewline.sources.tables import MEASUREMENTS


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a sensor repeatedly reported the same value."""
    return quality.stuck_sensors(MEASUREMENTS.load(spark, data_dir))


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that deviate sharply from their sensor's recent values."""
    return quality.reading_spikes(MEASUREMENTS.load(spark, data_dir))


def type_stats_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily statistics per type, including a median robust to error codes."""
    return statistics.type_stats_by_period(
        *load_sensors_and_measurements(spark, data_dir)
    )


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each active sensor's values at 15-minute intervals."""
    return series.resample_series(MEASUREMENTS.load(spark, data_dir))


def downsample_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor's history for plotting, preserving its extremes."""
    return series.downsample_charts(*load_sensors_and_measurements(spark, data_dir))


def approx_type_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per type, for choosing thresholds and chart ranges."""
    return estimates.type_quantiles(*load_sensors_and_measurements(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensor counts per hour and per day from stored hourly sketches."""
    sketches = estimates.hourly_sensor_sketches(MEASUREMENTS.load(spark, data_dir))
    return estimates.active_sensor_counts(
        write_and_read_back(sketches, "hourly-sketches")
    )


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sensors whose measurement volume dominates the statistics."""
    return estimates.chatty_sensors(MEASUREMENTS.load(spark, data_dir))


def sample_raw_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return an unbiased, reproducible sample of raw readings, stratified by type."""
    return estimates.sample_raw_rows(
        *load_sensors_and_measurements(spark, data_dir), seed=seed
    )

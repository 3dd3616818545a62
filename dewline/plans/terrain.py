"""Spatial queries that relate sensors by position."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import spatial
from dewline.plans.inputs import LOG_END, load_sensors_and_measurements


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensors and dry sprinklers per tile and zoom level, for fleets too large to plot."""
    return spatial.map_tiles(*load_sensors_and_measurements(spark, data_dir))


def nearest_thermometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest temperature from each sprinkler's nearest thermometer."""
    return spatial.nearest_thermometer(*load_sensors_and_measurements(spark, data_dir))


def humidity_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between humidity and temperature for co-located sensors."""
    return spatial.humidity_temperature_correlation(
        *load_sensors_and_measurements(spark, data_dir)
    )


def estimate_silent_sprinklers(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Estimate humidity at sprinklers with inactive sensors from their active neighbours."""
    return spatial.estimate_silent_sprinklers(
        *load_sensors_and_measurements(spark, data_dir), as_of
    )


def irrigation_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sprinklers into zones of contiguous coverage, each controlled by its mean humidity."""
    return spatial.irrigation_zones(*load_sensors_and_measurements(spark, data_dir))

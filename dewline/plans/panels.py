"""Queries for the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.defaults import SPRINKLER_TYPE, THERMOMETER_TYPE
from dewline.functions import numbers
from dewline.jobs import dashboard
from dewline.operators import selection, series, sessions, statistics
from dewline.operators.selection import FilterValues
from dewline.plans.inputs import load_sensors_and_measurements, create_seeded_store
from dewline.sources.tables import MEASUREMENTS, SENSORS, SESSIONS

CLIMATE_TYPES = (SPRINKLER_TYPE, THERMOMETER_TYPE)


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    view: dashboard.DashboardView = dashboard.DashboardView(),
) -> DataFrame:
    """Publish all dashboard panels and return a per-sensor summary."""
    store = create_seeded_store(spark, data_dir)
    dashboard.refresh_dashboard(store, view)
    return dashboard.build_sensor_summary(store.snapshot())


def sensor_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensor types available in the filter, ranked by first registration."""
    return selection.sensor_types(SENSORS.load(spark, data_dir))


def filter_sensors_by_type(
    spark: SparkSession, data_dir: str, types: FilterValues = CLIMATE_TYPES
) -> DataFrame:
    """Return the registered sensors of the given types, for the sensor selector."""
    return selection.filter_sensors_by_type(SENSORS.load(spark, data_dir), types)


def map_points(
    spark: SparkSession, data_dir: str, types: FilterValues = CLIMATE_TYPES
) -> DataFrame:
    """Return one labelled map point per sensor of the given types."""
    return selection.map_points(SENSORS.load(spark, data_dir), types)


def sensor_centroid(
    spark: SparkSession, data_dir: str, types: FilterValues = None
) -> DataFrame:
    """Compute the mean position of the sensors on the map."""
    return selection.sensor_centroid(SENSORS.load(spark, data_dir), types)


def map_center(
    spark: SparkSession,
    data_dir: str,
    types: FilterValues = None,
    ids: FilterValues = None,
) -> DataFrame:
    """Return the map center for the given type and ID filters."""
    return selection.map_center(SENSORS.load(spark, data_dir), types, ids)


def map_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map center for each dashboard session."""
    return sessions.map_centers(
        SESSIONS.load(spark, data_dir), SENSORS.load(spark, data_dir)
    )


def selected_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of the sensors explicitly selected in each dashboard session."""
    return sessions.session_selected_sensors(
        SESSIONS.load(spark, data_dir), SENSORS.load(spark, data_dir)
    )


def selected_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings of the sensors explicitly selected in any dashboard session."""
    dashboard_sessions = SESSIONS.load(spark, data_dir)
    return sessions.session_selected_measurements(
        dashboard_sessions, *load_sensors_and_measurements(spark, data_dir)
    )


def measurement_count(
    spark: SparkSession,
    data_dir: str,
    types: FilterValues = None,
    ids: FilterValues = None,
) -> DataFrame:
    """Count the readings in the raw-data panel for the given type and ID filters."""
    sensors, measurements = load_sensors_and_measurements(spark, data_dir)
    filtered_sensors = selection.selected_sensors(sensors, types, ids)
    return selection.measurement_count(measurements, filtered_sensors)


def measurement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected sensors, sensors without data and readings per dashboard session."""
    dashboard_sessions = SESSIONS.load(spark, data_dir)
    return sessions.measurement_counts(
        dashboard_sessions, *load_sensors_and_measurements(spark, data_dir)
    )


def sensor_history(
    spark: SparkSession, data_dir: str, sensor_id: str = "bench-probe-01"
) -> DataFrame:
    """Return the full measurement history of one sensor."""
    return selection.sensor_history(MEASUREMENTS.load(spark, data_dir), sensor_id)


def measurements_by_type(
    spark: SparkSession, data_dir: str, types: FilterValues = None
) -> DataFrame:
    """Join each reading to its sensor's registered type."""
    return selection.measurements_by_type(
        *load_sensors_and_measurements(spark, data_dir, types)
    )


def type_stats(
    spark: SparkSession, data_dir: str, types: FilterValues = None
) -> DataFrame:
    """Compute the all-time mean, min and max per sensor type, as numbers and display strings."""
    return statistics.type_stats(*load_sensors_and_measurements(spark, data_dir, types))


def types_without_data(
    spark: SparkSession, data_dir: str, types: FilterValues = None
) -> DataFrame:
    """Return the sensor types that have no measurements."""
    return statistics.types_without_data(
        *load_sensors_and_measurements(spark, data_dir, types)
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a five-reading rolling mean per sensor, excluding readings with a null sensor ID."""
    return series.rolling_mean(MEASUREMENTS.load(spark, data_dir))


def sensor_series(
    spark: SparkSession,
    data_dir: str,
    types: FilterValues = None,
    ids: FilterValues = None,
) -> DataFrame:
    """Return each selected sensor's chart data, labelled with its type and position."""
    sensors, measurements = load_sensors_and_measurements(spark, data_dir)
    return series.sensor_series(
        selection.selected_sensors(sensors, types, ids), measurements
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each sensor that has measurements."""
    return series.latest_readings(MEASUREMENTS.load(spark, data_dir))


def format_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading's value for display on the dashboard."""
    value_text = numbers.format_value(F.col("value")).alias("value_text")
    return MEASUREMENTS.load(spark, data_dir).select("id", "value", value_text)

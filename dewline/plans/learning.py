"""Queries that fit a model."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.models import daily_cycles, faults, humidity, regions, sensor_types
from dewline.plans.inputs import (
    LAST_LOG_DAY,
    load_sensors_and_measurements,
    write_and_read_back,
)
from dewline.sources.tables import SENSORS

_log = logging.getLogger(__name__)


def map_clusters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster the sensors into regions, each with a map center."""
    return regions.map_clusters(SENSORS.load(spark, data_dir), seed=seed)


def fit_daily_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily cycle model per thermometer to identify offset, shaded or erratic sensors."""
    return daily_cycles.fit_daily_cycles(
        *load_sensors_and_measurements(spark, data_dir)
    )


def forecast_humidity(
    spark: SparkSession, data_dir: str, test_from: datetime = LAST_LOG_DAY
) -> DataFrame:
    """Forecast humidity one hour ahead for the test period, then write and log error metrics."""
    forecasts = humidity.forecast_humidity(
        *load_sensors_and_measurements(spark, data_dir), test_from
    )
    metrics = write_and_read_back(
        humidity.forecast_errors(forecasts), "forecast-errors"
    ).first()
    _log.info(
        "%s forecasts: median error %s, against %s for repeating the last value",
        *metrics
    )
    return forecasts


def predict_watering_need(
    spark: SparkSession, data_dir: str, test_from: datetime = LAST_LOG_DAY
) -> DataFrame:
    """Predict each closed valve's probability of opening within 3 hours, to plan water demand."""
    return humidity.predict_watering_need(
        *load_sensors_and_measurements(spark, data_dir), test_from
    )


def infer_sensor_type(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Predict each sensor's type from its readings and return it with the registered type."""
    return sensor_types.infer_sensor_type(
        *load_sensors_and_measurements(spark, data_dir), seed=seed
    )


def score_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by how likely they are to be drifting, noisy or broken."""
    return faults.score_faulty_sensors(*load_sensors_and_measurements(spark, data_dir))

"""A synthetic garden dataset, small enough to compute expected results by hand.

``h1`` reports falling humidity, and its last reading has a new position and type ``temperature``.
``h2`` reports exactly the threshold value, exactly 30 minutes before `NOW`. The last reading from
``t1`` is half a second earlier. ``h3`` and ``w1`` are registered but have no measurements.
"""

import json
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.jobs.loading import load_tables
from dewline.sources import tables


def at(time: str, day: int = 1) -> datetime:
    """Return the timestamp for the given time and day in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02d}T{time}")


NOW = at("11:00")

READINGS = [
    (0, at("10:00"), "h1", "humidity", 50.0, 48.0, 2.0),
    (1, at("10:01"), "t1", "temperature", 20.0, 49.0, 3.0),
    (2, at("10:02"), "h1", "humidity", 40.0, 48.0, 2.0),
    (3, at("10:03"), "h1", "humidity", 35.0, 48.0, 2.0),
    (4, at("10:04"), "h1", "humidity", 30.0, 48.0, 2.0),
    (5, at("10:29:59.5"), "t1", "temperature", 22.0, 49.0, 3.0),
    (6, at("10:30"), "h2", "humidity", 30.0, 47.0, 1.0),
    (7, at("10:40"), "h1", "humidity", 25.0, 48.0, 2.0),
    (8, at("10:50"), "h1", "temperature", 20.0, 48.6, 2.6),
]
MEASURED_SENSORS = [
    ("h1", "humidity", 48.6, 2.6, 0),
    ("t1", "temperature", 49.0, 3.0, 1),
    ("h2", "humidity", 47.0, 1.0, 6),
]
SENSORS = [
    *MEASURED_SENSORS,
    ("h3", "humidity", 46.4, 1.4, 100),
    ("w1", "wind", 49.0, 2.0, 101),
]
MEASUREMENTS = [
    (seq + 1, sensor_id, ts, value) for seq, ts, sensor_id, _, value, *_ in READINGS
]
REQUESTS = [
    (1, at("10:55"), None, "h1", "ON"),
    (2, at("10:55"), None, "h1", "OFF"),
    (2, at("10:55"), None, "h1", "OFF"),
    (3, at("10:56"), None, "h3", "ON"),
    (4, at("10:57"), None, "t1", "ON"),
    (5, at("10:58"), None, "h2", "on"),
]


def make_message(seq: int, ts: datetime | None, *fields: str | float) -> tuple:
    """Build a raw message row with the reading as its JSON payload."""
    keys = ("sensor_id", "type", "value", "latitude", "longitude")
    return (
        seq,
        ts,
        "garden/sensor/bed",
        json.dumps(dict(zip(keys, fields, strict=True))).encode(),
    )


TRUNCATED_MESSAGE = (9, at("10:51"), "garden/sensor/bed", b'{"sensor_id": "h')
UNRELATED_TOPIC_MESSAGE = (10, at("10:52"), "kitchen/oven", b"hot")
MESSAGES = [
    *(make_message(*reading) for reading in READINGS),
    TRUNCATED_MESSAGE,
    UNRELATED_TOPIC_MESSAGE,
]


def make_df(
    spark: SparkSession, schema: str | tables.Table, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark can read it without starting Python workers."""
    spark_schema = StructType.fromDDL(
        schema if isinstance(schema, str) else schema.schema
    )
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_sensors_and_measurements(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Create the sensors and measurements DataFrames for the garden dataset."""
    return make_df(spark, tables.SENSORS, SENSORS), make_df(
        spark, tables.MEASUREMENTS, MEASUREMENTS
    )

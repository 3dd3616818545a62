"""Default dates, input loaders and store helpers shared by the predefined queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.jobs.loading import create_tables
from dewline.operators.ingest import IngestConfig, validate_readings
from dewline.operators.selection import FilterValues, filter_sensors_by_type
from dewline.runtime import new_shared_path, repartition_small_scan
from dewline.sources.store import Store
from dewline.sources.tables import MEASUREMENTS, MESSAGES, SENSORS

# Default reporting period: the last day of the measurement log, the end of the log, and the end of
# the following day's message feed. These replace wall-clock time unless the caller passes a
# timestamp, which the CLI always does.
LAST_LOG_DAY = datetime(2025, 6, 7)
LOG_END = datetime(2025, 6, 8)
FEED_END = datetime(2025, 6, 9)

INGEST_CONFIG = IngestConfig(received_at=FEED_END)


def load_sensors_and_measurements(
    spark: SparkSession, data_dir: str, types: FilterValues = None
) -> tuple[DataFrame, DataFrame]:
    """Load the sensors, optionally filtered by ``types``, and all measurements."""
    sensors = filter_sensors_by_type(SENSORS.load(spark, data_dir), types)
    return sensors, MEASUREMENTS.load(spark, data_dir)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw messages, repartitioning small scans so parsing uses all cores."""
    return repartition_small_scan(MESSAGES.load(spark, data_dir), "seq")


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw messages and return the valid readings."""
    return validate_readings(feed(spark, data_dir), INGEST_CONFIG)


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared directory."""
    return Store(spark, new_shared_path(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with the sensor and measurement tables, without copying their data."""
    store = create_empty_store(spark)
    create_tables(store, SENSORS.path_in(data_dir), MEASUREMENTS.path_in(data_dir))
    return store


def write_and_read_back(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back."""
    path = new_shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

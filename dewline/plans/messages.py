"""Queries on the raw message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions import payload, times
from dewline.operators import ingest, registry
from dewline.plans.inputs import FEED_END, feed, load_readings, write_and_read_back
from dewline.sources.tables import MESSAGES, SENSORS


def topic_filter(
    spark: SparkSession, data_dir: str, subscription: str = defaults.SUBSCRIPTION
) -> DataFrame:
    """Return the messages whose topic matches the collector's subscription."""
    return ingest.topic_filter(MESSAGES.load(spark, data_dir), subscription)


def stamp_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp to store for each message, defaulting to ``FEED_END`` when null."""
    ts = times.stamp_arrival(F.col("ts"), FEED_END)
    return MESSAGES.load(spark, data_dir).select("seq", ts.alias("ts"))


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type of each required field for payloads that are JSON objects."""
    return ingest.get_field_json_types(feed(spark, data_dir))


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields of each message, including rejected messages."""
    return ingest.parse_and_validate_messages(feed(spark, data_dir)).select(
        "seq", *payload.NUMBER_KEYS
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed reading per valid message on a subscribed topic."""
    return load_readings(spark, data_dir)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dead-letter table: rejected messages with raw payload and reason."""
    return write_and_read_back(
        ingest.rejected_messages(feed(spark, data_dir)), "rejects"
    )


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit log, with one line per accepted message."""
    return write_and_read_back(
        ingest.ingest_log(load_readings(spark, data_dir)), "audit-log"
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and their JSON types to detect schema drift from firmware changes."""
    return ingest.payload_key_profile(feed(spark, data_dir))


def type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose reported type differs from their registered type."""
    return registry.type_conflicts(
        SENSORS.load(spark, data_dir), load_readings(spark, data_dir)
    )


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each sensor's position history, which the registry does not retain."""
    history = registry.position_history(
        SENSORS.load(spark, data_dir), load_readings(spark, data_dir)
    )
    return write_and_read_back(history, "position-history")

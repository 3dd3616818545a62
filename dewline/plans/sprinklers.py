"""Queries for current sprinkler commands and watering history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.defaults import THRESHOLD
from dewline.functions import topics
from dewline.jobs import watering
from dewline.operators import irrigation, selection, sessions, valves
from dewline.operators.selection import FilterValues
from dewline.plans.inputs import (
    LOG_END,
    load_sensors_and_measurements,
    create_seeded_store,
)
from dewline.sources.tables import MANUAL_REQUESTS, SENSORS, SESSIONS

_COMMAND_COLUMNS = ("sensor_id", "topic", "command", "origin")
_COMMAND_LOG_COLUMNS = ("sensor_id", "origin", "topic", "command", "step", "is_final")


def sprinkler_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry entries for sensors that control a sprinkler."""
    return selection.sprinkler_sensors(SENSORS.load(spark, data_dir))


def command_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the command topic each sprinkler subscribes to."""
    topic = topics.command_topic(F.col("id")).alias("topic")
    return selection.key_by_sensor_id(sprinkler_sensors(spark, data_dir), topic)


def sprinkler_status(
    spark: SparkSession, data_dir: str, types: FilterValues = None
) -> DataFrame:
    """Return each sprinkler's position and latest humidity reading, if any."""
    return irrigation.sprinkler_status(
        *load_sensors_and_measurements(spark, data_dir, types)
    )


def auto_commands(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    types: FilterValues = None,
) -> DataFrame:
    """Which sprinklers should be on right now."""
    sensors, measurements = load_sensors_and_measurements(spark, data_dir, types)
    return irrigation.auto_commands(sensors, measurements, threshold).select(
        *_COMMAND_COLUMNS
    )


def unattended_valves(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Find open valves with inactive sensors, which should be closed before cleanup runs."""
    return irrigation.unattended_valves(
        *load_sensors_and_measurements(spark, data_dir), as_of, threshold
    )


def manual_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commands for manual requests whose sprinkler was visible in the user's session."""
    requests = sessions.permitted_requests(
        MANUAL_REQUESTS.load(spark, data_dir), SESSIONS.load(spark, data_dir)
    )
    return irrigation.manual_commands(SENSORS.load(spark, data_dir), requests)


def command_log(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Dry-run one control pass, returning automatic and permitted manual commands in send order."""
    auto_df = irrigation.auto_commands(
        *load_sensors_and_measurements(spark, data_dir), threshold
    )
    return irrigation.command_log(auto_df, manual_commands(spark, data_dir)).select(
        *_COMMAND_LOG_COLUMNS
    )


def command_outbox(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    types: FilterValues = None,
) -> DataFrame:
    """Run one control pass with no manual requests and return the outbox."""
    store = create_seeded_store(spark, data_dir)
    watering.control_irrigation(store, threshold=threshold, types=types)
    return store.read(watering.OUTBOX).select(*_COMMAND_COLUMNS)


def control_irrigation(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Run one control pass with all manual requests treated as pending and return the outbox."""
    store = create_seeded_store(spark, data_dir)
    watering.control_irrigation(
        store, MANUAL_REQUESTS.load(spark, data_dir), threshold, pass_id=1
    )
    return watering.get_latest_pass_commands(store.snapshot(), watering.SENDER).select(
        *_COMMAND_LOG_COLUMNS
    )


def mean_humidity_commands(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return fleet-wide commands: all sprinklers run when mean humidity is below the threshold."""
    return irrigation.mean_humidity_commands(
        *load_sensors_and_measurements(spark, data_dir), threshold
    )


def session_command_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sprinklers that get both ON and OFF from sessions with different thresholds."""
    sessions_df = SESSIONS.load(spark, data_dir)
    return sessions.command_conflicts(
        sessions_df, *load_sensors_and_measurements(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running sprinklers and valve state changes for each candidate threshold."""
    return valves.threshold_sweep(*load_sensors_and_measurements(spark, data_dir))


def watering_episodes(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the intervals during which the automatic rule kept each valve open."""
    return valves.watering_episodes(
        *load_sensors_and_measurements(spark, data_dir), threshold
    )


def daily_watering_time(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute each valve's daily open time under the automatic rule, as a proxy for water use."""
    return valves.daily_watering_time(
        watering_episodes(spark, data_dir, threshold), as_of
    )


def watering_response(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Count how often watering restored humidity at each sprinkler, to detect blocked valves."""
    return valves.watering_response(
        watering_episodes(spark, data_dir, threshold), as_of
    )


def deadband_sweep(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Count valve openings per deadband width, to show how many hysteresis would have avoided."""
    return valves.deadband_sweep(
        *load_sensors_and_measurements(spark, data_dir), threshold
    )


def peak_open_valves(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the peak number of concurrently open valves per hour, to size the water supply."""
    return valves.peak_open_valves(
        *load_sensors_and_measurements(spark, data_dir), threshold
    )


def manual_override_effects(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Pair each manual command with the automatic one at that time and humidity an hour later."""
    requests = MANUAL_REQUESTS.load(spark, data_dir)
    return valves.manual_override_effects(
        *load_sensors_and_measurements(spark, data_dir), requests, threshold
    )

"""Generate sprinkler commands from the latest readings and from manual requests.

The watering rule is stateless: each run recomputes it, so a manual command only lasts until the
next run.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.numbers import format_value
from dewline.functions.rule import ON, is_valid_command, watering_command
from dewline.functions.times import (
    timestamp_literal,
    is_stale,
    period_number,
    seconds_between,
)
from dewline.functions.topics import command_topic
from dewline.operators.selection import key_by_sensor_id, sprinkler_sensors
from dewline.operators.series import latest_readings
from dewline.runtime import materialize
from dewline.scaling.asof import asof_join_forward
from dewline.scaling.hot_keys import lookup, prefilter_by_keys

AUTO = "auto"
MANUAL = "manual"


def latest_humidity(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return the latest reading's ``ts`` and ``value`` for each sprinkler with measurements."""
    sprinklers = key_by_sensor_id(sprinkler_sensors(sensors))
    # Spark pushes the semi join below the aggregation if the sprinklers can be broadcast.
    return (
        latest_readings(measurements)
        .drop("id")
        .join(sprinklers, "sensor_id", "left_semi")
    )


def with_latest_reading(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return each sensor's type, position, and latest ``ts`` and ``value`` (null if unmeasured)."""
    sensor_metadata = key_by_sensor_id(sensors, "type", "latitude", "longitude")
    latest = latest_readings(
        prefilter_by_keys(measurements, sensor_metadata, ["sensor_id"])
    )
    return sensor_metadata.join(latest.drop("id"), "sensor_id", "left")


def sprinkler_status(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return each sprinkler's position and latest humidity, as a number and as display text."""
    value_text = F.concat(format_value(F.col("value")), F.lit(" %"))
    return with_latest_reading(sprinkler_sensors(sensors), measurements).select(
        "sensor_id", "latitude", "longitude", "value", value_text.alias("value_text")
    )


def auto_commands(
    sensors: DataFrame, measurements: DataFrame, threshold: float = defaults.THRESHOLD
) -> DataFrame:
    """Apply the watering rule to each sprinkler's latest reading, keeping ``ts`` and ``value``."""
    return latest_humidity(sensors, measurements).select(
        "sensor_id",
        command_topic(F.col("sensor_id")).alias("topic"),
        watering_command(F.col("value"), threshold).alias("command"),
        F.lit(AUTO).alias("origin"),
        "ts",
        "value",
    )


def unattended_valves(
    sensors: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
    threshold: float = defaults.THRESHOLD,
    period: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Return valves that the watering rule keeps open although their sensor is inactive.

    They stay open without a new reading, and can't receive commands once cleanup deletes the sensor.
    """
    last_seen = F.col("ts")
    now = timestamp_literal(as_of)
    return (
        auto_commands(sensors, measurements, threshold)
        .filter((F.col("command") == ON) & is_stale(last_seen, now, period))
        .select(
            "sensor_id",
            "topic",
            "value",
            last_seen.alias("last_seen"),
            seconds_between(last_seen, now).alias("silent_seconds"),
        )
    )


def deduplicate_valid_requests(requests: DataFrame) -> DataFrame:
    """Return distinct requests that have a sensor id and a valid command."""
    return (
        requests.filter(
            is_valid_command(F.col("command")) & F.col("sensor_id").isNotNull()
        )
        .select("request_id", "ts", "sensor_id", "command")
        .distinct()
    )


def manual_commands(sensors: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one command per valid sprinkler request, even if the sprinkler has no readings."""
    sprinklers = key_by_sensor_id(sprinkler_sensors(sensors))
    return lookup(
        deduplicate_valid_requests(requests), sprinklers, ["sensor_id"], "request_id"
    ).select(
        "request_id",
        "ts",
        "sensor_id",
        command_topic(F.col("sensor_id")).alias("topic"),
        "command",
        F.lit(MANUAL).alias("origin"),
    )


def command_log(auto_df: DataFrame, manual_df: DataFrame | None = None) -> DataFrame:
    """Sequence one run's commands per sprinkler: automatic first, then the latest manual one.

    ``step`` is the send order, and ``is_final`` marks the command that remains in effect.
    """
    if manual_df is None:
        return auto_df.withColumns({"step": F.lit(1), "is_final": F.lit(True)})
    latest_manual = (
        manual_df.groupBy("sensor_id", "topic", "origin")
        .agg(F.max(F.struct("ts", "request_id", "command")).alias("press"))
        .select("sensor_id", "topic", "origin", "press.command", "press.ts")
    )
    send_order = Window.partitionBy("sensor_id").orderBy(F.col("origin") == MANUAL)
    return auto_df.unionByName(latest_manual, allowMissingColumns=True).withColumns(
        {
            "step": F.row_number().over(send_order),
            "is_final": F.lead("origin").over(send_order).isNull(),
        }
    )


def mean_humidity_commands(
    sensors: DataFrame, measurements: DataFrame, threshold: float = defaults.THRESHOLD
) -> DataFrame:
    """Return the same command for every sprinkler, based on the mean of their latest values."""
    mean = latest_humidity(sensors, measurements).agg(F.avg("value")).scalar()
    return (
        key_by_sensor_id(sprinkler_sensors(sensors), mean.alias("mean_humidity"))
        .filter(F.col("mean_humidity").isNotNull())
        .select(
            "sensor_id",
            command_topic(F.col("sensor_id")).alias("topic"),
            watering_command(F.col("mean_humidity"), threshold).alias("command"),
            "mean_humidity",
        )
    )


def request_feedback(
    requests: DataFrame,
    measurements: DataFrame,
    timeout: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Join each valid request to its reply: the sensor's next reading within ``timeout``."""
    valid_requests = materialize(deduplicate_valid_requests(requests))
    # A reply can only fall in the request's time bucket or the next one.
    time_bucket = period_number(F.col("ts"), timeout)
    request_buckets = valid_requests.withColumn(
        "period", F.explode(F.array(time_bucket, time_bucket + 1))
    )
    candidates = prefilter_by_keys(
        measurements.withColumn("period", time_bucket),
        request_buckets,
        ["sensor_id", "period"],
    )
    is_within_timeout = F.col("reading.ts") <= F.col("ts") + F.lit(timeout)
    return (
        asof_join_forward(valid_requests, candidates, "ts")
        .withColumn("reading", F.when(is_within_timeout, F.col("reading")))
        .selectExpr(
            "request_id",
            "sensor_id",
            "command",
            "ts AS requested_at",
            "reading.ts AS reply_ts",
            "reading.value AS reply_value",
            "reading.id AS reply_id",
        )
    )


def earliest_replies(feedback: DataFrame) -> DataFrame:
    """Deduplicate combined `request_feedback` results, keeping the earliest reply per request."""
    by_request = feedback.groupBy("request_id", "sensor_id", "command", "requested_at")
    earliest = by_request.agg(F.min(_reply_sort_key()).alias("best"))
    return earliest.select("*", "best.*").select(*feedback.columns)


def get_feedback_updates(feedback: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``feedback`` rows for new requests or with an earlier reply than in ``existing``."""
    existing_sort_keys = existing.select(
        "request_id", _reply_sort_key().alias("to_beat")
    )
    joined = feedback.join(existing_sort_keys, "request_id", "left")
    return joined.filter(
        F.isnull("to_beat") | (_reply_sort_key() < F.col("to_beat"))
    ).drop("to_beat")


def _reply_sort_key() -> Column:
    return F.struct(
        F.isnull("reply_id").alias("is_missing"), "reply_ts", "reply_id", "reply_value"
    )

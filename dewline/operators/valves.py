"""Valve history. Valve state isn't persisted, so the watering rule is replayed over the log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions import times
from dewline.functions.numbers import clamp, floor_div
from dewline.functions.rule import ON, watering_command
from dewline.functions.times import HOUR, MICROSECOND, SECOND
from dewline.operators.irrigation import manual_commands
from dewline.operators.selection import key_by_sensor_id, sprinkler_sensors
from dewline.operators.series import MEASUREMENT_COLUMNS, seconds_per_day
from dewline.runtime import materialize
from dewline.scaling.asof import asof_join_backward
from dewline.scaling.hot_keys import prefilter_by_keys
from dewline.scaling.spans import Spans


def build_humidity_transitions(
    sensors: DataFrame, measurements: DataFrame
) -> tuple[Spans, DataFrame]:
    """Return the spans and each sprinkler's readings with their ``previous`` value.

    Rows, including late ones, are ordered by event time. Readings with the same sensor and
    timestamp are deduplicated, keeping the last to arrive.
    """
    spans = Spans(measurements, "ts", lead_in=1)
    readings = measurements.select(*MEASUREMENT_COLUMNS)
    if spans.has_piles:
        # Deduplicate first: a stuck clock can give one timestamp too many rows for a task to sort.
        readings = readings.groupBy("sensor_id", "ts").agg(
            F.max("id").alias("id"), F.max_by("value", "id").alias("value")
        )
    event_time_window = spans.window.orderBy("ts", "id")
    transitions = (
        spans.join(spans.label(readings), key_by_sensor_id(sprinkler_sensors(sensors)))
        .withColumn("next_ts", F.lead("ts").over(event_time_window))
        .filter(~F.col("ts").eqNullSafe(F.col("next_ts")))
        .withColumn("previous", F.lag("value").over(event_time_window))
    )
    return spans, spans.own_rows(transitions).drop("id", "next_ts")


def _is_open(value_column: str, threshold: float) -> Column:
    return watering_command(F.col(value_column), threshold).eqNullSafe(ON)


def watering_episodes(
    sensors: DataFrame, measurements: DataFrame, threshold: float = defaults.THRESHOLD
) -> DataFrame:
    """Return the intervals in which the rule kept a valve open; ``ended_at`` is null if ongoing."""
    spans, transitions = build_humidity_transitions(sensors, measurements)
    is_open = _is_open("value", threshold)
    was_open = _is_open("previous", threshold)
    episode_readings = transitions.filter(is_open | was_open).withColumn(
        "opens", ~was_open
    )
    return (
        spans.number_runs(episode_readings, "opens", "episode")
        .groupBy("sensor_id", "episode")
        .agg(
            F.min("ts").alias("started_at"),
            F.max(F.when(~is_open, F.col("ts"))).alias("ended_at"),
            F.count_if(is_open).alias("n_readings"),
            F.min("value").alias("min_value"),
        )
        .drop("episode")
    )


def daily_watering_time(episodes: DataFrame, as_of: datetime) -> DataFrame:
    """Sum the seconds each valve was open per calendar day, up to ``as_of``."""
    closed_at = F.least("ended_at", times.timestamp_literal(as_of))
    return seconds_per_day(episodes, F.col("started_at"), closed_at, "open_seconds")


def watering_response(
    episodes: DataFrame,
    as_of: datetime,
    recovery_timeout: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Count each sprinkler's episodes in which humidity did and did not recover in time.

    A valve whose open command has no effect is probably blocked. An ongoing episode is counted
    only once it exceeds ``recovery_timeout``.
    """
    ended_at = F.col("ended_at")
    duration = times.seconds_between(
        F.col("started_at"), F.coalesce(ended_at, times.timestamp_literal(as_of))
    )
    timed_out = duration > recovery_timeout // SECOND
    return (
        episodes.filter(ended_at.isNotNull() | timed_out)
        .groupBy("sensor_id")
        .agg(
            F.count_if(~timed_out).alias("n_recovered"),
            F.count_if(timed_out).alias("n_in_vain"),
            F.max(duration).alias("longest_seconds"),
        )
    )


def deadband_sweep(
    sensors: DataFrame,
    measurements: DataFrame,
    threshold: float = defaults.THRESHOLD,
    widest: int = 10,
) -> DataFrame:
    """Count the openings that would occur if valves closed only at ``threshold + deadband``.

    The rule has no hysteresis, so a noisy sensor near the threshold causes valve chatter. A valve
    reopens only if peak humidity since the last dry reading reached the top of the deadband, so
    those peaks are enough to evaluate every width from 0 to ``widest`` in one pass.
    """
    spans, transitions = build_humidity_transitions(sensors, measurements)
    is_open = _is_open("value", threshold)
    was_open = _is_open("previous", threshold)
    # A pause covers the readings between two episodes, plus the first reading of the second.
    pause_readings = transitions.filter(~(is_open & was_open)).withColumn(
        "closes", was_open
    )
    pauses = (
        spans.number_runs(pause_readings, "closes", "pause")
        .groupBy("sensor_id", "pause")
        .agg(F.max("value").alias("peak"), F.bool_or(is_open).alias("ends_dry"))
    )
    had_closed = (F.col("pause") == 0) | (
        F.col("peak") >= F.col("deadband") + threshold
    )
    return (
        pauses.withColumn("deadband", F.explode(F.sequence(F.lit(0), F.lit(widest))))
        .groupBy("deadband")
        .agg(F.count_if(F.col("ends_dry") & had_closed).alias("n_openings"))
    )


def peak_open_valves(
    sensors: DataFrame, measurements: DataFrame, threshold: float = defaults.THRESHOLD
) -> DataFrame:
    """Compute the initial and peak number of open valves for each clock hour with a reading.

    The number of open valves is a running sum of openings and closings over the whole fleet. It is
    computed hierarchically (within seconds, within hours, then across hours), so the rows per task
    are bounded by the number of time units rather than by fleet size.
    """
    micros_per_hour = HOUR // MICROSECOND
    _, transitions = build_humidity_transitions(sensors, measurements)
    delta = _is_open("value", threshold).cast("int") - _is_open(
        "previous", threshold
    ).cast("int")
    ts_micros = times.epoch_micros(F.col("ts"))
    offset = F.col("offset")
    # Readings with no state change only keep their hour in the output, so group them at offset 0.
    net_changes = transitions.groupBy(
        floor_div(ts_micros, micros_per_hour).alias("hour"),
        F.when(delta != 0, F.pmod(ts_micros, F.lit(micros_per_hour)))
        .otherwise(0)
        .alias("offset"),
    ).agg(F.sum(delta).alias("net"))

    def peak_agg(running_net: Column) -> Column:
        return F.max(
            F.struct(running_net.alias("rise"), (-offset).alias("earliness"))
        ).alias("peak")

    per_second_window = Window.partitionBy("hour", "second").orderBy("offset")
    per_second = (
        net_changes.withColumn("second", floor_div(offset, SECOND // MICROSECOND))
        .withColumn("rise", F.sum("net").over(per_second_window))
        .groupBy("hour", "second")
        .agg(
            F.sum("net").alias("net"),
            F.sum(F.when(offset == 0, F.col("net")).otherwise(0)).alias("at_start"),
            peak_agg(F.col("rise")),
        )
    )
    per_hour_window = Window.partitionBy("hour").orderBy("second")
    per_hour = (
        per_second.withColumn(
            "before", F.sum("net").over(per_hour_window) - F.col("net")
        )
        .withColumn("offset", -F.col("peak.earliness"))
        .groupBy("hour")
        .agg(
            F.sum("net").alias("net"),
            F.sum("at_start").alias("at_start"),
            peak_agg(F.col("before") + F.col("peak.rise")),
        )
    )

    open_before_hour = F.sum("net").over(Window.orderBy("hour")) - F.col("net")
    peak_offset = F.when(
        F.col("peak.rise") > F.col("at_start"), -F.col("peak.earliness")
    )
    peak_micros = F.col("hour") * micros_per_hour + peak_offset.otherwise(0)
    return per_hour.select(
        times.period_start(F.col("hour"), HOUR).alias("hour_start"),
        (open_before_hour + F.col("at_start")).alias("open_at_start"),
        (open_before_hour + F.greatest("at_start", "peak.rise")).alias("peak_open"),
        times.period_start(peak_micros, MICROSECOND).alias("peak_at"),
    )


def threshold_sweep(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Count currently open and closed valves and total switches for each integer threshold.

    Each value is bucketed by the lowest threshold at which it opens the valve, which reduces the
    log in one pass to transition counts between buckets.
    """
    min_threshold = defaults.MIN_THRESHOLD
    max_threshold = defaults.MAX_THRESHOLD

    def to_opening_threshold(value_column: str) -> Column:
        return (
            F.floor(clamp(F.col(value_column), min_threshold - 1, max_threshold)) + 1
        ).alias(value_column)

    _, transitions = build_humidity_transitions(sensors, measurements)
    transition_counts = transitions.groupBy(
        to_opening_threshold("previous"), to_opening_threshold("value")
    ).count()
    # A zero-count placeholder row keeps every threshold in the result when the log is empty.
    placeholder = sensors.sparkSession.sql(
        "SELECT 0L AS previous, 0L AS value, 0L AS count"
    )

    threshold = F.col("threshold")
    count = F.col("count")
    is_open = (F.col("value") <= threshold).cast("int")
    was_open = (F.col("previous") <= threshold).cast("int")
    # Summing openings minus closings over a sprinkler's transitions gives its current state.
    n_on = F.sum(count * (is_open - F.coalesce(was_open, F.lit(0))))
    n_measured = F.sum(count * was_open.isNull().cast("int"))
    return (
        transition_counts.unionByName(placeholder)
        .withColumn(
            "threshold",
            F.explode(F.sequence(F.lit(min_threshold), F.lit(max_threshold))),
        )
        .groupBy("threshold")
        .agg(
            n_on.alias("n_on"),
            (n_measured - n_on).alias("n_off"),
            F.sum(count * F.abs(is_open - was_open)).alias("n_switches"),
        )
    )


def valve_changes(
    sensors: DataFrame, measurements: DataFrame, threshold: float = defaults.THRESHOLD
) -> DataFrame:
    """Return the readings that initialize or change a valve's ``command`` as they arrive.

    Out-of-order readings (older than one already received from the sprinkler) are ignored.
    """
    spans = Spans(measurements, "id")
    readings = spans.join(
        spans.label(measurements), key_by_sensor_id(sprinkler_sensors(sensors))
    )
    readings = readings.withColumn("reading", F.struct("ts", "id", "value"))
    # ``standing`` is the latest previously received reading, which determines the current command.
    command = watering_command(F.col("value"), threshold)
    changes_command = (F.col("ts") >= F.col("standing.ts")) & (
        command != watering_command(F.col("standing.value"), threshold)
    )
    return (
        spans.max_before(readings, "reading", "standing")
        .filter(F.col("standing").isNull() | changes_command)
        .select(*measurements.columns, command.alias("command"))
    )


def manual_override_effects(
    sensors: DataFrame,
    measurements: DataFrame,
    requests: DataFrame,
    threshold: float = defaults.THRESHOLD,
    horizon: timedelta = HOUR,
) -> DataFrame:
    """Compare each manual command with the rule's command, and add the humidity ``horizon`` later.

    ``overridden`` means the rule disagreed at request time, so its next run reverted the request.
    """
    commands = materialize(manual_commands(sensors, requests))
    lookup_times = commands.select(
        "request_id",
        "sensor_id",
        "command",
        "ts",
        F.explode(F.array("ts", F.col("ts") + F.lit(horizon))).alias("at"),
    )
    value = F.col("reading.value")
    before_after = (
        asof_join_backward(
            lookup_times, prefilter_by_keys(measurements, commands, ["sensor_id"]), "at"
        )
        .groupBy("request_id", "sensor_id", "command")
        .agg(
            F.max(F.when(F.col("at") == F.col("ts"), value)).alias("value_before"),
            F.max(F.when(F.col("reading.ts") > F.col("ts"), value)).alias(
                "value_after"
            ),
        )
    )
    rule_command = watering_command(F.col("value_before"), threshold)
    return before_after.select(
        "request_id",
        "sensor_id",
        "command",
        "value_before",
        rule_command.alias("rule_command"),
        (rule_command != F.col("command")).alias("overridden"),
        "value_after",
    )

"""Which sensors have gone silent, and what retiring them does.

Silences are measured between times cut to whole seconds, and must exceed the period strictly.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.times import (
    MICROSECOND,
    SECOND,
    as_utc,
    timestamp_literal,
    is_stale,
    period_number,
    seconds_between,
)
from dewline.operators.registry import registry_entry_aggs
from dewline.operators.selection import key_by_sensor_id
from dewline.operators.series import drop_null_sensor_ids, seconds_per_day
from dewline.operators.statistics import measured_sensor_ids
from dewline.scaling.spans import Spans

# Inactivity periods worth comparing, in minutes.
SWEEP_PERIOD_MINUTES = (5, 15, 30, 60, 120, 360, 1440)


def last_seen(measurements: DataFrame) -> DataFrame:
    """The greatest ``ts`` of each measured sensor, whatever the order of arrival."""
    return (
        drop_null_sensor_ids(measurements)
        .groupBy("sensor_id")
        .agg(F.max("ts").alias("last_seen"))
    )


def with_activity(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """The registry with each sensor's ``n_measurements`` and ``last_seen``, null if unmeasured."""
    histories = measurements.groupBy(F.col("sensor_id").alias("id")).agg(
        F.count("*").alias("n_measurements"), F.max("ts").alias("last_seen")
    )
    return sensors.join(histories, "id", "left").fillna({"n_measurements": 0})


def inactive_sensors(
    sensors: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
    period: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> DataFrame:
    """The registered sensors that were measured once but have been silent for over ``period``."""
    return (
        with_activity(sensors, measurements)
        .filter(is_stale(F.col("last_seen"), timestamp_literal(as_of), period))
        .select("id", "type", "last_seen")
    )


def prune_unmeasured_sensors(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """The registry without the sensors that have no measurement."""
    return sensors.join(measured_sensor_ids(measurements).toDF("id"), "id", "left_semi")


def prune_inactive_sensors(
    sensors: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
    period: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> DataFrame:
    """The registry without `inactive_sensors`; sensors that were never measured stay."""
    return sensors.join(
        inactive_sensors(sensors, measurements, as_of, period), "id", "left_anti"
    )


def active_sensors(
    sensors: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
    period: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> DataFrame:
    """The registry after both prunings.

    A sensor survives exactly if it has a recent measurement. Put that way, the time filter reaches
    the scan, and the rest of the history is never read.
    """
    recent = measurements.filter(
        F.col("ts") >= timestamp_literal(activity_cutoff(as_of, period))
    )
    return prune_unmeasured_sensors(sensors, recent)


def silent_sensor_ids(
    sensors: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
    period: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> DataFrame:
    """The ``id`` of every sensor that isn't among the `active_sensors`."""
    recent = measurements.filter(
        F.col("ts") >= timestamp_literal(activity_cutoff(as_of, period))
    )
    return sensors.select("id").join(
        measured_sensor_ids(recent).toDF("id"), "id", "left_anti"
    )


def activity_cutoff(as_of: datetime, period: timedelta) -> datetime:
    """The earliest time at which a measurement still keeps its sensor active."""
    if period < SECOND:
        raise ValueError(
            f"the inactivity period must be at least a second, not {period}"
        )
    return as_utc(as_of).replace(microsecond=0) - period // SECOND * SECOND


def orphan_measurements(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """The extent of the history of each sensor that isn't registered, which no view shows."""
    histories = drop_null_sensor_ids(measurements).groupBy("sensor_id")
    extents = histories.agg(
        F.count("*").alias("n_measurements"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    return extents.join(key_by_sensor_id(sensors), "sensor_id", "left_anti")


def _compute_reading_gaps(measurements: DataFrame) -> DataFrame:
    """The time from each reading back to its sensor's previous one; null for the first."""
    spans = Spans(measurements, "ts", "id", lead_in=1)
    readings = spans.label(drop_null_sensor_ids(measurements))
    paired = spans.own_rows(
        readings.withColumn("silent_from", F.lag("ts").over(spans.window))
    )
    return paired.select(
        "sensor_id",
        "silent_from",
        F.col("ts").alias("silent_until"),
        seconds_between(F.col("silent_from"), F.col("ts")).alias("gap_seconds"),
    )


def sensor_outages(
    measurements: DataFrame, period: timedelta = defaults.INACTIVITY_TIMEOUT
) -> DataFrame:
    """Every silence of over ``period`` after which the sensor reported again."""
    return _compute_reading_gaps(measurements).filter(
        F.col("gap_seconds") > period // SECOND
    )


def summarize_activity_windows(
    measurements: DataFrame, period: timedelta = defaults.INACTIVITY_TIMEOUT
) -> DataFrame:
    """``first_seen``, ``last_seen`` and ``n_readings`` per sensor and clock period.

    No outage fits inside such a stretch, and however much a sensor sends, the clock limits how many
    it has. That makes them safe input for the per-sensor window of `merge_spells`.
    """
    return (
        drop_null_sensor_ids(measurements)
        .groupBy(
            "sensor_id",
            period_number(F.col("ts"), period // SECOND * SECOND).alias("period"),
        )
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count("*").alias("n_readings"),
        )
        .drop("period")
    )


def merge_activity_intervals(
    stretches: DataFrame, period: timedelta = defaults.INACTIVITY_TIMEOUT
) -> DataFrame:
    """Join stretches or spells, which may overlap, into the spells between a sensor's outages."""
    return _merge_activity_intervals(stretches, F.lit(period // SECOND))


def spells_by_now(stretches: DataFrame) -> DataFrame:
    """`merge_spells` for rows that bring their ``period_seconds``, with ``fell_silent`` added.

    The present is the greatest ``now_second`` of all rows, also of those that name no sensor.
    """
    now = stretches.agg(F.max("now_second")).scalar()
    period = F.col("period_seconds")
    spells = _merge_activity_intervals(
        drop_null_sensor_ids(stretches), period, F.max(period).alias("period_seconds")
    )
    silence = F.col("now_second") - period_number(F.col("last_seen"), SECOND)
    return spells.withColumn("now_second", now).withColumn(
        "fell_silent", silence > period
    )


def _merge_activity_intervals(
    stretches: DataFrame, period_seconds: Column, *more: Column
) -> DataFrame:
    in_time = Window.partitionBy("sensor_id").orderBy("first_seen")
    reach = F.max("last_seen").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    ends_outage = seconds_between(reach, F.col("first_seen")) > period_seconds
    return (
        stretches.withColumn("ends_outage", ends_outage)
        .withColumn("spell", F.count_if("ends_outage").over(in_time))
        .groupBy("sensor_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_readings").alias("n_readings"),
            *more,
        )
        .drop("spell")
    )


def sensor_availability(
    measurements: DataFrame,
    as_of: datetime,
    period: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Seconds per day for which each sensor was in a spell or just after one.

    Every day from a sensor's first reading up to ``as_of`` has a row, with 0 if it was silent.
    """
    spells = merge_activity_intervals(
        summarize_activity_windows(measurements, period), period
    )
    counts_until = F.least(F.col("last_seen") + F.lit(period), timestamp_literal(as_of))
    active = seconds_per_day(
        spells, F.col("first_seen"), counts_until, "active_seconds"
    )
    next_active = F.lead("day").over(Window.partitionBy("sensor_id").orderBy("day"))
    last_day = F.coalesce(
        F.date_sub(next_active, 1), timestamp_literal(as_of - MICROSECOND).cast("date")
    )
    seconds = F.when(F.col("later") == 0, F.col("active_seconds")).otherwise(0.0)
    return (
        active.withColumn("days", F.datediff(last_day, "day"))
        .withColumn("later", F.explode(F.sequence(F.lit(0), "days")))
        .select("sensor_id", F.date_add("day", "later"), seconds)
        .toDF(*active.columns)
    )


def cleanup_period_sweep(
    sensors: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
    minutes: Sequence[int] = SWEEP_PERIOD_MINUTES,
) -> DataFrame:
    """Per type and period: what a cleanup would delete, and who came back from such a silence."""
    silences = (
        _compute_reading_gaps(measurements)
        .groupBy("sensor_id")
        .agg(
            seconds_between(F.max("silent_until"), timestamp_literal(as_of)).alias(
                "present"
            ),
            F.max("gap_seconds").alias("longest"),
        )
    )
    allowed = F.col("period_minutes").cast("long") * 60
    return (
        key_by_sensor_id(sensors, "type")
        .join(silences, "sensor_id", "left")
        .withColumn("period_minutes", F.explode(F.lit(sorted(set(minutes)))))
        .groupBy("type", "period_minutes")
        .agg(
            F.count_if(F.col("present").isNull()).alias("n_unmeasured"),
            F.count_if(F.col("present") > allowed).alias("n_inactive"),
            F.count_if(F.col("present") <= allowed).alias("n_kept"),
            F.count_if(F.col("longest") > allowed).alias("n_came_back"),
        )
    )


def cleanup_times(cleanup_runs: DataFrame) -> list[datetime]:
    """The distinct times at which cleanups were started, in order."""
    return sorted(
        run.started_at for run in cleanup_runs.select("started_at").distinct().collect()
    )


def build_schedule_literal(cleanups: Sequence[datetime]) -> Column:
    """The distinct times in order, as one constant however many they are."""
    times = ",".join(time.isoformat() for time in sorted(set(map(as_utc, cleanups))))
    return (F.split(F.lit(times), ",") if times else F.array()).cast(
        "array<timestamp_ntz>"
    )


def replay_with_cleanups(
    sensors: DataFrame,
    measurements: DataFrame,
    readings: DataFrame,
    cleanups: Sequence[datetime],
    period: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> DataFrame:
    """The registry after collecting ``readings`` with ``cleanups`` run in between.

    A deleted sensor that reports again is registered anew, possibly under another type, and keeps
    its history. ``times_removed`` counts how often that happened.

    Sensors don't affect each other, so the collections and cleanups needn't run in turn. Readings
    are summed up per sensor and *phase*, the number of cleanups before them, and one window over a
    sensor's few phases plays out its fate.
    """
    schedule = build_schedule_literal(cleanups)
    n_cleanups = len(set(map(as_utc, cleanups)))

    def bisect(n_before: Column, stride: Column) -> Column:
        is_passed = F.get(schedule, n_before + stride - 1) <= F.col("ts")
        return n_before + F.when(is_passed, stride).otherwise(0)

    strides = F.lit([2**bit for bit in reversed(range(n_cleanups.bit_length() or 1))])
    activity = [F.count("*").alias("n"), F.max("ts").alias("seen")]
    history = measurements.groupBy(F.col("sensor_id").alias("id")).agg(*activity)
    stored = sensors.join(history, "id", "full").withColumn("phase", F.lit(-1))
    collected = readings.groupBy(
        F.col("sensor_id").alias("id"),
        F.aggregate(strides, F.lit(0), bisect).alias("phase"),
    ).agg(*registry_entry_aggs(), *activity)

    # Until its next phase a sensor only grows staler, so the last cleanup before that decides.
    in_turn = Window.partitionBy("id").orderBy("phase")
    next_phase = F.lead("phase", default=n_cleanups).over(in_turn)
    cleanup = F.get(schedule, next_phase - 1)
    seen = F.max("seen").over(in_turn)
    registered = F.col("type").isNotNull()
    removed = (
        registered
        & cleanup.isNotNull()
        & (seen.isNull() | is_stale(seen, cleanup, period))
    )
    phases = (
        stored.unionByName(collected)
        .withColumn("removed", removed)
        .withColumn("stays", registered & ~F.col("removed"))
        .withColumn("registers", ~F.lag("stays", default=False).over(in_turn))
    )

    registration = F.when(F.col("registers"), F.col("phase"))
    return (
        phases.groupBy("id")
        .agg(
            F.max_by("type", registration).alias("type"),
            F.max_by("latitude", "phase").alias("latitude"),
            F.max_by("longitude", "phase").alias("longitude"),
            F.max_by("first_seq", registration).alias("first_seq"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_measurements"),
            F.count_if("removed").alias("times_removed"),
            F.max_by("stays", "phase").alias("stays"),
        )
        .filter("stays")
        .drop("stays")
    )

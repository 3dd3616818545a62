"""Per-sensor time series operators.

Arrival order and event-time order differ when rows arrive late or a clock moves backwards. The
rolling mean uses arrival order (``id``). The latest reading has the greatest ``ts``, then ``id``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.numbers import floor_div
from dewline.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    epoch_micros,
    period_number,
    period_start,
)
from dewline.operators.selection import key_by_sensor_id
from dewline.runtime import materialize
from dewline.scaling.hot_keys import lookup
from dewline.scaling.spans import Spans

MEASUREMENT_COLUMNS = ("id", "sensor_id", "ts", "value")


def drop_null_sensor_ids(measurements: DataFrame) -> DataFrame:
    """Drop measurements with a null ``sensor_id``. Unregistered sensors are kept."""
    return measurements.filter(F.col("sensor_id").isNotNull())


def latest_measurement_agg() -> Column:
    """Return an aggregate for the ``ts``, ``id`` and ``value`` of a group's latest measurement."""
    return F.max(F.struct("ts", "id", "value"))


def latest_readings(measurements: DataFrame) -> DataFrame:
    """Return each sensor's latest measurement, regardless of age. Supports streaming input."""
    return (
        drop_null_sensor_ids(measurements)
        .groupBy("sensor_id")
        .agg(latest_measurement_agg().alias("latest"))
        .select("sensor_id", "latest.id", "latest.ts", "latest.value")
    )


def hourly_values(measurements: DataFrame) -> DataFrame:
    """Return each sensor's latest ``ts`` and ``value`` per ``hour`` (hours since the epoch)."""
    return (
        drop_null_sensor_ids(measurements)
        .groupBy("sensor_id", period_number(F.col("ts"), HOUR).alias("hour"))
        .agg(latest_measurement_agg().alias("latest"))
        .select("sensor_id", "hour", "latest.ts", "latest.value")
    )


def _with_rolling_mean(
    measurements: DataFrame, n: int, sensors: DataFrame | None = None
) -> DataFrame:
    """Add ``rolling``. If given, ``sensors`` is joined first so only matching rows are sorted."""
    if n < 1:
        raise ValueError(f"a rolling mean needs at least one reading, not {n}")
    spans = Spans(measurements, "id", lead_in=n - 1)
    is_window_full = F.row_number().over(spans.window) >= n
    mean = F.avg("value").over(spans.window.rowsBetween(1 - n, 0))
    readings = spans.label(drop_null_sensor_ids(measurements))
    if sensors is not None:
        readings = spans.join(readings, sensors)
    return spans.own_rows(readings.withColumn("rolling", F.when(is_window_full, mean)))


def rolling_mean(
    measurements: DataFrame, n: int = defaults.ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Add ``rolling``: the mean of the sensor's last ``n`` readings, null until there are ``n``."""
    return _with_rolling_mean(measurements, n).select(*measurements.columns, "rolling")


def get_rolling_state(
    measurements: DataFrame, n: int = defaults.ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Return each sensor's last ``n - 1`` readings, the state needed to resume a rolling mean."""
    recency_rank = F.row_number().over(
        Window.partitionBy("sensor_id").orderBy(F.desc("id"))
    )
    ranked = measurements.withColumn("from_end", recency_rank)
    return ranked.filter(F.col("from_end") < n).select(*MEASUREMENT_COLUMNS)


def incremental_rolling_mean(
    state: DataFrame, measurements: DataFrame, n: int = defaults.ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Compute `rolling_mean` for new measurements, resuming from `get_rolling_state` output."""
    state_rows, new_rows = (
        df.select(*MEASUREMENT_COLUMNS, F.lit(df is measurements).alias("is_new"))
        for df in (state, measurements)
    )
    return rolling_mean(state_rows.union(new_rows), n).filter("is_new").drop("is_new")


def sensor_series(
    selected_sensors: DataFrame,
    measurements: DataFrame,
    n: int = defaults.ROLLING_WINDOW_SIZE,
) -> DataFrame:
    """Return chart data for the selected sensors: `rolling_mean` with type and current position."""
    sensor_columns = ("type", "latitude", "longitude")
    series = _with_rolling_mean(
        measurements, n, key_by_sensor_id(selected_sensors, *sensor_columns)
    )
    return series.select(*MEASUREMENT_COLUMNS, "rolling", *sensor_columns)


def seconds_per_day(
    intervals: DataFrame, start: Column, end: Column, output_column: str
) -> DataFrame:
    """Sum interval durations in seconds per sensor and calendar ``day``, splitting at midnight."""
    micros_per_day = DAY // MICROSECOND
    start_micros = F.col("first")
    end_micros = F.col("last")
    day = F.col("day")
    overlap_micros = F.least(end_micros, (day + 1) * micros_per_day) - F.greatest(
        start_micros, day * micros_per_day
    )
    days = F.sequence(
        floor_div(start_micros, micros_per_day),
        floor_div(end_micros - 1, micros_per_day),
    )
    return (
        intervals.select(
            "sensor_id",
            epoch_micros(start).alias("first"),
            epoch_micros(end).alias("last"),
        )
        .filter(start_micros < end_micros)
        .withColumn("day", F.explode(days))
        .groupBy("sensor_id", "day")
        .agg((F.sum(overlap_micros) / (SECOND // MICROSECOND)).alias(output_column))
        .withColumn("day", F.date_from_unix_date(day.cast("int")))
    )


def resample_series(
    measurements: DataFrame,
    step: timedelta = timedelta(minutes=15),
    max_age: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Resample each sensor at every multiple of ``step``, forward-filling up to ``max_age``.

    Each reading is exploded into the grid timestamps before the next one, so no separate grid is
    built. Sorting happens only after the shuffle, so task memory is independent of input split size.
    """
    ts_micros = -F.col("ts_back")
    step_micros = step // MICROSECOND
    # Spans only support lookback, so reverse the order to make the next reading the preceding row.
    reverse_keys = {
        "ts_back": -epoch_micros(F.col("ts")),
        "id_back": F.ifnull(F.bitwise_not("id"), F.lit(2**63 - 1)),
    }
    timestamped = drop_null_sensor_ids(measurements).filter(F.col("ts").isNotNull())
    readings = timestamped.withColumns(reverse_keys).select(
        "sensor_id", *reverse_keys, "value"
    )
    spans = Spans(readings, *reverse_keys, lead_in=1)
    next_ts_micros = -F.lag("ts_back").over(
        spans.window.orderBy(*reverse_keys, F.desc("value"))
    )
    valid_until = F.least(ts_micros + max_age // MICROSECOND, next_ts_micros - 1)
    return (
        spans.own_rows(spans.label(readings).withColumn("until", valid_until))
        .withColumns(
            {
                "first": -floor_div(-ts_micros, step_micros),
                "last": floor_div(F.col("until"), step_micros),
            }
        )
        .withColumn(
            "tick", F.explode(F.expr("IF(first <= last, sequence(first, last), NULL)"))
        )
        .select(
            "sensor_id",
            period_start(F.col("tick"), step).alias("grid_ts"),
            "value",
            period_start(ts_micros, MICROSECOND).alias("reading_ts"),
        )
    )


def downsample_charts(
    sensors: DataFrame, measurements: DataFrame, n_buckets: int = 50
) -> DataFrame:
    """Downsample each registered sensor's history for plotting, preserving its extremes.

    The sensor's time range is split into equal buckets, and each keeps its earliest, latest, lowest
    and highest reading (the M4 aggregation of Jugel et al., 2014).
    """
    time_ranges = materialize(
        measurements.groupBy("sensor_id")
        .agg(
            epoch_micros(F.min("ts")).alias("first"),
            epoch_micros(F.max("ts")).alias("last"),
        )
        .join(key_by_sensor_id(sensors), "sensor_id")
    )
    elapsed = (epoch_micros(F.col("ts")) - F.col("first")).cast("decimal(18,0)")
    bucket_index = F.call_function(
        "div", elapsed * n_buckets, F.col("last") - F.col("first") + 1
    )

    reading = F.struct("ts", "id", "value")
    m4_points = F.array(
        F.min(reading),
        F.max(reading),
        F.min_by(reading, F.struct("value", "id")),
        F.min_by(reading, F.struct(-F.col("value"), "id")),
    )
    return (
        lookup(measurements, time_ranges, ["sensor_id"], spread_by="id")
        .groupBy("sensor_id", bucket_index.cast("int").alias("slice_no"))
        .agg(F.array_distinct(m4_points).alias("kept"))
        .select("sensor_id", "slice_no", F.inline("kept"))
        .select("id", "sensor_id", "slice_no", "ts", "value")
    )

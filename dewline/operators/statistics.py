"""Exact statistics. Readings are grouped by the sensor's registered type, not the reported type.

Most are built from mergeable *summaries*: count, total, minimum and maximum. Measurements are
pre-aggregated per sensor before joining the registry, so the join is small and has no skew.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.numbers import floor_div, format_value
from dewline.functions.times import HOUR, floor_time, period_number, period_start
from dewline.operators.selection import key_by_sensor_id, measurements_by_type
from dewline.operators.series import drop_null_sensor_ids, latest_measurement_agg
from dewline.runtime import materialize
from dewline.scaling.medians import exact_median

SUMMARY_SCHEMA = (
    "n_measurements bigint, total double, min_value double, max_value double"
)
STATS_SCHEMA = (
    "n_measurements bigint, mean_value double, min_value double, max_value double"
)


def summary_aggs() -> list[Column]:
    """Return the aggregate expressions that summarize a group of measurements."""
    return [
        F.count("*").alias("n_measurements"),
        F.sum("value").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def merge_summary_aggs() -> list[Column]:
    """Return the aggregate expressions that merge a group of summaries."""
    return [
        F.sum("n_measurements").alias("n_measurements"),
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def with_mean(summaries: DataFrame) -> DataFrame:
    """Replace each summary's ``total`` with ``mean_value``."""
    mean = F.col("total") / F.col("n_measurements")
    return summaries.withColumn("total", mean).withColumnRenamed("total", "mean_value")


def with_type(summaries: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add the registered ``type`` to per-sensor aggregates, dropping unregistered sensors."""
    return summaries.join(key_by_sensor_id(sensors, "type"), "sensor_id")


def sensor_summaries(measurements: DataFrame) -> DataFrame:
    """Summarize measurements per sensor. Supports streaming input."""
    return drop_null_sensor_ids(measurements).groupBy("sensor_id").agg(*summary_aggs())


def sensor_overview(measurements: DataFrame) -> DataFrame:
    """Compute each sensor's latest measurement and overall summary in one pass."""
    return _aggregate_overview(drop_null_sensor_ids(measurements), summary_aggs())


def update_sensor_overview(overview: DataFrame, measurements: DataFrame) -> DataFrame:
    """Merge new measurements into an existing `sensor_overview`."""
    return _aggregate_overview(
        overview.unionByName(sensor_overview(measurements)), merge_summary_aggs()
    )


def _aggregate_overview(df: DataFrame, aggs: list[Column]) -> DataFrame:
    per_sensor = df.groupBy("sensor_id").agg(
        latest_measurement_agg().alias("latest"), *aggs
    )
    return per_sensor.select("latest.*", "*").drop("latest")


def merge_summaries_by_type(sensors: DataFrame, summaries: DataFrame) -> DataFrame:
    """Merge `sensor_summaries` into a count, mean, minimum and maximum per type."""
    return with_mean(
        with_type(summaries, sensors).groupBy("type").agg(*merge_summary_aggs())
    )


def with_formatted_stats(stats: DataFrame) -> DataFrame:
    """Add the mean, minimum and maximum as strings formatted for the dashboard."""
    stat_names = ("mean", "min", "max")
    formatted_values = F.transform(
        F.array(*(f"{name}_value" for name in stat_names)), format_value
    )
    text_columns = (
        F.col("texts")[index].alias(f"{name}_text")
        for index, name in enumerate(stat_names)
    )
    return stats.withColumn("texts", formatted_values).select(
        *stats.columns, *text_columns
    )


def type_stats(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute numeric and formatted all-time statistics for each type that has readings."""
    return with_formatted_stats(
        merge_summaries_by_type(sensors, sensor_summaries(measurements))
    )


def measured_sensor_ids(measurements: DataFrame) -> DataFrame:
    """Return the distinct sensor ids that have measurements, including unregistered ones."""
    return drop_null_sensor_ids(measurements).select("sensor_id").distinct()


def sensors_without_data(
    selected_sensors: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return the selected sensors that have no measurements."""
    measured_ids = measured_sensor_ids(measurements).toDF("id")
    return selected_sensors.join(measured_ids, "id", "left_anti").select("id", "type")


def types_without_data(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return the sensor types that have no measurements, with their sensor counts."""
    return (
        sensors.join(
            measured_sensor_ids(measurements), F.col("id") == F.col("sensor_id"), "left"
        )
        .groupBy("type")
        .agg(F.count("*").alias("n_sensors"), F.count("sensor_id").alias("n_measured"))
        .filter(F.col("n_measured") == 0)
        .drop("n_measured")
    )


def to_hourly_summaries(measurements: DataFrame) -> DataFrame:
    """Convert each reading to a mergeable summary with ``hour_start`` and ``latest`` columns."""
    return drop_null_sensor_ids(measurements).select(
        "sensor_id",
        floor_time(F.col("ts"), HOUR).alias("hour_start"),
        F.lit(1).alias("n_measurements"),
        *(F.col("value").alias(name) for name in ("total", "min_value", "max_value")),
        F.struct("ts", "id", "value").alias("latest"),
    )


def combine_hourly(summaries: DataFrame) -> DataFrame:
    """Merge summaries per sensor and hour, keeping the ``latest`` reading."""
    by_sensor_hour = summaries.groupBy("sensor_id", "hour_start")
    return by_sensor_hour.agg(*merge_summary_aggs(), F.max("latest").alias("latest"))


def combine_windows(summaries: DataFrame) -> DataFrame:
    """Merge the `window_summaries` of several batches into one summary per type and window."""
    return summaries.groupBy("type", "window_start").agg(*merge_summary_aggs())


def window_summaries(
    sensors: DataFrame, measurements: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Summarize readings per type and sliding window; ``length`` must be a multiple of ``slide``.

    Readings are pre-aggregated into one pane per slide, and only panes are exploded into windows.
    """
    if length % slide or length < slide:
        raise ValueError(
            f"the window length {length} isn't a multiple of its slide {slide}"
        )
    pane = F.col("pane")
    by_sensor_pane = measurements.groupBy(
        "sensor_id", period_number(F.col("ts"), slide).alias("pane")
    )
    return (
        with_type(by_sensor_pane.agg(*summary_aggs()), sensors)
        .groupBy("type", "pane")
        .agg(*merge_summary_aggs())
        .withColumn("pane", F.explode(F.sequence(pane - (length // slide - 1), pane)))
        .groupBy("type", period_start(pane, slide).alias("window_start"))
        .agg(*merge_summary_aggs())
    )


def type_stats_by_period(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute hourly and daily statistics, distinct sensor counts and exact medians per type."""
    group_keys = ["type", "grain", "first_hour"]
    hour, day = F.col("hour"), F.col("day")
    with_hour = measurements.withColumn("hour", period_number(F.col("ts"), HOUR))

    def build_period_struct(grain: str, first_hour: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), first_hour.alias("first_hour"))

    # Values have low cardinality, so pre-aggregating to value counts greatly reduces the row count.
    value_counts = materialize(
        measurements_by_type(sensors, with_hour)
        .groupBy("type", "hour", "value")
        .agg(F.count("*").alias("weight"))
    ).select(
        "*",
        F.inline(
            F.array(
                build_period_struct("hour", hour),
                build_period_struct("day", floor_div(hour, 24) * 24),
            )
        ),
    )
    stats = value_counts.groupBy(*group_keys).agg(
        F.sum("weight").alias("n_measurements"),
        F.sum(F.col("value") * F.col("weight")).alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )

    # A bitmask of active hours per sensor and day gives distinct sensor counts at both grains.
    hour_bitmasks = with_hour.groupBy(
        "sensor_id", floor_div(hour, 24).alias("day")
    ).agg(F.bit_or(F.expr("shiftleft(1, int(pmod(hour, 24)))")).alias("hours"))
    active_hours = F.filter(
        F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit("hours", h) == 1
    )
    periods = F.array_append(
        F.transform(active_hours, lambda h: build_period_struct("hour", day * 24 + h)),
        build_period_struct("day", day * 24),
    )
    sensor_counts = (
        with_type(hour_bitmasks, sensors)
        .select("type", F.inline(periods))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_sensors"))
    )

    return (
        with_mean(stats)
        .join(sensor_counts, group_keys)
        .join(exact_median(value_counts, group_keys), group_keys)
        .select(
            "type",
            "grain",
            period_start(F.col("first_hour"), HOUR).alias("period_start"),
            "n_measurements",
            "n_sensors",
            "mean_value",
            "min_value",
            "max_value",
            "median_value",
        )
    )

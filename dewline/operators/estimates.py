"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.numbers import is_finite
from dewline.functions.times import DAY, HOUR, floor_time, period_number, period_start
from dewline.operators.selection import measurements_by_type
from dewline.operators.series import drop_null_sensor_ids
from dewline.operators.statistics import with_type
from dewline.runtime import materialize
from dewline.scaling.hot_keys import lookup

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# HyperLogLog with 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14


def type_quantiles(
    sensors: DataFrame,
    measurements: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate ``percentiles`` of the finite values per type, to within ``rank_error``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        measurements_by_type(sensors, measurements)
        .filter(is_finite(F.col("value")))
        .groupBy("type")
        .agg(
            F.count("*").alias("n_measurements"),
            F.percentile_approx("value", quantiles, round(1 / rank_error)).alias(
                "estimate"
            ),
        )
        .withColumn("percent", F.lit(list(percentiles)))
        .select("type", "n_measurements", F.inline(F.arrays_zip("percent", "estimate")))
        .select("type", "percent", "n_measurements", "estimate")
    )


def hourly_sensor_sketches(measurements: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog ``sketch`` of sensor ids per hour."""
    # Hash ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), _HLL_PRECISION)
    return (
        drop_null_sensor_ids(measurements)
        .groupBy(period_number(F.col("ts"), HOUR).alias("hour_start"))
        .agg(F.count("*").alias("n_measurements"), sketch.alias("sketch"))
        .withColumn("hour_start", period_start(F.col("hour_start"), HOUR))
    )


def active_sensor_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensor counts per hour and per day from `hourly_sensor_sketches`."""
    hour_start = F.col("hour_start")
    periods = F.create_map(
        F.lit("hour"), hour_start, F.lit("day"), floor_time(hour_start, DAY)
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_measurements").alias("n_measurements"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensors_estimate"),
        )
    )


def chatty_sensors(measurements: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return counts for heavy hitters: sensors with at least ``1 / inverse_support`` of readings.

    Counting every sensor would shuffle one row per sensor. Instead, a Misra-Gries pass finds at
    most ``inverse_support`` candidates with no false negatives, and a second pass counts only those.
    """
    ids = drop_null_sensor_ids(measurements).select("sensor_id")
    (candidates,) = ids.freqItems(["sensor_id"], support=1 / inverse_support).first()
    sensor_id = F.col("sensor_id")
    counts = ids.groupBy(
        F.when(sensor_id.isin(candidates), sensor_id).alias("sensor_id")
    ).agg(F.count("*").alias("n_estimate"))
    # Both uses of the counts share one shuffle, so the total needs no extra scan of the log.
    with_total = counts.withColumn("n_total", counts.agg(F.sum("n_estimate")).scalar())
    scaled_count = F.when(sensor_id.isNotNull(), F.col("n_estimate") * inverse_support)
    return with_total.filter(scaled_count >= F.col("n_total"))


def sample_raw_rows(
    sensors: DataFrame, measurements: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` measurements per type, keeping all rows of smaller types.

    Uses bottom-k sampling on a hash of the row id, so the result doesn't depend on partitioning or
    read order. Sampled rows can only come from the ``size`` sensors with the smallest minimum hash
    in each type, so rows from other sensors are never joined or sorted.
    """
    row_hash = F.xxhash64(F.lit(seed), "id")
    sensor_stats = measurements.groupBy("sensor_id").agg(
        F.count("*").alias("n"), F.min(row_hash).alias("ticket")
    )
    sensor_stats = materialize(with_type(sensor_stats, sensors))
    totals = sensor_stats.groupBy("type").agg(F.sum("n").alias("n_of_type"))

    def select_bottom_k(df: DataFrame) -> DataFrame:
        hash_rank = F.row_number().over(Window.partitionBy("type").orderBy("ticket"))
        return df.withColumn("draw", hash_rank).filter(F.col("draw") <= size)

    hash_threshold = F.max(F.when(F.col("draw") == size, F.col("ticket")))
    candidate_sensors = materialize(
        select_bottom_k(sensor_stats)
        .select(
            "sensor_id",
            "type",
            hash_threshold.over(Window.partitionBy("type")).alias("to_beat"),
        )
        .join(totals, "type")
    )
    hashed_rows = lookup(
        measurements, candidate_sensors, ["sensor_id"], "id"
    ).withColumn("ticket", row_hash)
    candidate_rows = hashed_rows.filter(
        F.col("ticket") <= F.coalesce("to_beat", "ticket")
    )
    return select_bottom_k(candidate_rows).select(
        *measurements.columns, "type", "n_of_type"
    )
